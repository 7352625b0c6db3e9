from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    sort_rows,
    labels,
    generate_text,
)
from waybill.llm.decision_list import DecisionList, learn_decision_list
from waybill.llm.quality_rules import (
    BASE_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, failed, not failed


def test_base_counts_match_python_reference_with_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A ",
        "\n",
        "a b\n",
        "#|",
        "\x0b",
        "\xa0",
        "\U0001f600 ",
        " \r\n",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [(200, generate_text(1, 49)), (201, generate_text(1, 50))]
    rows += [(202, generate_text(2, 100_000)), (203, "x " * 90_000)]
    rows += [
        (
            204 + n,
            f"{generate_text(3, 15)} {generate_text(4, 30 - n)} {generate_text(3, 15)}",
        )
        for n in range(2)
    ]
    documents = make_corpus_df(
        spark, rows + EDGE_CASE_ROWS, ["words", "row", "kept", "statistics"]
    )
    evaluated = apply_quality_rules(documents, DecisionList())
    count_columns = [f"statistics.{name}" for name in BASE_COUNTS]
    actual = evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "words"
    ).collect()
    expected = [
        (doc_id, *reference_counts(text or ""), "other")
        for doc_id, text in rows + EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abcd"}
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    model = learn_decision_list(features, true_labels ^ (rng.random(4000) < 0.03))
    rules = [
        {(c.statistic, c.comparison, round(c.threshold, 1)) for c in r}
        for r in model.rules
    ]
    assert sorted(rules, key=len) == [
        {("c", ">", 0.9)},
        {("a", ">", 0.6), ("b", "<=", 0.4)},
    ]


def test_constant_features_produce_no_rules():
    assert learn_decision_list({"a": np.ones(30)}, np.arange(30) % 2 == 0).rules == ()


def test_learned_rules_reject_unseen_low_quality_text_without_python_workers(spark):
    # The last two transforms produce synthetic low-quality text.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " 2024 ", 25)]
    rows = [(n, transforms[n % 4](generate_text(n, 60 + n % 50))) for n in range(400)]
    label_rows = [(n, int(n % 4 < 2)) for n in range(200)] + [
        (None, 0),
        (0, None),
        (4, 0),
        (999, 0),
    ]
    documents = make_corpus_df(spark, rows + EDGE_CASE_ROWS, ["label"])
    rules = learn_quality_rules(
        documents, labels(spark, "quality", label_rows), max_training_rows=150
    )
    accepted = apply_quality_rules(documents, rules).filter("kept").select("doc_id")
    assert sorted(row.doc_id for row in accepted.collect()) == [
        n for n in range(400) if n % 4 < 2
    ]
    assert not re.search(
        "Python|Arrow", accepted._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_tables(spark):
    rules = learn_quality_rules(make_corpus_df(spark, []), labels(spark, "quality", []))
    assert rules == DecisionList()
    assert apply_quality_rules(make_corpus_df(spark, []), rules).collect() == []
