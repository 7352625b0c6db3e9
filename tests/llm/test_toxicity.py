from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, labels, generate_text
from waybill.llm import queries
from waybill.llm.label_model import UNLABELLED, LabelModel
from waybill.llm.toxicity import fit_toxicity

# Synthetic toxic terms that simulate an unseen language.
UNSEEN_TOXIC_TERMS = [
    "grok",
    "snarf",
    "blurg",
    "zonk",
    "frell",
    "drokk",
    "smeg",
    "kruk",
]


def make_toxic_texts(terms, count):
    rng = random.Random(0)
    toxic_suffixes = [
        " ".join(rng.sample(terms, 3)) if n % 8 == 0 else "" for n in range(count)
    ]
    return [(n, f"{generate_text(n, 40)} {toxic_suffixes[n]}.") for n in range(count)]


def get_flagged_ids(model, documents_df):
    scores = model.score(documents_df).select("doc_id", "score").collect()
    assert len(scores) == documents_df.count() and all(
        0 <= row.score <= 1 for row in scores
    )
    return {row.doc_id for row in scores if row.score >= queries.TOXICITY_THRESHOLD}


def test_label_model_learns_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = [(0.02, 0.8), (0.05, 0.7), (0.01, 0.5), (0.03, 0.6), (0.3, 0.6)]
    votes = [rng.random(len(y_true)) < np.where(y_true, tpr, fpr) for fpr, tpr in rates]
    votes.append(votes[-1] ^ (rng.random(len(y_true)) < 0.02))
    patterns, counts = np.unique(
        sum(v << n for n, v in enumerate(votes)), return_counts=True
    )
    model = LabelModel.fit(
        patterns, np.full(len(patterns), UNLABELLED), counts, len(votes)
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies() == pytest.approx(
        [y_true[v].mean() for v in votes], abs=0.02
    )
    assert [{n, parent} for n, parent in enumerate(model.parents) if parent >= 0] == [
        {4, 5}
    ]


def test_learns_unseen_toxic_terms_from_few_labels_with_edge_cases(scattered_spark):
    rows = [
        *make_toxic_texts(UNSEEN_TOXIC_TERMS, 800),
        (800, generate_text(1, 200_000) + " grok zonk smeg"),
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (9004, 0),
    ]
    documents_df = make_corpus_df(
        scattered_spark, rows + EDGE_CASE_ROWS, ["score", "label", "bag"]
    )
    model = fit_toxicity(documents_df, labels(scattered_spark, "toxic", label_rows))
    assert get_flagged_ids(model, documents_df) == set(range(0, 801, 8))


def test_every_qualifying_word_is_mined(spark):
    terms = " ".join(f"term{n}" for n in range(2500))
    rows = make_toxic_texts(UNSEEN_TOXIC_TERMS, 400) + [
        (400 + 8 * n, f"{terms} {n}") for n in range(30)
    ]
    labels_df = labels(spark, "toxic", [(n, int(n % 8 == 0)) for n, _ in rows])
    model = fit_toxicity(make_corpus_df(spark, rows), labels_df)
    assert len(model.mined) >= 2500 + len(UNSEEN_TOXIC_TERMS)
    assert get_flagged_ids(model, make_corpus_df(spark, rows)) == set(range(0, 640, 8))


def test_duplicated_long_toxic_text_does_not_affect_unseen_term_recall(spark):
    long_text = " ".join(f"harmless{n}" for n in range(3000)) + " idiot vermin"
    rows = make_toxic_texts(UNSEEN_TOXIC_TERMS, 800)
    models = []
    for n_duplicates in (1, 200):
        duplicates = [(1000 + n, long_text) for n in range(n_duplicates)]
        label_rows = [(n, int(n % 8 == 0)) for n in range(200)] + [
            (n, 1) for n, _ in duplicates
        ]
        models.append(
            fit_toxicity(
                make_corpus_df(spark, rows + duplicates),
                labels(spark, "toxic", label_rows),
            )
        )
        assert get_flagged_ids(models[-1], make_corpus_df(spark, rows)) == set(
            range(0, 800, 8)
        )
    assert models[0].mined.tolist() == models[1].mined.tolist()


def test_fixed_voters_detect_toxicity_without_labels(spark):
    documents_df = make_corpus_df(
        spark, make_toxic_texts(["idiot", "vermin", "useless", "shut up"], 400)
    )
    model = fit_toxicity(documents_df, labels(spark, "toxic", []))
    assert get_flagged_ids(model, documents_df) == set(range(0, 400, 8))
    assert model.voter_accuracies()["insults"] > 0.9


def test_held_out_precision_and_recall_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    true_positives, n_toxic, n_flagged = (
        scores_df.join(queries.table(spark, data_dir, "labels"), "doc_id")
        .agg(F.sum(col("toxic") * col("predicted")), F.sum("toxic"), F.sum("predicted"))
        .first()
    )
    # Recall is limited by label noise: 5% of the documents labelled toxic contain no toxic terms.
    assert true_positives / n_toxic >= 0.95 and true_positives / n_flagged > 0.98


def test_model_fitted_on_empty_input_flags_nothing(spark):
    model = fit_toxicity(make_corpus_df(spark, []), labels(spark, "toxic", []))
    assert (
        get_flagged_ids(model, make_corpus_df(spark, []))
        == get_flagged_ids(model, make_corpus_df(spark, EDGE_CASE_ROWS))
        == set()
    )
