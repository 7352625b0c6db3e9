from __future__ import annotations

import random
from itertools import combinations

import pytest
import regex

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, sort_rows, generate_text
from waybill.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_contamination(rows, items):
    for doc_id, text in rows:
        words, covered, matched_ids = tokenize_words(text), set(), set()
        for item_id, passage in items:
            item_words = tokenize_words(passage)
            size = min(13, len(item_words))
            for i in range(len(words) - size + 1 if size >= 8 else 0):
                for j in range(len(item_words) - size + 1):
                    mismatches = sum(
                        a != b for a, b in zip(words[i : i + size], item_words[j:])
                    )
                    if mismatches <= (2 if size == 13 else 0):
                        covered.update(range(i, i + size))
                        matched_ids.add(item_id)
        yield doc_id, bool(matched_ids), len(covered), sorted(matched_ids - {None})


def benchmark(spark, items):
    return make_corpus_df(spark, items, ["seed", "size"]).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize(
    ("window", "substitutions"), [(13, 2), (13, 0), (8, 1), (20, 4)]
)
def test_at_least_one_mask_matches_for_any_allowed_substitutions(window, substitutions):
    masks = OverlapRule(window, substitutions).masks()
    shifted_masks = [
        ("0" * n + m).ljust(window, "0")
        for m in masks
        for n in range(window - len(m) + 1)
    ]
    for positions in combinations(range(window), substitutions):
        assert any(
            all(mask[position] == "0" for position in positions)
            for mask in shifted_masks
        )


def test_overlaps_match_brute_force_with_edge_case_rows(scattered_spark):
    items = [
        (1, generate_text(1, 13)),
        (2, generate_text(2, 25)),
        (3, generate_text(3, 9)),
        (4, generate_text(4, 7)),
    ]
    items += [
        (None, generate_text(5, 14)),
        (2, generate_text(2, 25)),
        (6, None),
        (7, ""),
    ]
    rng, rows = random.Random(0), list(EDGE_CASE_ROWS)
    for n in range(150):
        words = items[n % 5][1].split()[rng.choice([0, 0, 0, 1, 5]) :]
        for position in rng.sample(
            range(len(words)), min(len(words), rng.randint(0, 4))
        ):
            words[position] = "other"
        passage = (
            rng.choice([" ", ",\n", " — "])
            .join(words)
            .replace("k", "K")
            .replace("é", "É")
        )
        rows.append(
            (
                n,
                f"{generate_text(100 + n, n % 3 * 5)} {passage} {generate_text(300 + n, n % 4 * 3)}",
            )
        )
    documents = make_corpus_df(
        scattered_spark, rows + rows[-9:], ["seed", "contaminated", "doc"]
    )
    actual = find_contamination(documents, benchmark(scattered_spark, items)).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_contamination(rows + rows[-9:], items)
    )
    assert 30 < sum(row.contaminated for row in actual) < 120


def test_detects_overlap_at_end_of_long_text_but_not_across_documents(spark):
    words = generate_text(1, 14).split()
    rows = [
        (1, generate_text(2, 300_000) + " " + generate_text(1, 14)),
        (1, "clean"),
        (None, generate_text(1, 14)),
    ]
    rows += [(2, " ".join(words[:7])), (3, " ".join(words[7:])), (4, None)]
    documents = make_corpus_df(spark, rows, ["doc"]).orderBy("doc_id").coalesce(1)
    cleaned = drop_contaminated(
        documents, benchmark(spark, [(1, generate_text(1, 14))])
    )
    assert sort_rows(cleaned.collect()) == sort_rows(
        (*row, "other") for row in [rows[1], *rows[3:]]
    )


def test_empty_tables(spark):
    texts = [(1, generate_text(1, 20))]
    actual = find_contamination(make_corpus_df(spark, texts), benchmark(spark, []))
    assert sort_rows(actual.collect()) == [(1, False, 0, [])]
    assert (
        find_contamination(make_corpus_df(spark, []), benchmark(spark, texts)).collect()
        == []
    )
