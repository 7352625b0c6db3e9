from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, unhex, when

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, sort_rows, generate_text
from waybill.llm import queries, ranking, suffix_dedup
from waybill.llm.suffix_dedup import remove_duplicate_substrings


def brute_force_dedup(rows, size):
    texts = {row: (row[1] or "").encode() for row in rows}
    substring_counts = Counter(
        t[i : i + size] for t in texts.values() for i in range(len(t) - size + 1)
    )
    for row in rows:
        text, duplicate_mask = texts[row], bytearray(len(texts[row]))
        for i in range(len(text) - size + 1):
            if substring_counts[text[i : i + size]] > 1:
                duplicate_mask[i : i + size] = b"\1" * size
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield row[0], spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, size, clashing=()):
    result_df = remove_duplicate_substrings(
        make_corpus_df(spark, rows, clashing), size
    ).select("doc_id", "repeats.*")
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, size))


def test_substring_removal_is_byte_exact_with_edge_cases(scattered_spark):
    source = generate_text(1, 3000).encode("ascii", "ignore").decode()
    rows = [(1, source), (2, source), (3, "ab" * 150), (4, "x" * 200), (5, "y" * 201)]
    for n, length in enumerate([199, 200, 201, 215, 263, 330, 1000]):
        passage = source[n * 1500 : n * 1500 + length]
        rows += [
            (
                10 + n,
                f"{generate_text(10 + n, 40)}#{passage}#{generate_text(30 + n, 9)}",
            ),
            (30 + n, passage),
        ]
    shared_text = generate_text(2, 45)
    rows += [
        (
            100 + n,
            f"{generate_text(100 + n, 5)} {shared_text} {generate_text(200 + n, 5)}",
        )
        for n in range(60)
    ]
    rows += [(6, generate_text(6, 80))] * 3 + [
        (None, generate_text(7, 80)),
        (0, generate_text(7, 80)),
    ]
    rows += [(8, generate_text(8, 50_000) + shared_text), *EDGE_CASE_ROWS]
    assert_matches_brute_force(
        scattered_spark, rows, 200, clashing=["doc", "variant", "rank", "repeats"]
    )


@pytest.mark.parametrize("size", [2, 13, 50])
def test_small_alphabet_texts_match_brute_force(scattered_spark, size):
    rng = random.Random(size)
    fragments = ["".join(rng.choices("abé", k=rng.randint(1, size))) for _ in range(12)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 9)))) for n in range(120)
    ]
    assert_matches_brute_force(scattered_spark, rows, size)


def test_identical_rows_are_deduplicated_before_sharding(spark, monkeypatch):
    def rerank_with_size_check(documents_df, step, n_shards):
        assert documents_df.count() <= 2
        return ranking.rerank(documents_df, step, n_shards)

    monkeypatch.setattr(suffix_dedup, "rerank", rerank_with_size_check)
    assert_matches_brute_force(spark, [(None, "abcd")] * 500 + [(1, "xbcy")], 2)


def test_sample_corpus_matches_brute_force(spark, medium_data):
    rows = queries.table(spark, medium_data, "documents")["doc_id", "text"].collect()
    expected = []
    for doc_id, spans, remaining in brute_force_dedup(rows, 200):
        n_removed = sum(length for _, length in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + n_removed, n_removed, len(spans), digest)
        )
    assert sort_rows(
        queries.repeated_passages(spark, medium_data).collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus_df(spark, [])).collect() == []


class EmitRanksStep:
    record_type = np.dtype(">i8")

    def keys(self, shard):
        return [shard.records], True

    def apply(self, shard, ranks):
        return shard.with_records(ranks, shard.owners)


def test_skewed_key_is_sent_to_its_bucket_once_per_shard(scattered_spark, monkeypatch):
    original_rank_bucket = ranking._rank_bucket

    def rank_bucket_with_size_check(blocks):
        assert sum(map(len, blocks["marks"].to_pylist())) < 100
        return original_rank_bucket(blocks)

    monkeypatch.setattr(ranking, "_rank_bucket", rank_bucket_with_size_check)
    row_id = col("id")
    key = (
        when(row_id < 700, 800)
        .when(row_id < 900, row_id)
        .otherwise(row_id - row_id % 2)
    )
    skewed_df = scattered_spark.range(1000).select(
        row_id.alias("doc"), lit(0).alias("variant"), unhex(lpad(F.hex(key), 16, "0"))
    )
    ranked_df = ranking.rerank(
        skewed_df.toDF("doc", "variant", "records"), EmitRanksStep(), n_shards=8
    )
    rank_counts = Counter(
        int(np.frombuffer(row.records, np.int64)[0]) for row in ranked_df.collect()
    )
    assert rank_counts.pop(ranking.UNTIED) == 199
    assert sorted(rank_counts.values()) == [2] * 50 + [701]
