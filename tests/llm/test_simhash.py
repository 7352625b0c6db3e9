from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, sort_rows, generate_text
from waybill.llm import queries
from waybill.llm.hamming_trie import find_hamming_links
from waybill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    )
    return find_components(fingerprints, edges)


def brute_force_near_duplicates(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components({fp for _, fp in fingerprints}, 4)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def make_near_duplicates():
    words = generate_text(1, 600).split()
    edited = [
        (n, " ".join([*words[: 9 * n], "EDIT", *words[9 * n + 1 :]])) for n in range(40)
    ]
    return [
        *edited,
        *[(100 + n, generate_text(2, 30)) for n in range(40)],
        (200, generate_text(3, 70_000)),
    ]


def test_groups_match_brute_force_with_edge_cases(scattered_spark):
    rows = [*make_near_duplicates(), *EDGE_CASE_ROWS]
    documents_df = make_corpus_df(
        scattered_spark, rows, ["fingerprint", "doc", "leader"]
    )
    actual = find_near_duplicate_groups(documents_df).collect()
    unsigned = [
        (doc_id, fp & ALL_BITS, min_doc_id) for doc_id, fp, min_doc_id, _ in actual
    ]
    assert sort_rows(unsigned) == sort_rows(brute_force_near_duplicates(rows))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [*[(n, generate_text(1, 50)) for n in (5, 3, 4)], *EDGE_CASE_ROWS]
    deduplicated = drop_near_duplicates(
        make_corpus_df(spark, rows, ["row", "copy", "doc"])
    ).collect()
    assert Counter((row.doc_id, row.group_size) for row in deduplicated) == {
        (3, 3): 1,
        (-7, 5): 1,
        (None, 1): 1,
        (9004, 2): 1,
        (9005, 1): 2,
    }
    assert {(row["row"], row["copy"], row["doc"]) for row in deduplicated} == {
        ("other",) * 3
    }


@pytest.mark.parametrize(
    ("distance", "max_pair_size"), [(4, 50_000), (4, 120), (0, 10), (7, 999)]
)
def test_trie_components_match_brute_force(scattered_spark, distance, max_pair_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)] + [ALL_BITS] * 40
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(600)
    ]
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = scattered_spark.createDataFrame(
        [(fp, fp) for fp in fingerprints], "id long, fingerprint long"
    )
    edges = find_hamming_links(
        fingerprints_df.coalesce(2).cache(), distance, max_pair_size
    ).collect()
    assert find_components(fingerprints, edges) == brute_force_components(
        fingerprints, distance
    )


def test_sample_corpus_matches_brute_force(spark, small_data):
    rows = queries.table(spark, small_data, "documents")["doc_id", "text"].collect()
    expected = [
        (doc_id, f"{fp:016x}", min_doc_id)
        for doc_id, fp, min_doc_id in brute_force_near_duplicates(rows)
    ]
    assert sort_rows(queries.near_duplicates(spark, small_data).collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []
