"""Group near-duplicate documents by SimHash (Charikar, 2002).

Grouping reads each text once and never shuffles it. Exact duplicates share a fingerprint, so any
number of them collapse into a single node before the similarity search.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from waybill.llm.documents import KEY, key_columns, encode_utf8, join_results
from waybill.llm.hamming_trie import MAX_PAIR_SIZE, find_hamming_links
from waybill.operators.graphs import connected_components
from waybill.session import materialize, release

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_pair_size: int = MAX_PAIR_SIZE,
) -> DataFrame:
    """Return `doc_id`, a 64-bit `fingerprint`, `component_id` and `group_size` for each row.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component
    forms a group. `component_id` is the group's smallest id, or null if all its ids are null.
    Null, empty and blank texts have fingerprint zero and are linked as usual. Duplicate rows each
    get a result and count towards `group_size`. Empty input returns an empty result.
    """
    groups = _assign_groups(documents, shingle_words, max_distance, max_pair_size)
    return groups.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups` and add its `group_size`.

    The row with the smallest id is kept. Ties, including groups where every id is null, are
    broken by text hash. Rows with the same id and text are deduplicated.
    """
    groups = _assign_groups(documents, shingle_words, max_distance, MAX_PAIR_SIZE)
    representatives = (
        groups.filter(_dedup_sort_key() == col("leader"))
        .select(*KEY, "group_size")
        .distinct()
    )
    dedup_window = Window.partitionBy(*KEY).orderBy(lit(0))
    return (
        join_results(documents, representatives)
        .filter(isnotnull("group_size"))
        .select(struct("*").alias("row"), *key_columns())
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("copy") == 1)
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a column of UTF-8 bytes, as a long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. A text shorter than `shingle_words` forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(text)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, max_pair_size: int
) -> DataFrame:
    simhash = fingerprint(encode_utf8(), shingle_words).alias("fingerprint")
    hashed_df = materialize(documents.select("doc_id", *key_columns(), simhash))
    distinct_fingerprints = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("leader"), count("*").alias("copies")
        )
    )
    # Use fingerprints as node ids so that duplicate or null document ids cannot merge groups.
    nodes = distinct_fingerprints.select(col("fingerprint").alias("id"), "fingerprint")
    edges = find_hamming_links(nodes, max_distance, max_pair_size)
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = materialize(
        components.groupBy("root").agg(
            F.min("leader").alias("leader"), F.sum("copies").alias("group_size")
        )
    )
    members = materialize(
        components.select("fingerprint", "root").join(groups, "root").drop("root")
    )
    release(distinct_fingerprints, edges, groups)
    component_id = when(~col("leader.unnamed"), col("leader.doc"))
    return hashed_df.join(members, "fingerprint").withColumn(
        "component_id", component_id
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *KEY)
