"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tra",
    "vé",
    "zo",
    "ßen",
    "qui",
    "ba",
    "dor",
]

# Null, empty and blank texts, null IDs, a duplicate row and an ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "A text without an id"),
    (None, None),
    (9004, "The same row twice"),
    (9004, "The same row twice"),
    (9005, "One id, first text"),
    (9005, "ÀÉÎ 世界 \U0001f600 and another\x00text\x1c\x85"),
    (-7, "\n\n"),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no long passage with text from other seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def make_corpus_df(
    spark: SparkSession, rows: Sequence[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame with string `extra_columns` to test name collisions."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    documents = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts})
    ).repartition(3)
    return documents.withColumns({name: lit("other") for name in extra_columns})


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def labels(spark: SparkSession, column: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a (doc_id, `column`) DataFrame of integer labels."""
    columns = [pa.array([row[n] for row in rows], pa.int64()) for n in (0, 1)]
    return spark.createDataFrame(pa.table(columns, ["doc_id", column]))
