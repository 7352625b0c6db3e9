"""Document schema conventions and helpers shared by the corpus operators.

A documents table has an integer `doc_id` and a `text` column. Null text is treated as empty. Ids
may be null or duplicated: a document is identified by its id and text together, so rows matching
on both are one document and share a result, while rows sharing only an id are distinct. Other
columns are never read, and are overwritten if a result column has the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

KEY = ["doc", "variant"]
KEY_SCHEMA = "doc long, variant int"


def encode_utf8(text_col: str = "text") -> Column:
    """Encode the text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def replace_invalid_utf8(text_col: str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def key_columns(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Return the two non-null `KEY` columns used to join partial results back to documents."""
    return [
        coalesce(col(id_col).cast("long"), lit(0)).alias("doc"),
        F.hash(encode_utf8(text_col), isnull(id_col)).alias("variant"),
    ]


def has_duplicate_ids(documents: DataFrame) -> bool:
    """Return whether any id, including null, repeats. Can rule out duplicates without reading text."""
    ids = documents.select(col("doc_id").cast("long"))
    return not ids.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()


def join_by_key(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on `KEY` without adding it to `documents`. The aliases are `document` and `result`."""
    join_keys = key_columns("document.doc_id", "document.text")
    conditions = [
        key == col(f"result.{name}") for key, name in zip(join_keys, KEY, strict=True)
    ]
    return documents.alias("document").join(results.alias("result"), conditions, how)


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join result columns onto `documents`. `results` must have at most one row per `KEY`."""
    result_columns = [name for name in results.columns if name not in KEY]
    joined = join_by_key(documents.drop(*result_columns), results, "left")
    return joined.select("document.*", *[f"result.{name}" for name in result_columns])


def resolve_majority_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the majority `label` (0 or 1) per `doc_id`, ignoring nulls and dropping ties."""
    return (
        labels.select(
            "doc_id", col(label_col).cast("boolean").cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("share"))
        .filter(col("share") != 0.5)
        .select("doc_id", (col("share") > 0.5).cast("int").alias("label"))
    )


def bounded_sample(df: DataFrame, max_rows: int, n_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by `doc_id` hash, given an approximate row count `n_rows`.

    Rows are filtered before the shuffle, so the single task applying the limit gets few extra rows.
    """
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    sampled = df.filter(sample_key < 1.2 * max_rows / max(n_rows, 1))
    return sampled.orderBy(sample_key, *df.columns).limit(max_rows)
