"""Skew-safe indexing of duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from waybill.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based index within each group of identical rows.

    A window would process each group in a single task. Instead, duplicates are counted before the
    shuffle and regenerated in chunks across the cluster, which also keeps the indices
    deterministic across retries.
    """
    last_index = col("_copies") - 1
    chunk_starts = sequence(lit(0).cast("long"), last_index, lit(_COPIES_PER_CHUNK))
    indices = sequence(
        "_first", least(last_index, col("_first") + _COPIES_PER_CHUNK - 1)
    )
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
        .select(*df.columns, explode(indices).alias("copy"))
    )
