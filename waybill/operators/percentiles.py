"""Compute exact percentiles without collecting a group's values in one task.

Spark's `percentile` buffers all distinct values of a group in memory. This module counts each
distinct value, computes cumulative counts in slices, and uses a regular aggregate to select the
values at the target ranks:

    rank_values(df, keys, "hours").groupBy(*keys).agg(percentile("hours", 0.5))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from waybill.operators.ordered import key_total, sum_before, with_running_aggregates
from waybill.session import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct `value_col`, including null, with any `extra_aggs`.

    `copies` counts the rows with that value, `values_below` the group's smaller non-null values,
    and `values_total` all of the group's non-null values.
    """
    frequencies = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("copies"), *extra_aggs)
    )
    non_null_count = when(col(value_col).isNotNull(), col("copies")).otherwise(0)
    return with_running_aggregates(
        frequencies,
        keys,
        [value_col],
        values_below=sum_before(non_null_count),
        values_total=key_total(non_null_count),
    )


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate `rank_values` output to a linearly interpolated percentile, or null if all null."""
    position = (col("values_total") - 1) * fraction
    lower = F.max(when(col("values_below") <= floor(position), col(value_col)))
    upper = F.max(when(col("values_below") <= ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))


def row_count() -> Column:
    """Aggregate `rank_values` output to the group's row count, including nulls."""
    return F.sum("copies")


def value_count() -> Column:
    """Aggregate `rank_values` output to the group's count of non-null values."""
    return F.max("values_total")
