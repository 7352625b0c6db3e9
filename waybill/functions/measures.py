"""Shared aggregate expressions, aliased to their output column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, try_divide

ADDITIVE_MEASURES = ("revenue", "weight_sum", "weight_count")


def shipment_count() -> Column:
    """Count events with a non-null shipment ID. A shipment is counted once per event."""
    return count("shipment_id").alias("shipment_count")


def revenue() -> Column:
    """Return the total revenue, or null if there are no non-null values."""
    return F.sum("revenue").alias("revenue")


def avg_weight() -> Column:
    """Return the average weight, or null if there are no non-null values."""
    return avg("weight").alias("avg_weight")


def additive_aggregates() -> list[Column]:
    """Return revenue, weight sum and weight count, which, unlike a mean, can be re-aggregated."""
    return [
        revenue(),
        F.sum("weight").alias("weight_sum"),
        count("weight").alias("weight_count"),
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each of the given columns, preserving their names."""
    return [F.sum(name).alias(name) for name in names]


def avg_weight_from_totals() -> Column:
    """Compute the average weight from the columns produced by `additive_aggregates`."""
    return try_divide("weight_sum", "weight_count").alias("avg_weight")


def zero_if_null(value: Column | str) -> Column:
    """Return `value`, replacing nulls with 0."""
    return coalesce(value, lit(0))
