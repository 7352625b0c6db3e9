"""Approximate queries that run in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import sketches
from waybill.sources import datasets
from waybill.sources.tables import Target


def weight_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of weight per destination and priority."""
    return sketches.weight_quantiles(datasets.log(spark, data_dir))


def heavy_hitter_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle IDs with over 1% of all events, such as pooled or default IDs."""
    return sketches.heavy_hitter_vehicles(datasets.log(spark, data_dir))


def rolling_distinct_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily sketches per destination and use them to estimate 7-day distinct counts."""
    daily_sketches = sketches.daily_sketches(datasets.log(spark, data_dir))
    sketch_table = Target(spark, target).table("daily_sketches", daily_sketches.schema)
    sketch_table.replace(daily_sketches, store_empty=True)
    return sketches.rolling_distinct(sketch_table.read())
