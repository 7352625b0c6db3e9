"""Revenue and pricing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import revenue
from waybill.sources import datasets


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and weight by origin, destination and priority, with all subtotals."""
    return revenue.revenue_cube(datasets.log(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily booked revenue per destination, with seven-day and running totals."""
    return revenue.revenue_trend(datasets.log(spark, data_dir))


def tariff_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts undercharged and overcharged relative to the standard tariff."""
    return revenue.tariff_leakage(datasets.log(spark, data_dir))


def reprice_by_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each historical shipment using the proposed rate effective at its start time."""
    log = datasets.log(spark, data_dir)
    rate_cards = datasets.rate_cards(spark, data_dir)
    return revenue.reprice_by_rate_card(log, rate_cards)
