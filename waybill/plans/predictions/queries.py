"""Queries that train a model and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from waybill.models.delivery_time import evaluate_delivery_times
from waybill.models.lane_segments import segment_lanes
from waybill.models.stall_risk import evaluate_stall_risk
from waybill.models.volume_forecast import evaluate_volume_forecast
from waybill.sources import datasets


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shipment's delivery time from features available at creation."""
    return evaluate_delivery_times(
        datasets.log(spark, data_dir), datasets.cities(spark, data_dir)
    )


def stall_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shipment's risk, as of creation, of not being delivered within a week."""
    return evaluate_stall_risk(datasets.log(spark, data_dir))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week forecast of hourly volume per city, alongside the actuals."""
    return evaluate_volume_forecast(
        datasets.log(spark, data_dir), datasets.cities(spark, data_dir)
    )


def lane_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lanes into four segments by volume, weight and priority, for network planning."""
    return segment_lanes(
        datasets.log(spark, data_dir), datasets.cities(spark, data_dir)
    )
