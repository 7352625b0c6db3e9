"""Operations dashboard queries. They count events, not distinct shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from waybill.operators import metrics, reports
from waybill.session import materialize
from waybill.sources import datasets
from waybill.sources.tables import Target


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall event count, revenue and mean weight."""
    return metrics.kpis(datasets.log(spark, data_dir))


def city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, revenue and mean weight per destination."""
    return metrics.city_metrics(datasets.log(spark, data_dir))


def status_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per status."""
    return metrics.status_metrics(datasets.log(spark, data_dir))


def vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per vehicle."""
    return metrics.vehicle_counts(datasets.log(spark, data_dir))


def vehicle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vehicles, treating null as one distinct value."""
    return metrics.vehicle_metrics(datasets.log(spark, data_dir))


def high_priority_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean weight of high-priority events per destination."""
    return metrics.high_priority_metrics(datasets.log(spark, data_dir))


def windowed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count and mean weight per 10-second window and destination."""
    return metrics.windowed_metrics(datasets.log(spark, data_dir))


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up destination metrics by 10 seconds, minute, hour and day, for drill-down charts."""
    return metrics.window_rollup(datasets.log(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs with their display strings."""
    return reports.kpi_summary(kpis(spark, data_dir), vehicle_metrics(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status's percentage of all events."""
    return reports.status_share(status_metrics(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations by event count, ascending."""
    return reports.city_ranking(materialize(city_metrics(spark, data_dir)))


def high_priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations by high-priority event count, descending."""
    return reports.high_priority_ranking(
        materialize(high_priority_metrics(spark, data_dir))
    )


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10 rows of the 10-second destination metrics."""
    return reports.latest_windows(windowed_metrics(spark, data_dir))


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 15 events in the log."""
    return reports.recent_events(datasets.log(spark, data_dir), last_tiebreak="log_id")
