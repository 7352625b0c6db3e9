"""Data quality queries for the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import lateness, quality, volume
from waybill.sources import datasets


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged event and event format or tariff rule it violates."""
    log = datasets.log(spark, data_dir)
    cities = datasets.cities(spark, data_dir)
    return quality.contract_violations(log, cities)


def transition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with an invalid start, a skipped or repeated stage, or changed attributes."""
    return quality.transition_violations(datasets.log(spark, data_dir))


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field by day to detect producers that start sending malformed values."""
    return quality.feed_quality_daily(datasets.log(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types observed in payloads, including undeclared ones."""
    return quality.payload_schema_drift(datasets.messages(spark, data_dir))


def broken_message_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily decoding failures by cause to distinguish transport from producer errors."""
    return quality.broken_message_causes(datasets.messages(spark, data_dir))


def lost_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where events are missing for stages that shipments have already passed."""
    return quality.lost_stage_events(datasets.log(spark, data_dir))


def ingest_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between event time and arrival on the topic, per hour."""
    return lateness.ingest_lag_hourly(datasets.messages(spark, data_dir))


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data that 10-second windows would drop at each of five watermark delays."""
    return lateness.watermark_sizing(datasets.messages(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a destination's event volume far exceeds its time-of-day baseline."""
    return volume.volume_spikes(datasets.log(spark, data_dir))
