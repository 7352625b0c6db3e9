"""Shipment lifecycle queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import lifecycle, transit
from waybill.sources import datasets


def shipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every shipment."""
    return lifecycle.shipment_state(datasets.log(spark, data_dir))


def active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undelivered shipments with the time since their last event."""
    return lifecycle.active_shipments(datasets.log(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize where undelivered shipments are stalled, for how long, and their revenue."""
    return lifecycle.backlog_aging(datasets.log(spark, data_dir))


def per_shipment_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipment-level and event-level metrics for each destination."""
    return lifecycle.per_shipment_city_metrics(datasets.log(spark, data_dir))


def open_shipments_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open shipments per destination over time."""
    return lifecycle.open_shipments_hourly(datasets.log(spark, data_dir))


def status_as_of_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by status as of 09:00 UTC each day."""
    return lifecycle.status_as_of_daily(datasets.log(spark, data_dir))


def reused_id_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each shipment ID's events into separate journeys, since producers reuse IDs."""
    return lifecycle.split_into_journeys(datasets.log(spark, data_dir))


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's stage timestamps and total delivery time."""
    return transit.shipment_milestones(datasets.log(spark, data_dir))


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status funnel for each daily cohort of new shipments."""
    return transit.status_funnel(datasets.log(spark, data_dir))


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and elapsed time of each status transition."""
    return transit.status_transition_matrix(datasets.log(spark, data_dir))


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dwell time in each stage by destination and priority."""
    return transit.stage_dwell_times(datasets.log(spark, data_dir))


def lane_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, revenue and delivery times by origin-destination pair."""
    return transit.lane_delivery_times(datasets.log(spark, data_dir))


def on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time delivery rate: within 24 hours for high priority, 48 otherwise."""
    return transit.on_time_delivery(datasets.log(spark, data_dir))


def promise_keeping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure compliance with each lane-specific or default delivery SLA."""
    log = datasets.log(spark, data_dir)
    promises = datasets.delivery_promises(spark, data_dir)
    return transit.promise_keeping(log, promises)
