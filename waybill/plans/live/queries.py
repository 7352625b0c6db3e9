"""Queries that run all or part of the streaming job and return its stored output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from waybill.operators.events import decode_events
from waybill.operators.joins import full_outer_join_null_safe
from waybill.operators.reports import audit_panel, dashboard_panels, union_result_tables
from waybill.sources import datasets
from waybill.sources.ordering import stream_in_order
from waybill.sources.tables import Target
from waybill.streaming import live


def stream_raw_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode each message and append it to the event log exactly once."""
    return live.start_log(
        _read_event_stream(spark, data_dir), Target(spark, target)
    ).drained()


def stream_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the running event count, revenue and mean weight."""
    return _run_summary("kpis", spark, data_dir, target)


def stream_city_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the running event count, revenue and mean weight per destination."""
    return _run_summary("city_metrics", spark, data_dir, target)


def stream_status_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the running event count per status."""
    return _run_summary("status_metrics", spark, data_dir, target)


def stream_vehicle_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain an exact running count of distinct vehicles."""
    return _run_summary("vehicle_metrics", spark, data_dir, target)


def stream_high_priority_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the running count and mean weight of high-priority events per destination."""
    return _run_summary("high_priority_metrics", spark, data_dir, target)


def stream_windowed_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain 10-second windows per destination, merging late events with no lateness limit."""
    return _run_summary("windowed_metrics", spark, data_dir, target)


def stream_windows_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each 10-second destination window once it has closed, then evict its state."""
    settings = replace(live.AVAILABLE_NOW_SETTINGS, lateness=live.DEFAULT_LATENESS)
    output = Target(spark, target)
    events = decode_events(stream_in_order(datasets.messages(spark, data_dir), output))
    return live.start_summary("windowed_metrics", events, output, settings).drained()


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_events(datasets.message_stream(spark, data_dir))


def _run_summary(
    name: str, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    return live.start_summary(
        name, _read_event_stream(spark, data_dir), Target(spark, target)
    ).drained()
