"""Event-level metrics. Every event is counted, so a shipment counts once per status update."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
    window,
)

from waybill.functions import clock, measures
from waybill.functions.tariff import HIGH
from waybill.operators.events import filter_by_priority, filter_timestamped_events

DEFAULT_WINDOW = "10 seconds"
ROLLUP_SECONDS = (10, clock.MINUTE, clock.HOUR, clock.DAY)

_YEAR_ZERO_TO_EPOCH = 1970 * 366 * clock.DAY * clock.MICROS_PER_SECOND


def kpis(events: DataFrame) -> DataFrame:
    """Return one row: the count of events with a shipment id, total revenue and mean weight."""
    return events.agg(
        count("shipment_id").alias("total_shipments"),
        F.sum("revenue").alias("total_revenue"),
        measures.avg_weight(),
    )


def city_metrics(events: DataFrame) -> DataFrame:
    """Return count, revenue and mean weight per destination."""
    return events.groupBy("destination").agg(
        measures.shipment_count(), measures.revenue(), measures.avg_weight()
    )


def status_metrics(events: DataFrame) -> DataFrame:
    """Count events per status. Counts are not decremented when a shipment changes status."""
    return events.groupBy("status").count()


def vehicle_counts(events: DataFrame) -> DataFrame:
    """Count events per vehicle."""
    return events.groupBy("vehicle_id").count()


def fleet_size(per_vehicle: DataFrame) -> DataFrame:
    """Return the vehicle count as a single row, given a table with one row per vehicle."""
    return per_vehicle.agg(count("*").alias("unique_vehicles"))


def vehicle_metrics(events: DataFrame) -> DataFrame:
    """Return the exact distinct vehicle count as a single row, counting null as one vehicle."""
    return fleet_size(vehicle_counts(events))


def high_priority_metrics(events: DataFrame, priority: str = HIGH) -> DataFrame:
    """Return count and mean weight per destination for the given priority."""
    return (
        filter_by_priority(events, priority)
        .groupBy("destination")
        .agg(measures.shipment_count(), measures.avg_weight())
    )


def windowed_metrics(
    events: DataFrame, duration: str = DEFAULT_WINDOW, lateness: str | None = None
) -> DataFrame:
    """Return count and mean weight per tumbling event-time window and destination.

    Window bounds are formatted as UTC strings. `lateness` sets the watermark delay: a stream in
    append mode finalizes each window that long after its end.
    """
    timestamped, offset_micros = filter_timestamped_events(events), 0
    if lateness:
        # The watermark starts at 1970, so shift times forward to avoid dropping older events as late.
        offset_micros = _window_aligned_offset_micros(
            duration, at_least=_YEAR_ZERO_TO_EPOCH
        )
        shifted_time = timestamp_micros(unix_micros("event_time") + offset_micros)
        timestamped = timestamped.withColumn("event_time", shifted_time).withWatermark(
            "event_time", lateness
        )

    def format_bound(name: str) -> Column:
        timestamp = timestamp_micros(unix_micros(f"window.{name}") - offset_micros)
        return clock.format_utc(timestamp).alias(f"window_{name}")

    return (
        timestamped.groupBy(window("event_time", duration), "destination")
        .agg(measures.shipment_count(), measures.avg_weight())
        .select(
            format_bound("start"),
            format_bound("end"),
            "destination",
            "shipment_count",
            "avg_weight",
        )
    )


# The six result tables that summarize the event log.
SUMMARY_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpis": kpis,
    "city_metrics": city_metrics,
    "status_metrics": status_metrics,
    "vehicle_metrics": vehicle_metrics,
    "high_priority_metrics": high_priority_metrics,
    "windowed_metrics": windowed_metrics,
}


def sliding_metrics(
    events: DataFrame, duration: str = "1 hour", slide: str = "10 minutes"
) -> DataFrame:
    """Return count, revenue and mean weight per sliding event-time window and destination."""
    return (
        filter_timestamped_events(events)
        .groupBy(window("event_time", duration, slide), "destination")
        .agg(measures.shipment_count(), measures.revenue(), measures.avg_weight())
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "destination",
            "shipment_count",
            "revenue",
            "avg_weight",
        )
    )


def window_rollup(
    events: DataFrame, durations: Sequence[int] = ROLLUP_SECONDS
) -> DataFrame:
    """Return count and mean weight per destination for several window `durations`, in seconds.

    Events are aggregated once at the finest grain, then rolled up to each duration.
    """
    base_totals = (
        filter_timestamped_events(events)
        .groupBy(
            clock.period_start("event_time", gcd(*durations)).alias("start"),
            "destination",
        )
        .agg(measures.shipment_count(), *measures.additive_aggregates())
    )
    windows = [
        struct(
            lit(duration).alias("window_seconds"),
            clock.period_start("start", duration).alias("window_start"),
        )
        for duration in durations
    ]
    group_cols = ["window_seconds", "window_start", "destination"]
    return (
        base_totals.select("*", inline(array(*windows)))
        .groupBy(*group_cols)
        .agg(*measures.sum_columns("shipment_count", *measures.ADDITIVE_MEASURES))
        .select(*group_cols, "shipment_count", measures.avg_weight_from_totals())
    )


def _window_aligned_offset_micros(duration: str, at_least: int) -> Column:
    """Return the next multiple of `duration` above `at_least` microseconds, to keep windows aligned."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    window_micros = timestamp_diff(
        "MICROSECOND", epoch, epoch + lit(duration).cast("interval")
    )
    return at_least + window_micros - lit(at_least) % window_micros
