"""Event volume per destination over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, timestamp_seconds

from waybill.functions import clock
from waybill.functions.measures import zero_if_null
from waybill.operators.events import drop_null_rows, filter_timestamped_events
from waybill.session import materialize


def hourly_volume(events: DataFrame) -> DataFrame:
    """Compute the event count and earliest event time per destination and epoch `hour`."""
    return (
        filter_timestamped_events(events)
        .groupBy(
            "destination", clock.period_number("event_time", clock.HOUR).alias("hour")
        )
        .agg(count("*").alias("events"), F.min("event_time").alias("first_time"))
    )


def volume_spikes(
    events: DataFrame, days: int = 7, factor: float = 3, min_events: int = 10
) -> DataFrame:
    """Detect hours in which a destination's event count exceeds `factor` times its baseline.

    The baseline is the mean for the same hour of day over the preceding `days`. Hours without a
    full lookback period are excluded.
    """
    hourly = materialize(hourly_volume(drop_null_rows(events, "destination")))
    warmup_end = clock.add_seconds(
        hourly.agg(F.min("first_time")).scalar(), days * clock.DAY
    )
    lookback_window = (
        Window.partitionBy("destination", pmod("hour", lit(24)))
        .orderBy("hour")
        .rangeBetween(-24 * days, -1)
    )
    return (
        hourly.withColumn("usual", zero_if_null(F.sum("events").over(lookback_window)))
        .withColumn("hour_start", timestamp_seconds(col("hour") * clock.HOUR))
        .filter(col("hour_start") >= warmup_end)
        .filter(
            (col("events") >= min_events)
            & (col("events") * days > col("usual") * factor)
        )
        .select(
            "destination",
            "hour_start",
            "events",
            (col("usual") / days).alias("baseline"),
        )
    )
