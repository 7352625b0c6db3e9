"""Event lateness, measured against broker arrival time and the stream's maximum event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from waybill.functions import clock
from waybill.functions.measures import zero_if_null
from waybill.operators.events import (
    decode_events,
    filter_timestamped_events,
    with_event_time,
)
from waybill.operators.ordered import max_before, with_running_aggregates
from waybill.operators.percentiles import (
    percentile,
    rank_values,
    row_count,
    value_count,
)
from waybill.session import materialize

ALLOWED_LATENESS_SECONDS = 10
CANDIDATE_DELAYS = (10, clock.MINUTE, 10 * clock.MINUTE, clock.HOUR, clock.DAY)


def ingest_lag_hourly(
    messages: DataFrame, lag_threshold: float = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Compute ingest lag statistics (event time to broker arrival, in seconds) per arrival hour."""
    lags = with_event_time(decode_events(messages, keep=["arrived_at"])).select(
        clock.period_start("arrived_at", clock.HOUR).alias("arrival_hour"),
        clock.seconds_between("event_time", "arrived_at").alias("lag"),
    )
    delayed_count = when(col("lag") > lag_threshold, col("copies")).otherwise(0)
    return (
        rank_values(lags, ["arrival_hour"], "lag")
        .groupBy("arrival_hour")
        .agg(
            row_count().alias("messages"),
            value_count().alias("timed"),
            F.sum(delayed_count).alias("delayed"),
            percentile("lag", 0.5).alias("median_lag"),
            percentile("lag", 0.99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def with_max_prior_event_time(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add `clock`, the maximum `event_time` of rows with the same key and a lower `msg_offset`."""
    return with_running_aggregates(
        events, keys, ["msg_offset"], clock=max_before("event_time")
    )


def late_events(
    events: DataFrame,
    prior_max_times: DataFrame,
    keys: Sequence[str],
    allowed_lateness: float = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Return events over `allowed_lateness` seconds behind their key's running max event time.

    The running maximum starts from the key's `event_time` in `prior_max_times`, if present.
    """
    lateness = clock.seconds_between("event_time", greatest("clock", "earlier_clock"))
    return (
        with_max_prior_event_time(events, keys)
        .join(
            prior_max_times.withColumnRenamed("event_time", "earlier_clock"),
            list(keys),
            "left",
        )
        .select(*events.columns, lateness.alias("seconds_behind"))
        .filter(col("seconds_behind") > allowed_lateness)
    )


def watermark_sizing(
    messages: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    window_seconds: int = 10,
) -> DataFrame:
    """For each watermark delay, count the events that would arrive after their window closed."""
    events = filter_timestamped_events(decode_events(messages, keep=["msg_offset"]))
    event_times = with_max_prior_event_time(
        materialize(events.select("msg_offset", "event_time"))
    )

    window_end = (
        clock.period_number("event_time", window_seconds) + 1
    ) * window_seconds
    seconds_past_end = unix_seconds("clock") - window_end
    per_window = event_times.groupBy(window_end).agg(
        count("*").alias("events"),
        array(*[count_if(seconds_past_end >= delay) for delay in delays]).alias("lost"),
    )

    def build_loss_metrics(delay: int, lost_count: Column) -> Column:
        return struct(
            lit(delay).alias("delay_seconds"),
            zero_if_null(F.sum(lost_count)).alias("lost_events"),
            (100.0 * F.sum(lost_count) / F.sum("events")).alias("lost_pct"),
            count_if(lost_count > 0).alias("affected_windows"),
        )

    metrics = [
        build_loss_metrics(delay, col("lost")[i]) for i, delay in enumerate(delays)
    ]
    return per_window.agg(array(*metrics).alias("outcomes")).select(inline("outcomes"))
