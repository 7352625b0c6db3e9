"""Derive current and historical shipment state from events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lead,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from waybill.functions import clock, measures
from waybill.functions.evaluation import evaluate_once
from waybill.functions.stages import DELIVERED, is_active, first_event_time
from waybill.operators.events import drop_null_rows, max_event_time, shipment_events
from waybill.operators.joins import join_null_safe
from waybill.operators.ordered import (
    key_total,
    max_before,
    sum_before,
    with_running_aggregates,
)
from waybill.schema import SHIPMENT_ATTRIBUTES
from waybill.session import materialize

STATE_FIELDS = (*SHIPMENT_ATTRIBUTES, "status", "stage")


def shipments(
    events: DataFrame,
    fields: Sequence[str],
    *extra_aggs: Column,
    arrival: str = "log_id",
) -> DataFrame:
    """Return one row per shipment with its latest event's `fields`, `last_time` and `extra_aggs`.

    Events are ordered by event time, then stage, then the `arrival` column, so a late-arriving
    event never reverts a shipment's state. This uses an aggregate rather than a window so that
    heavily reused ids are partially aggregated before the shuffle, and so that it supports streams.
    """
    order_cols = ["event_time", "stage", arrival]
    event = struct(*order_cols, *[name for name in fields if name not in order_cols])
    latest = col("_latest")
    return (
        shipment_events(events)
        .withColumn("_event", evaluate_once(event))
        .groupBy("shipment_id")
        .agg(F.max("_event").alias("_latest"), *extra_aggs)
        .withColumns(
            {
                **{name: latest[name] for name in fields},
                "last_time": latest["event_time"],
            }
        )
        .drop("_latest")
    )


def first_time() -> Column:
    """Return the earliest event time as an aggregate expression for `shipments`."""
    return F.min("event_time").alias("first_time")


def shipment_state(events: DataFrame, arrival: str = "log_id") -> DataFrame:
    """Return each shipment's latest attributes and status, event time range and event count."""
    event_count = count("*").alias("event_count")
    state = shipments(events, STATE_FIELDS, first_time(), event_count, arrival=arrival)
    return state.select(
        "shipment_id", *STATE_FIELDS, "first_time", "last_time", "event_count"
    )


def active_shipments(
    log: DataFrame,
    fields: Sequence[str] = ("destination", "vehicle_id", "priority", "revenue"),
) -> DataFrame:
    """Return undelivered shipments with their idle hours as of the log's latest event time."""
    idle_hours = clock.hours_between("last_time", max_event_time(log))
    return (
        shipments(log, [*fields, "status"])
        .filter(is_active())
        .withColumn("idle_hours", idle_hours)
    )


def backlog_aging(log: DataFrame) -> DataFrame:
    """Summarize undelivered shipments per destination and status, bucketed by idle time."""
    idle_hours = col("idle_hours")
    return (
        drop_null_rows(active_shipments(log, ["destination", "revenue"]), "last_time")
        .groupBy("destination", "status")
        .agg(
            count("*").alias("shipments"),
            count_if(idle_hours < 24).alias("under_1_day"),
            count_if((idle_hours >= 24) & (idle_hours < 72)).alias("from_1_to_3_days"),
            count_if(idle_hours >= 72).alias("from_3_days"),
            measures.revenue(),
            F.max(idle_hours).alias("max_idle_hours"),
        )
    )


def current_status_counts(state: DataFrame, *group_cols: str) -> DataFrame:
    """Return shipment count and revenue grouped by `group_cols`, destination and current status."""
    return state.groupBy(*group_cols, "destination", "status").agg(
        count("*").alias("shipments"),
        measures.zero_if_null(F.sum("revenue")).alias("revenue"),
    )


def per_shipment_city_metrics(log: DataFrame) -> DataFrame:
    """Compare shipment-level metrics per destination with event-level metrics, which overcount."""
    by_event = log.groupBy("destination").agg(
        count("shipment_id").alias("event_count"),
        F.sum("revenue").alias("event_revenue"),
    )
    by_shipment = (
        shipments(log, ["destination", "weight", "revenue", "status"])
        .groupBy("destination")
        .agg(
            count("*").alias("shipments"),
            count_if(is_active()).alias("active"),
            measures.revenue(),
            measures.avg_weight(),
        )
    )
    joined = join_null_safe(by_event, by_shipment, ["destination"], "left")
    return joined.fillna(0, ["shipments", "active"])


def open_shipments_hourly(log: DataFrame) -> DataFrame:
    """Count opened, closed and still-open shipments per destination for each hour with a change."""
    intervals = shipments(
        log,
        ["destination"],
        first_time(),
        first_event_time(DELIVERED).alias("closed_at"),
    )
    changes = intervals.select(
        "destination",
        posexplode(array("first_time", "closed_at")).alias("closes", "at"),
    )
    hourly = (
        drop_null_rows(changes, "at")
        .groupBy(
            "destination", clock.period_start("at", clock.HOUR).alias("hour_start")
        )
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
    )
    # Each window partition has at most one row per hour, regardless of shipment volume.
    running_window = Window.partitionBy("destination").orderBy("hour_start")
    return hourly.withColumn(
        "open_at_end", F.sum(col("opened") - col("closed")).over(running_window)
    )


def status_as_of_daily(log: DataFrame, cutoff_hour: int = 9) -> DataFrame:
    """Return shipment count and revenue per status as of `cutoff_hour` UTC on each event date.

    Each shipment state is valid for a range of date indexes. Identical ranges are aggregated before
    being exploded into dates, which avoids producing a row per shipment and date.
    """
    events = drop_null_rows(shipment_events(log), "event_time")
    event_dates = materialize(
        events.select(clock.utc_date("event_time").alias("day")).distinct()
    )
    indexed_dates = materialize(
        with_running_aggregates(event_dates, [], ["day"], number=sum_before(lit(1)))
    )
    # A state takes effect on its event date or the following day, which maps to the next index.
    index_lookup = indexed_dates.union(
        indexed_dates.select(date_add("day", 1), col("number") + 1)
    ).distinct()

    just_before_event = timestamp_micros(unix_micros("event_time") - 1)
    effective_date = clock.utc_date(
        clock.add_seconds(just_before_event, clock.DAY - cutoff_hour * clock.HOUR)
    )
    latest_state = F.max(struct("event_time", "stage", "log_id", "status", "revenue"))
    # Each window partition has at most one row per day, regardless of the id's event count.
    shipment_window = Window.partitionBy("shipment_id").orderBy("since")
    intervals = (
        events.groupBy("shipment_id", effective_date.alias("since"))
        .agg(latest_state.alias("standing"))
        .select(
            "standing.*", "since", lead("since").over(shipment_window).alias("until")
        )
        .groupBy("status", "since", "until")
        .agg(count("*").alias("shipments"), measures.revenue())
    )

    first, last = col("first"), col("last")
    # Split each range at its coarsest power-of-two boundary, leaving few distinct subranges.
    alignment = F.pow(2, length(F.bin(first.bitwiseXOR(last))) - 1).cast("long")
    split_index = last - last % alignment
    totals = measures.sum_columns("shipments", "revenue")
    return (
        intervals.join(index_lookup.toDF("since", "first"), "since")
        .join(index_lookup.toDF("until", "end"), "until", "left")
        .withColumn(
            "last", coalesce("end", indexed_dates.groupBy().count().scalar()) - 1
        )
        .filter(first <= last)
        .withColumn(
            "half",
            explode(array(array(first, split_index - 1), array(split_index, last))),
        )
        .groupBy("status", col("half")[0].alias("first"), col("half")[1].alias("last"))
        .agg(*totals)
        .filter(first <= last)
        .withColumn("number", explode(sequence(first, last)))
        .groupBy("number", "status")
        .agg(*totals)
        .join(indexed_dates, "number")
        .select(col("day").alias("snapshot_date"), "status", "shipments", "revenue")
    )


def split_into_journeys(log: DataFrame) -> DataFrame:
    """Sessionize each id's events into journeys, starting a new one when the id is re-created."""
    order_cols = ["event_time", "stage", "log_id"]
    events = drop_null_rows(shipment_events(log), "event_time", "stage")

    # Stage 0 sorts first among equal timestamps, so a creation event precedes its journey's rows.
    creation_time = when(col("stage") == 0, col("event_time"))
    journeys = materialize(
        with_running_aggregates(
            events, ["shipment_id"], order_cols, earlier_start=max_before(creation_time)
        )
        .groupBy(
            "shipment_id", greatest(creation_time, "earlier_start").alias("created_at")
        )
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("event_count"),
            F.max("stage").alias("top_stage"),
        )
        .drop("created_at")
    )

    one = lit(1)
    numbered = with_running_aggregates(
        journeys,
        ["shipment_id"],
        ["start_time"],
        earlier=sum_before(one),
        total=key_total(one),
    )
    return numbered.select(
        "shipment_id",
        (col("earlier") + 1).cast("int").alias("journey_no"),
        "start_time",
        "end_time",
        "event_count",
        "top_stage",
        (col("total") > 1).alias("id_reused"),
    )
