"""Compute incremental updates to stored tables from a batch of new events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from waybill.functions import clock, measures
from waybill.operators.events import (
    is_blank,
    filter_timestamped_events,
    with_event_time,
)
from waybill.operators.joins import broadcast_if_small, join_null_safe
from waybill.operators.lifecycle import STATE_FIELDS
from waybill.operators.ordered import min_before, sum_before, with_running_aggregates
from waybill.schema import EVENT_FIELDS
from waybill.session import materialize


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return one row per distinct event with its minimum `log_id`, `event_date` and `copies`."""
    deduplicated = log.groupBy(*EVENT_FIELDS).agg(
        F.min("log_id").alias("log_id"), count("*").alias("copies")
    )
    event_date = clock.utc_date("event_time").alias("event_date")
    return with_event_time(deduplicated).select(
        "log_id", *EVENT_FIELDS, event_date, "copies"
    )


def compute_state_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged state and `merge_action` for each shipment in `incoming`.

    Both inputs are shipment states. Stored values are retained only if they are strictly newer by
    event time, then stage.
    """

    def recency_key(table_alias: str) -> Column:
        return struct(f"{table_alias}.last_time", f"{table_alias}.stage")

    def latest_value(name: str) -> Column:
        stored_if_newer = when(
            recency_key("stored") > recency_key("incoming"), col(f"stored.{name}")
        )
        return stored_if_newer.otherwise(col(f"incoming.{name}")).alias(name)

    stored_count = col("stored.event_count")
    joined = incoming.alias("incoming").join(
        stored.alias("stored"), "shipment_id", "left"
    )
    return joined.select(
        "shipment_id",
        *map(latest_value, STATE_FIELDS),
        least("stored.first_time", "incoming.first_time").alias("first_time"),
        greatest("stored.last_time", "incoming.last_time").alias("last_time"),
        (measures.zero_if_null(stored_count) + col("incoming.event_count")).alias(
            "event_count"
        ),
        when(stored_count.isNull(), "inserted")
        .otherwise("updated")
        .alias("merge_action"),
    )


def classify_merge_outcomes(history: DataFrame, events: DataFrame) -> DataFrame:
    """Add an `outcome` to decoded messages: blank, already logged, duplicate in the batch, or new.

    `matched_log_id` is the minimum `log_id` of the matching events in `history`, and may be null
    even when there is a match. Identical events are sorted together, history first, which avoids
    a self-join that would explode on heavily duplicated events.
    """
    candidates = _prune_history_by_date(events, history.filter(~is_blank()))
    logged_events = materialize(
        candidates.groupBy(*EVENT_FIELDS).agg(F.min("log_id").alias("log_id"))
    )
    combined = with_running_aggregates(
        logged_events.unionByName(events, allowMissingColumns=True),
        EVENT_FIELDS,
        ["msg_offset"],
        known_copies=sum_before(isnull("msg_offset").cast("long")),
        first_offset=min_before("msg_offset"),
        matched_log_id=min_before("log_id"),
    )
    outcome = (
        when(is_blank(), "blank")
        .when(col("known_copies") > 0, "already_logged")
        .when(isnotnull("first_offset"), "repeat")
        .otherwise("inserted")
    )
    return combined.filter(isnotnull("msg_offset")).select(
        *events.columns, outcome.alias("outcome"), "matched_log_id"
    )


def daily_totals(events: DataFrame) -> DataFrame:
    """Return additive totals per event date and destination, marked as not restated."""
    return (
        filter_timestamped_events(events)
        .groupBy(clock.utc_date("event_time").alias("event_date"), "destination")
        .agg(
            measures.shipment_count(),
            *measures.additive_aggregates(),
            count("*").alias("events"),
        )
        .withColumns({"added_events": lit(0).cast("long"), "restated": lit(False)})
    )


def restated_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Restate all rows for the dates present in `incoming`. Both inputs are `daily_totals`."""
    affected = stored.join(incoming, "event_date", "left_semi")
    return (
        affected.unionByName(incoming.withColumn("added_events", col("events")))
        .groupBy("event_date", "destination")
        .agg(
            *measures.sum_columns(
                "shipment_count", *measures.ADDITIVE_MEASURES, "events", "added_events"
            )
        )
        .withColumn("restated", lit(True))
    )


def _prune_history_by_date(events: DataFrame, history: DataFrame) -> DataFrame:
    """Filter `history` to the dates in `events` to avoid shuffling rows that cannot match."""

    def with_event_date(df: DataFrame) -> DataFrame:
        return with_event_time(df).withColumn(
            "event_date", clock.utc_date("event_time")
        )

    dates = broadcast_if_small(
        materialize(with_event_date(events).select("event_date").distinct())
    )
    return join_null_safe(with_event_date(history), dates, ["event_date"], "left_semi")
