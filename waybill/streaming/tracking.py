"""Stateful streaming jobs that track individual shipments and vehicles.

State is held in built-in streaming aggregations, so hot keys are partially aggregated before the
shuffle and results are independent of event arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import BooleanType

from waybill.functions import clock, measures
from waybill.functions.stages import CREATED, DELIVERED, first_event_time
from waybill.functions.tariff import HIGH
from waybill.operators.events import (
    decode_events,
    drop_null_rows,
    filter_timestamped_events,
)
from waybill.operators.joins import join_salted
from waybill.operators.lifecycle import current_status_counts, shipment_state, shipments
from waybill.schema import DOUBLE, TIMESTAMP, TEXT, columns
from waybill.session import cached, get_shuffle_partitions
from waybill.sources.files import Folder
from waybill.sources.tables import Target
from waybill.streaming.runtime import StreamOutput, StateSize, start
from waybill.streaming.sinks import (
    IS_NEW_COLUMN,
    start_upsert_query,
    table_sink,
    with_first_seen_flag,
)

# Shipment IDs are reused, so freight is identified by this composite key.
FREIGHT_KEY_COLUMNS = ("shipment_id", "origin", "weight")

SESSION_GAP_SECONDS = 30 * clock.MINUTE

_ALERT_SCHEMA = columns(
    shipment_id=TEXT,
    created_at=TIMESTAMP,
    deadline=TIMESTAMP,
    delivered_at=TIMESTAMP,
    withdrawn=BooleanType(),
)
_DELIVERY_SCHEMA = columns(
    shipment_id=TEXT,
    origin=TEXT,
    weight=DOUBLE,
    created_at=TIMESTAMP,
    delivered_at=TIMESTAMP,
    hours=DOUBLE,
)
_PARTITIONS_PER_BUCKET = 16


def start_shipment_state(
    messages: DataFrame, target: Target, every: str | None = None
) -> StreamOutput:
    """Maintain `shipment_state`: one current row per shipment, upserted only when it changes."""
    state = shipment_state(
        decode_events(messages, keep=["msg_offset"]), arrival="msg_offset"
    )
    return start_upsert_query(
        state, target, "shipment_state", ["shipment_id"], every=every
    )


def start_current_status(
    messages: DataFrame, target: Target, every: str | None = None
) -> StreamOutput:
    """Maintain `current_status`: shipment counts by destination and current status.

    Shipments are bucketed by the arrival day of their first message, then by hash within that
    day. Counts are stored per bucket and each batch recomputes only the affected buckets, so days
    with no shipment updates are not reprocessed.
    """
    bucket_config = Folder(target.spark, target.progress("current_status_buckets"))
    buckets_per_day = int(
        bucket_config.remember(
            lambda: str(
                get_shuffle_partitions(target.spark) // _PARTITIONS_PER_BUCKET + 1
            )
        )
    )
    events = decode_events(messages, keep=["msg_offset", "arrived_at"]).withColumns(
        {
            "batch_time": current_timestamp(),
            "day": measures.zero_if_null(clock.period_number("arrived_at", clock.DAY)),
        }
    )
    # Later batches cannot change the minimum batch time, so a shipment's bucket is stable.
    first_day = F.min(struct("batch_time", "day"))["day"]
    bucket = (
        first_day * buckets_per_day + pmod(F.hash("shipment_id"), lit(buckets_per_day))
    ).alias("bucket")
    fields = ["destination", "status", "revenue"]
    latest_state = shipments(events, fields, bucket, arrival="msg_offset").drop(
        "last_time"
    )

    key_columns = ["bucket", "shipment_id"]
    state_table = target.table(
        "status_by_shipment", latest_state.schema, key_columns, partition_by=["bucket"]
    )
    bucket_counts = current_status_counts(state_table.read(), "bucket")
    counts_table = target.table(
        "status_by_bucket", bucket_counts.schema, key=["bucket"]
    )
    table = target.table("current_status", bucket_counts.drop("bucket").schema)
    write_state = table_sink(state_table, state_table.upsert)
    write_counts = table_sink(counts_table, counts_table.upsert)

    def update_counts(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            bucket_filter = _partition_filter("bucket", batch_df)
            write_state(batch_df.repartition("bucket"), batch_id)
        write_counts(
            current_status_counts(state_table.read(where=bucket_filter), "bucket"),
            batch_id,
        )
        groups = counts_table.read().groupBy("destination", "status")
        table.replace(
            groups.agg(*measures.sum_columns("shipments", "revenue")),
            batch_id,
            store_empty=True,
        )

    sink = table_sink(table, update_counts)
    query = start(
        latest_state, sink, target, "current_status", "update", StateSize.LARGE, every
    )
    return StreamOutput(query, table)


def start_overdue_alerts(
    messages: DataFrame,
    target: Target,
    priority: str = HIGH,
    sla_hours: int = 24,
    every: str | None = None,
) -> StreamOutput:
    """Maintain `overdue_shipments`: shipments of `priority` not delivered within `sla_hours`.

    Deadlines are checked against stream time (the maximum event time of any message), so
    shipments with no further events are reported too. A late-arriving event for an on-time
    delivery marks the alert as `withdrawn`, which excludes it from the result. Each batch
    evaluates only the shipments it updates and those whose deadline has not yet passed.
    """
    is_tracked_creation = (col("status") == CREATED) & (col("priority") == priority)
    # All other events are grouped under a null ID and only advance stream time.
    tracked_id = when(
        is_tracked_creation | (col("status") == DELIVERED), col("shipment_id")
    )
    tracked_shipments = (
        filter_timestamped_events(decode_events(messages))
        .groupBy(tracked_id.alias("shipment_id"))
        .agg(
            F.min(when(is_tracked_creation, col("event_time"))).alias("created_at"),
            first_event_time(DELIVERED).alias("delivered_at"),
            F.max("event_time").alias("last_time"),
        )
    )

    alerts_table = target.table("overdue_shipments", _ALERT_SCHEMA, key=["shipment_id"])
    # Holds shipments that may still become overdue, plus one null-ID row that stores stream time.
    pending_table = target.table("awaited_shipments", tracked_shipments.schema)
    write_alerts = table_sink(alerts_table, alerts_table.upsert)
    deadline = clock.add_seconds("created_at", sla_hours * clock.HOUR)
    is_on_time = coalesce(col("delivered_at") <= deadline, lit(False))

    def update_alerts(batch_df: DataFrame, batch_id: str) -> None:
        previous_pending = pending_table.read()
        with cached(batch_df):
            stream_time_df = batch_df.union(previous_pending).agg(
                F.max("last_time").alias("last_time")
            )
            previous_time = _max_time_literal(previous_pending)
            stream_time = _max_time_literal(stream_time_df)
            merged = batch_df.union(
                previous_pending.join(batch_df, "shipment_id", "left_anti")
            )
            candidates = drop_null_rows(merged, "shipment_id", "created_at")
            # Only a shipment that was due before this batch can have an alert to withdraw.
            past_due = candidates.filter(
                deadline < when(is_on_time, previous_time).otherwise(stream_time)
            )
            write_alerts(
                past_due.withColumns({"deadline": deadline, "withdrawn": is_on_time}),
                batch_id,
            )
            pending = candidates.filter((deadline >= stream_time) & ~is_on_time)
            pending_table.replace(
                pending.unionByName(stream_time_df, allowMissingColumns=True), batch_id
            )

    sink = table_sink(pending_table, update_alerts)
    query = start(
        tracked_shipments,
        sink,
        target,
        "overdue_shipments",
        "update",
        StateSize.LARGE,
        every,
    )
    return StreamOutput(
        query,
        alerts_table,
        lambda alerts: alerts.filter("NOT withdrawn").drop("withdrawn"),
    )


def start_delivery_matching(
    messages: DataFrame, target: Target, max_hours: int = 168, every: str | None = None
) -> StreamOutput:
    """Maintain `deliveries`: each delivery joined to its creations up to `max_hours` earlier.

    Either event may arrive first, with unbounded delay, so all distinct creations and deliveries
    are stored in `journey_ends`, partitioned into periods of `max_hours`. Each batch joins its new
    events on the freight key with each other and with stored events in the same or adjacent
    periods. Unlike a stream-stream join, this allows a skewed key to be salted across tasks.
    """
    max_seconds = max_hours * clock.HOUR
    events = decode_events(messages).filter(col("status").isin(CREATED, DELIVERED))
    endpoint_events = filter_timestamped_events(
        drop_null_rows(events, *FREIGHT_KEY_COLUMNS)
    ).select(
        *FREIGHT_KEY_COLUMNS,
        "status",
        "event_time",
        clock.period_number("event_time", max_seconds).alias("period"),
    )
    state_table = target.table(
        "journey_ends", endpoint_events.schema, partition_by=["period"]
    )
    table = target.table("deliveries", _DELIVERY_SCHEMA)
    write_matches = table_sink(table, table.upsert)

    def match_deliveries(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df.filter(IS_NEW_COLUMN).drop(IS_NEW_COLUMN)) as new_df:
            period = col("period")
            candidate_periods = new_df.select(
                explode(sequence(period - 1, period + 1)).alias("period")
            )
            stored_df = state_table.read(
                where=_partition_filter("period", candidate_periods)
            )
            matches = _join_creations_to_deliveries(
                new_df, new_df.union(stored_df), max_seconds
            ).union(_join_creations_to_deliveries(stored_df, new_df, max_seconds))
            write_matches(matches, batch_id)
            state_table.upsert(new_df, batch_id)

    sink = table_sink(state_table, match_deliveries)
    query = start(
        with_first_seen_flag(endpoint_events),
        sink,
        target,
        "deliveries",
        "update",
        StateSize.LARGE,
        every,
    )
    return StreamOutput(query, table)


def start_vehicle_activity(
    messages: DataFrame,
    target: Target,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> StreamOutput:
    """Maintain `vehicle_activity`: events aggregated per vehicle and time slot of `gap_seconds`.

    Events in the same slot always share a session, so `vehicle_sessions` can derive exact sessions
    from the slots. A late event updates one slot, whereas a stored session would need retracting.
    """
    activity = (
        filter_timestamped_events(drop_null_rows(decode_events(messages), "vehicle_id"))
        .groupBy(
            "vehicle_id", clock.period_number("event_time", gap_seconds).alias("slot")
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("events"),
            count_if(col("status") == DELIVERED).alias("deliveries"),
        )
    )
    return start_upsert_query(
        activity, target, "vehicle_activity", ["vehicle_id", "slot"], every=every
    )


def vehicle_sessions(
    activity: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize `vehicle_activity`, splitting on inactivity longer than `gap_seconds`."""
    # The window processes one row per slot, regardless of a vehicle's event volume.
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
    idle_seconds = clock.seconds_between(
        lag("last_time").over(vehicle_window), "first_time"
    )
    return (
        activity.withColumn("after_gap", idle_seconds > gap_seconds)
        .withColumn("session", count_if("after_gap").over(vehicle_window))
        .groupBy("vehicle_id", "session")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *measures.sum_columns("events", "deliveries"),
        )
        .drop("session")
    )


def _join_creations_to_deliveries(
    creations: DataFrame, deliveries: DataFrame, max_seconds: int
) -> DataFrame:
    period = col("period")
    created = creations.filter(col("status") == CREATED).select(
        *FREIGHT_KEY_COLUMNS,
        explode(array(period, period + 1)).alias("period"),
        col("event_time").alias("created_at"),
    )
    delivered = deliveries.filter(col("status") == DELIVERED).select(
        *FREIGHT_KEY_COLUMNS, period, col("event_time").alias("delivered_at")
    )
    return (
        join_salted(
            created, delivered, [*FREIGHT_KEY_COLUMNS, "period"], spread_by="created_at"
        )
        .filter(
            clock.micros_between("created_at", "delivered_at").between(
                0, max_seconds * clock.MICROS_PER_SECOND
            )
        )
        .withColumn("hours", clock.hours_between("created_at", "delivered_at"))
    )


def _partition_filter(partition_column: str, df: DataFrame) -> Column:
    """Build a filter for the partitions in `df`. They are time-based, so the collect is bounded."""
    return col(partition_column).isin(
        [value for (value,) in df.select(partition_column).distinct().collect()]
    )


def _max_time_literal(df: DataFrame) -> Column:
    micros = df.agg(unix_micros(F.max("last_time"))).first()[0]
    return timestamp_micros(lit(micros).cast("long"))
