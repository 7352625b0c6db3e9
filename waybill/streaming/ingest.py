"""Ingestion jobs: deduplication, validation and late event detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waybill import schema
from waybill.operators.events import decode_events, is_blank, filter_timestamped_events
from waybill.operators.lateness import ALLOWED_LATENESS_SECONDS, late_events
from waybill.operators.quality import with_rule_violations
from waybill.session import cached
from waybill.sources.tables import Table, Target
from waybill.streaming.runtime import StreamOutput, StateSize, start
from waybill.streaming.sinks import IS_NEW_COLUMN, table_sink, with_first_seen_flag

_PARTITION_COLUMN = "msg_partition"
_CLEAN_EVENT_SCHEMA = StructType(
    [schema.MESSAGE_SCHEMA["msg_offset"], *schema.EVENT_SCHEMA]
)
_QUARANTINE_SCHEMA = StructType(
    [
        *schema.MESSAGE_SCHEMA,
        *schema.columns(shipment_id=schema.TEXT, reasons=schema.TEXT),
    ]
)


def keep_first_copies(
    stream: DataFrame, target: Target, name: str, every: str | None = None
) -> StreamOutput:
    """Deduplicate `stream`, appending the first occurrence of each row to the named table."""
    flagged = with_first_seen_flag(stream)
    table = target.table(name, stream.schema)
    sink = table_sink(
        table,
        lambda batch_df, batch_id: table.upsert(
            batch_df.filter(IS_NEW_COLUMN), batch_id
        ),
    )
    return StreamOutput(
        start(flagged, sink, target, name, "update", StateSize.LARGE, every), table
    )


def start_deduplication(
    messages: DataFrame, target: Target, every: str | None = None
) -> StreamOutput:
    """Deduplicate events into `unique_events`, no matter how far apart duplicates arrive."""
    events = decode_events(messages).filter(~is_blank())
    return keep_first_copies(events, target, "unique_events", every)


def clean_table(target: Target) -> Table:
    """Return the table of events that passed validation."""
    return target.table("clean_events", _CLEAN_EVENT_SCHEMA)


def quarantine_table(target: Target) -> Table:
    """Return the table of invalid raw messages and the names of the rules they violated."""
    return target.table("quarantine", _QUARANTINE_SCHEMA)


def start_validation(
    messages: DataFrame, cities: DataFrame, target: Target, every: str | None = None
) -> StreamingQuery:
    """Validate each message and route it to exactly one of the clean and quarantine tables."""
    validated = with_rule_violations(
        decode_events(messages, keep=schema.MESSAGE_SCHEMA.names), cities
    )
    is_valid = col("reasons") == ""
    annotated = validated.withColumn(
        "reasons", array_join("broken_rules", ",")
    ).withColumn("value", when(~is_valid, col("value")))
    write_clean, write_quarantine = (
        table_sink(table, table.upsert)
        for table in (clean_table(target), quarantine_table(target))
    )

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            write_clean(batch_df.filter(is_valid), batch_id)
            write_quarantine(batch_df.filter(~is_valid), batch_id)

    return start(
        annotated.drop("broken_rules"), route_batch, target, "validation", every=every
    )


def start_late_events(
    messages: DataFrame,
    target: Target,
    allowed_lateness_seconds: float = ALLOWED_LATENESS_SECONDS,
    every: str | None = None,
) -> StreamOutput:
    """Maintain `late_events`: events too far behind the maximum event time at earlier offsets.

    A watermark advances only between batches and does not expose the rows it drops. Here stream
    time advances per message, so the result is independent of batch boundaries. If the messages
    have a `msg_partition`, stream time is tracked per partition.
    """
    if _PARTITION_COLUMN not in messages.columns:
        messages = messages.withColumn(_PARTITION_COLUMN, lit(0))
    events = filter_timestamped_events(
        decode_events(messages, keep=[_PARTITION_COLUMN, "msg_offset"])
    ).select(
        _PARTITION_COLUMN, "msg_offset", "shipment_id", "destination", "event_time"
    )
    late_table = target.table(
        "late_events", events.withColumn("seconds_behind", lit(0.0)).schema
    )
    stream_time_table = target.table(
        "stream_clock", events.select(_PARTITION_COLUMN, "event_time").schema
    )
    write_late = table_sink(late_table, late_table.upsert)

    def record_late_events(batch_df: DataFrame, batch_id: str) -> None:
        previous_times = stream_time_table.read()
        with cached(batch_df):
            write_late(
                late_events(
                    batch_df,
                    previous_times,
                    [_PARTITION_COLUMN],
                    allowed_lateness_seconds,
                ),
                batch_id,
            )
            # Write stream times last, so a retried batch is compared against the same values.
            times_by_partition = (
                batch_df.select(previous_times.columns)
                .union(previous_times)
                .groupBy(_PARTITION_COLUMN)
            )
            stream_time_table.replace(
                times_by_partition.agg(F.max("event_time").alias("event_time")),
                batch_id,
            )

    sink = table_sink(stream_time_table, record_late_events)
    return StreamOutput(
        start(events, sink, target, "late_events", every=every), late_table
    )
