"""Keep the event log small by archiving delivered shipments after a retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros
from pyspark.sql.types import DateType, StructType

from waybill.functions import clock
from waybill.functions.stages import DELIVERED
from waybill.operators.events import with_event_time
from waybill.operators.lifecycle import shipments
from waybill.schema import LOG_SCHEMA, columns
from waybill.session import (
    materialize,
    release,
    session_settings,
    get_shuffle_partitions,
)
from waybill.sources.tables import Table, Target

RETENTION_HOURS = 168

_ARCHIVE_SCHEMA = StructType([*LOG_SCHEMA, *columns(delivery_date=DateType())])


def get_live_table(target: Target) -> Table:
    """Return the table of unarchived events, each identified by its `log_id`."""
    return target.table("live_log", LOG_SCHEMA)


def get_archive_table(target: Target) -> Table:
    """Return the table of archived events, partitioned by shipment delivery date."""
    return target.table("archived_log", _ARCHIVE_SCHEMA, partition_by=["delivery_date"])


def archive_delivered(target: Target, retention_hours: int = RETENTION_HOURS) -> None:
    """Archive all events of shipments delivered over `retention_hours` before the latest event.

    Rows are first added to the archive, if not already present, and only then removed from the
    live log. If a run fails between the two writes, the next run completes the move.

    A single join tags the rows for both tables, and retained rows are written only once. Full rows
    are shuffled a second time only when recovering from a failed run.
    """
    live_table = get_live_table(target)
    archive_table = get_archive_table(target)
    event_log = live_table.read()
    bounds = with_event_time(event_log).agg(
        F.min("log_id"), unix_micros(F.max("event_time"))
    )
    min_log_id, max_event_micros = bounds.first()
    if max_event_micros is None:
        return
    cutoff = max_event_micros - retention_hours * clock.HOUR * clock.MICROS_PER_SECOND
    expired_shipments = materialize(
        shipments(event_log, ["status"])
        .filter((col("status") == DELIVERED) & (unix_micros("last_time") < cutoff))
        .select("shipment_id", clock.utc_date("last_time").alias("delivery_date"))
    )
    archived_ids = archive_table.read(where=col("log_id") >= min_log_id).select(
        "log_id"
    )
    overlapping_ids = materialize(
        event_log.select("log_id").join(archived_ids, "log_id", "left_semi")
    )
    needs_recovery = not overlapping_ids.isEmpty()
    if needs_recovery or not expired_shipments.isEmpty():
        pending_df = (
            event_log.join(overlapping_ids, "log_id", "left_anti")
            if needs_recovery
            else event_log
        )
        # Build the hash table on the narrow side to avoid sorting full rows, which would spill.
        tagged_df = pending_df.join(
            expired_shipments.hint("shuffle_hash"), "shipment_id", "left"
        )
        # Archive tasks sort by date, so size each read partition to match one join partition.
        read_conf = {
            "spark.sql.files.minPartitionNum": str(get_shuffle_partitions(target.spark))
        }
        with live_table.split(tagged_df, isnotnull("delivery_date")) as (
            to_archive,
            retained,
        ):
            with session_settings(target.spark, read_conf):
                archive_table.upsert(to_archive)
            live_table.replace(retained, store_empty=True)
    release(expired_shipments, overlapping_ids)
