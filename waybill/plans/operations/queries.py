"""Queries that run a job and return the data it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waybill.functions.measures import avg_weight_from_totals
from waybill.jobs import archive, daily, history, maintenance
from waybill.operators.events import decode_events
from waybill.operators.joins import full_outer_join_null_safe
from waybill.operators.reports import union_result_tables
from waybill.session import materialize
from waybill.sources import datasets
from waybill.sources.tables import Target
from waybill.sources.topics import FolderTopic

# Batch IDs that a table records once it has ingested the saved messages or the saved log.
_SAVED_MESSAGES = "saved-messages"
_SAVED_LOG = "saved-log"


def daily_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish bookings after the saved message backlog, process both, and verify the tables."""
    output = Target(spark, target)
    topic = FolderTopic.inside(output, backlog=datasets.message_dump(spark, data_dir))
    return daily.run_daily(
        datasets.bookings(spark, data_dir), topic, output, run_id="saved"
    )


def shipment_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipment state table from the log, upsert new events, and return the table."""
    output = Target(spark)
    maintenance.build_state(datasets.log(spark, data_dir), output)
    maintenance.merge_state(_read_new_events(spark, data_dir), output, _SAVED_MESSAGES)
    return maintenance.get_state_table(output).read()


def restate_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily metrics from the log, restate dates with new events, and return the metrics."""
    output = Target(spark)
    maintenance.build_daily_totals(datasets.log(spark, data_dir), output)
    maintenance.restate_daily_totals(
        _read_new_events(spark, data_dir), output, _SAVED_MESSAGES
    )
    daily_totals = maintenance.get_daily_table(output).read()
    metric_cols = ["shipment_count", "revenue", avg_weight_from_totals()]
    return daily_totals.select(
        "event_date", "destination", *metric_cols, "added_events", "restated"
    )


def log_merge_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing messages into a copy of the log and return each message's merge outcome."""
    output = Target(spark)
    log = datasets.log(spark, data_dir)
    events = materialize(_read_new_events(spark, data_dir))
    output.table("shipments").replace(log, _SAVED_LOG)
    return maintenance.merge_into_log(
        events, output, numbered_log=log, log_batch=_SAVED_LOG
    )


def compact_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the deduplicated log, partitioned by event date."""
    return maintenance.compact_log(
        datasets.log(spark, data_dir), Target(spark, target)
    ).read()


def repair_event_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a log copy with spellings and times normalized and missing values filled."""
    log = datasets.log(spark, data_dir)
    cities = datasets.cities(spark, data_dir)
    return maintenance.repair_log(log, cities, Target(spark, target)).read()


def shipment_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the tracking history table from the log, update it with new events, and return it."""
    output = Target(spark, target)
    history.build_history(datasets.log(spark, data_dir), output)
    history.update_history(_read_new_events(spark, data_dir), output, _SAVED_MESSAGES)
    return history.get_history_table(output).read()


def archive_delivered_shipments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retention_hours: int = archive.RETENTION_HOURS,
) -> DataFrame:
    """Archive delivered shipments past the retention period from a copy of the log.

    Returns the union of the live and archive tables.
    """
    output = Target(spark, target)
    live_table = archive.get_live_table(output)
    if not live_table.exists():
        live_table.replace(datasets.log(spark, data_dir))
    archive.archive_delivered(output, retention_hours)
    live_df = live_table.read().withColumn("archived", lit(False))
    archived_df = (
        archive.get_archive_table(output).read().withColumn("archived", lit(True))
    )
    return live_df.unionByName(archived_df, allowMissingColumns=True)


def _read_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_events(datasets.messages(spark, data_dir), keep=["msg_offset"])
