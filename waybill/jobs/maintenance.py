"""Incremental table maintenance from message batches.

Merges are idempotent: replaying a batch that was already applied to a table is a no-op.
Rebuilding a table resets its record of applied batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, DateType, IntegerType, StructType

from waybill.operators import merges
from waybill.operators.lifecycle import shipment_state
from waybill.operators.repair import repair_events
from waybill.schema import DOUBLE, EVENT_SCHEMA, TIMESTAMP, LONG, TEXT, columns
from waybill.session import materialize
from waybill.sources.tables import Table, Target

_STATE_SCHEMA = StructType(
    [
        *(field for field in EVENT_SCHEMA if field.name != "timestamp"),
        *columns(
            stage=IntegerType(),
            first_time=TIMESTAMP,
            last_time=TIMESTAMP,
            event_count=LONG,
            merge_action=TEXT,
        ),
    ]
)
_DAILY_SCHEMA = columns(
    event_date=DateType(),
    destination=TEXT,
    shipment_count=LONG,
    revenue=DOUBLE,
    weight_sum=DOUBLE,
    weight_count=LONG,
    events=LONG,
    added_events=LONG,
    restated=BooleanType(),
)


def get_state_table(target: Target) -> Table:
    """Return the state table: one row per shipment, with its most recent `merge_action`."""
    return target.table("merged_shipment_state", _STATE_SCHEMA, key=["shipment_id"])


def build_state(log: DataFrame, target: Target) -> None:
    """Rebuild the shipment state table from the event log."""
    state = shipment_state(log).withColumn("merge_action", lit("unchanged"))
    get_state_table(target).replace(state, store_empty=True)


def merge_state(events: DataFrame, target: Target, batch: str) -> None:
    """Upsert decoded messages into the state table. `events` must include `msg_offset`."""
    table = get_state_table(target)
    incoming = shipment_state(events, arrival="msg_offset")
    table.upsert(merges.compute_state_upserts(table.read(), incoming), batch)


def get_daily_table(target: Target) -> Table:
    """Return the table of totals per event date and destination, partitioned by date."""
    return target.table(
        "daily_metrics", _DAILY_SCHEMA, key=["event_date"], partition_by=["event_date"]
    )


def build_daily_totals(log: DataFrame, target: Target) -> None:
    """Rebuild the daily totals table from the event log."""
    get_daily_table(target).replace(
        _rebalance_by_date(merges.daily_totals(log)), store_empty=True
    )


def restate_daily_totals(events: DataFrame, target: Target, batch: str) -> None:
    """Add new and late events to the daily totals, writing only the affected date partitions."""
    table = get_daily_table(target)
    if not table.has_batch(batch):
        batch_totals = materialize(merges.daily_totals(events))
        table.upsert(
            _rebalance_by_date(merges.restated_days(table.read(), batch_totals)), batch
        )


def merge_into_log(
    events: DataFrame,
    target: Target,
    numbered_log: DataFrame | None = None,
    log_batch: str | None = None,
) -> DataFrame:
    """Deduplicate decoded messages and append those not already in the `shipments` table.

    Returns the `outcome` for every `msg_offset`. The table does not store row numbers, so
    `matched_log_id` is populated only from `numbered_log`, the log the table was copied from.
    If that copy was written as `log_batch`, that batch is skipped and the log is read instead.
    """
    table = target.table("shipments")
    stored = table.read(skip_batch=None if numbered_log is None else log_batch)
    existing = stored.withColumn("log_id", lit(None).cast("long"))
    if numbered_log is not None:
        existing = existing.unionByName(numbered_log)
    classified = materialize(merges.classify_merge_outcomes(existing, events))
    table.append(classified.filter(col("outcome") == "inserted"))
    return classified.select("msg_offset", "outcome", "matched_log_id")


def compact_log(log: DataFrame, target: Target) -> Table:
    """Write the deduplicated log to `compacted_log`, partitioned by event date."""
    compacted = merges.deduplicate_events(log)
    table = target.table("compacted_log", compacted.schema, partition_by=["event_date"])
    table.replace(_rebalance_by_date(compacted), store_empty=True)
    return table


def repair_log(log: DataFrame, cities: DataFrame, target: Target) -> Table:
    """Write a repaired copy of the log to `repaired_log`."""
    repaired = repair_events(log, cities)
    table = target.table("repaired_log", repaired.schema)
    table.replace(repaired, store_empty=True)
    return table


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date for well-sized files. Unlike a repartition, this splits skewed dates."""
    return df.hint("rebalance", "event_date")
