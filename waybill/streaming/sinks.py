"""Append, overwrite and upsert table sinks, each paired with the output mode it requires.

Writes are idempotent when a batch is retried after a failure: Spark's Parquet sink guarantees
this for appends, and the other sinks skip batch IDs that the table has already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from waybill.session import create_empty_df
from waybill.sources.tables import Table, Target
from waybill.streaming.runtime import (
    StreamOutput,
    Sink,
    StateSize,
    start_query,
    get_batch_namespace,
    start,
)

# How long a superseded table version is retained for in-flight readers.
READER_GRACE_SECONDS = 600

IS_NEW_COLUMN = "_is_new"


def table_sink(table: Table, write_batch: Sink) -> Sink:
    """Wrap `write_batch` in a sink that skips committed batches and expires old table versions."""
    table.hold()

    def sink(batch_df: DataFrame, batch_id: str) -> None:
        if table.has_batch(batch_id):
            # State is only updated when the batch is evaluated, so force it with a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)
            table.expire_versions(READER_GRACE_SECONDS)

    return sink


def with_first_seen_flag(stream: DataFrame) -> DataFrame:
    """Deduplicate each batch and flag first-seen rows in `IS_NEW_COLUMN`. Requires update mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its minimum and maximum batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias(IS_NEW_COLUMN))
    )


def start_append_query(
    stream: DataFrame,
    target: Target,
    name: str,
    state_size: StateSize = StateSize.NONE,
    every: str | None = None,
    afresh: bool = False,
    progress: str | None = None,
) -> StreamOutput:
    """Append each new row of `stream` to the named table.

    With `afresh`, the table is truncated first if the query has no checkpoint yet.
    """
    table = target.table(name, stream.schema)
    progress = progress or name

    def truncate_if_requested() -> None:
        if afresh and table.exists():
            table.replace(create_empty_df(target.spark, table.schema), store_empty=True)

    writer = table.write_stream(
        stream,
        get_batch_namespace(target, progress, before_first=truncate_if_requested),
    )
    return StreamOutput(start_query(writer, target, progress, state_size, every), table)


def start_overwrite_query(
    aggregates: DataFrame,
    target: Target,
    name: str,
    state_size: StateSize = StateSize.SMALL,
    every: str | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    schema: StructType | None = None,
    progress: str | None = None,
) -> StreamOutput:
    """Overwrite the named table with a streaming aggregation's complete result after each batch.

    `finish` applies final transformations unsupported on a stream, such as a second aggregation.
    """
    table = target.table(name, schema)
    sink = table_sink(
        table, lambda batch_df, batch_id: table.replace(finish(batch_df), batch_id)
    )
    return StreamOutput(
        start(
            aggregates, sink, target, progress or name, "complete", state_size, every
        ),
        table,
    )


def start_upsert_query(
    aggregates: DataFrame,
    target: Target,
    name: str,
    key_columns: Sequence[str],
    state_size: StateSize = StateSize.LARGE,
    every: str | None = None,
) -> StreamOutput:
    """Upsert the changed rows of a streaming aggregation into the named table."""
    table = target.table(name, aggregates.schema, key_columns)
    sink = table_sink(table, table.upsert)
    return StreamOutput(
        start(aggregates, sink, target, name, "update", state_size, every), table
    )
