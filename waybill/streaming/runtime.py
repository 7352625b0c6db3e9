"""Helpers for starting, awaiting and stopping streaming queries."""

from __future__ import annotations

import math
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from enum import Enum, auto
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.session import (
    SHUFFLE_PARTITIONS_KEY,
    is_local_mode,
    session_settings,
    get_shuffle_partitions,
)
from waybill.sources.files import Folder
from waybill.sources.tables import Table, Target
from waybill.streaming.interrupt import InterruptHandler

# Takes a micro-batch DataFrame and a batch ID that is stable across retries.
Sink = Callable[[DataFrame, str], None]

STOP_GRACE_SECONDS = 30

_STREAMING = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With this format, a join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a mounted file system, the default manager spawns shell processes for every file rename.
_MOUNTED_STORAGE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_POLL_SECONDS = 0.02

_settings_lock = threading.Lock()


class StateSize(Enum):
    """A query's expected state size, which selects its state store. Fixed after the first run."""

    # Stateless apart from any topic deduplication state, which is stored in RocksDB.
    NONE = auto()
    # One row per city, status or hour: in memory, using an eighth of the shuffle partitions.
    SMALL = auto()
    # State that grows with the data: on disk in RocksDB, using all shuffle partitions.
    LARGE = auto()


class StreamOutput(NamedTuple):
    """A running query, its output table, and an optional `view` that derives the result from it."""

    query: StreamingQuery
    table: Table
    view: Callable[[DataFrame], DataFrame] | None = None

    def drained(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        await_queries([self.query])
        return self.view(self.table.read()) if self.view else self.table.read()


def start(
    stream: DataFrame,
    sink: Sink,
    target: Target,
    checkpoint_name: str,
    output_mode: str = "append",
    state_size: StateSize = StateSize.NONE,
    every: str | None = None,
) -> StreamingQuery:
    """Start writing `stream` to `sink`, checkpointing to the target under `checkpoint_name`."""
    namespace = get_batch_namespace(target, checkpoint_name)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, epoch_id: sink(batch_df, f"{namespace}.{epoch_id}")
    )
    return start_query(writer, target, checkpoint_name, state_size, every)


def start_query(
    writer: DataStreamWriter,
    target: Target,
    checkpoint_name: str,
    state_size: StateSize,
    every: str | None,
) -> StreamingQuery:
    """Start a writer whose sink is set, checkpointing to the target under `checkpoint_name`."""
    writer = writer.option("checkpointLocation", target.progress(checkpoint_name))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so the config can be restored right after.
    with _settings_lock, session_settings(
        target.spark, _query_settings(target, state_size)
    ):
        return writer.start()


def get_batch_namespace(
    target: Target,
    checkpoint_name: str,
    before_first: Callable[[], None] = lambda: None,
) -> str:
    """Return a checkpoint's unique batch ID prefix, as numbering restarts in a new checkpoint."""

    def create_namespace() -> str:
        before_first()
        return uuid.uuid4().hex

    return Folder(target.spark, f"{target.progress(checkpoint_name)}/series").remember(
        create_namespace
    )


def is_first_batch(batch_id: str) -> bool:
    """Return whether this is the first batch since the query's checkpoint was created."""
    return batch_id.endswith(".0")


def await_queries(
    queries: Sequence[StreamingQuery],
    deadline: float = math.inf,
    interrupt: InterruptHandler | None = None,
) -> None:
    """Wait until all queries terminate, one fails, or `time.monotonic` reaches `deadline`.

    An `interrupt` also ends the wait. All queries are then stopped, and any failure is raised.
    """
    try:
        while (
            time.monotonic() < deadline
            and not (interrupt and interrupt.requested)
            and any(query.isActive for query in queries)
            and not any(query.exception() for query in queries)
        ):
            time.sleep(_POLL_SECONDS)
    finally:
        failures = stop(queries)
    if failures:
        raise failures[0]


def stop(
    queries: Sequence[StreamingQuery], grace_seconds: float = STOP_GRACE_SECONDS
) -> list[StreamingQueryException]:
    """Stop each query at a batch boundary and return any failures that occurred before stopping.

    Once the grace period expires, in-flight batches are aborted. They are retried on restart.
    """
    deadline = time.monotonic() + grace_seconds
    failures = []
    for query in queries:
        last_timestamp = _last_progress_timestamp(query)
        while (
            time.monotonic() < deadline
            and query.status["isTriggerActive"]
            and _last_progress_timestamp(query) == last_timestamp
        ):
            time.sleep(_POLL_SECONDS)
        if failure := query.exception():
            failures.append(failure)
        query.stop()
    return failures


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress and progress.timestamp


def _query_settings(target: Target, state_size: StateSize) -> dict[str, str]:
    spark = target.spark
    settings = (
        dict(_MOUNTED_STORAGE_SETTINGS) if Folder(spark, target.path).is_local() else {}
    )
    num_partitions = get_shuffle_partitions(spark)
    if is_local_mode(spark):
        # Every state partition is committed in every batch, and a local session cannot scale out.
        num_partitions = min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
    if state_size is StateSize.SMALL:
        settings[SHUFFLE_PARTITIONS_KEY] = str(max(2, num_partitions // 8))
    else:
        settings |= {SHUFFLE_PARTITIONS_KEY: str(num_partitions), **_ROCKSDB_SETTINGS}
    return settings
