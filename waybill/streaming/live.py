"""The live job, which maintains the event log and the operations page's six summary tables.

Messages are decoded once, into the log. Each summary streams from the log, reading only the
columns it needs, and can be rebuilt from it after the topic's retention period has passed.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.operators import metrics
from waybill.operators.events import decode_events
from waybill.session import get_batch_limit_options
from waybill.sources.mirror import MirroredTarget
from waybill.sources.tables import Target
from waybill.streaming.interrupt import InterruptHandler
from waybill.streaming.runtime import (
    StreamOutput,
    StateSize,
    is_first_batch,
    start,
    stop,
    await_queries,
)
from waybill.streaming.sinks import (
    IS_NEW_COLUMN,
    start_append_query,
    start_overwrite_query,
    table_sink,
    with_first_seen_flag,
)

DEFAULT_LATENESS = "10 seconds"


@dataclass(frozen=True)
class LiveSettings:
    """Trigger intervals and window settings for the live job.

    `lateness` is the watermark delay. Without it, events update their windows however late they
    arrive. With it, windows are appended as they close, their state is evicted, and later events
    are dropped. Changing `window` or `lateness` for an existing target requires a rebuild.
    """

    log_every: str | None = "1 second"
    totals_every: str | None = "2 seconds"
    windows_every: str | None = "5 seconds"
    window: str = metrics.DEFAULT_WINDOW
    lateness: str | None = None

    def until_drained(self) -> LiveSettings:
        """Return a copy of these settings that uses the `availableNow` trigger for all queries."""
        return replace(self, log_every=None, totals_every=None, windows_every=None)


DEFAULT_LIVE_SETTINGS = LiveSettings()
AVAILABLE_NOW_SETTINGS = DEFAULT_LIVE_SETTINGS.until_drained()


def start_log(
    events: DataFrame, target: Target, settings: LiveSettings = AVAILABLE_NOW_SETTINGS
) -> StreamOutput:
    """Append every event, unfiltered, to the `shipments` table."""
    return start_append_query(events, target, "shipments", every=settings.log_every)


def start_summary(
    name: str,
    events: DataFrame,
    target: Target,
    settings: LiveSettings = AVAILABLE_NOW_SETTINGS,
    checkpoint_name: str | None = None,
) -> StreamOutput:
    """Maintain one of the six summary tables from any event stream."""
    if name == "windowed_metrics":
        windows = metrics.windowed_metrics(events, settings.window, settings.lateness)
        every = settings.windows_every
        if settings.lateness:
            return start_append_query(
                windows,
                target,
                name,
                StateSize.LARGE,
                every,
                afresh=True,
                progress=checkpoint_name,
            )
        return start_overwrite_query(
            windows, target, name, StateSize.LARGE, every, progress=checkpoint_name
        )

    every = settings.totals_every
    if name == "vehicle_metrics":
        return _start_vehicle_count(events, target, every, checkpoint_name or name)
    totals = metrics.SUMMARY_TABLES[name](events)
    return start_overwrite_query(
        totals, target, name, StateSize.SMALL, every, progress=checkpoint_name
    )


def run_live(
    messages: DataFrame,
    target: Target,
    timeout: float | None = None,
    settings: LiveSettings = DEFAULT_LIVE_SETTINGS,
    interrupt: InterruptHandler | None = None,
) -> None:
    """Maintain all seven tables until `timeout` seconds pass, Ctrl-C is pressed or a query fails.

    Unless a query failed, the summaries then catch up with the log so the tables are consistent.
    """
    deadline = math.inf if timeout is None else time.monotonic() + timeout
    with interrupt or InterruptHandler() as interrupt:
        log_output = start_log(decode_events(messages), target, settings)
        downstream_queries = chain(
            _start_summaries(target, settings), _start_database_sync(target, settings)
        )
        _run_queries(chain([log_output.query], downstream_queries), deadline, interrupt)
        _catch_up(target, settings.until_drained())


def run_available_now(
    messages: DataFrame, target: Target, settings: LiveSettings = DEFAULT_LIVE_SETTINGS
) -> None:
    """Update all seven tables with the currently available messages, then return."""
    await_queries(
        [start_log(decode_events(messages), target, settings.until_drained()).query]
    )
    _catch_up(target, settings.until_drained())


def _start_vehicle_count(
    events: DataFrame, target: Target, every: str | None, checkpoint_name: str
) -> StreamOutput:
    """Count distinct vehicles incrementally, adding first-seen ones to avoid a full recount."""
    table = target.table("vehicle_metrics")

    def increment_count(batch_df: DataFrame, batch_id: str) -> None:
        counts = metrics.fleet_size(batch_df.filter(IS_NEW_COLUMN))
        if not is_first_batch(batch_id):
            counts = counts.union(table.read())
        table.replace(
            counts.agg(F.sum("unique_vehicles").alias("unique_vehicles")), batch_id
        )

    vehicles = with_first_seen_flag(events.select("vehicle_id"))
    sink = table_sink(table, increment_count)
    return StreamOutput(
        start(
            vehicles, sink, target, checkpoint_name, "update", StateSize.LARGE, every
        ),
        table,
    )


def _catch_up(target: Target, settings: LiveSettings) -> None:
    log_table = target.table("shipments")
    if log_table.exists():
        _run_queries(_start_summaries(target, settings))
        _run_queries(_start_database_sync(target, settings))
        return
    # No batch runs on empty input, but global aggregates still need a result row.
    for name in ("kpis", "vehicle_metrics"):
        target.table(name).replace(
            metrics.SUMMARY_TABLES[name](log_table.read()), "no-events"
        )


def _start_summaries(
    target: Target, settings: LiveSettings
) -> Iterator[StreamingQuery]:
    log_table = target.table("shipments")
    events = log_table.read_stream(**get_batch_limit_options(target.spark))
    edition = log_table.edition()
    # Start the windowed aggregation first because it is the slowest.
    for name in reversed(metrics.SUMMARY_TABLES):
        # Checkpoint names include the log's edition, so a rebuilt log is reprocessed in full.
        yield start_summary(
            name, events, target, settings, f"{name}.of_log_{edition}"
        ).query


def _start_database_sync(
    target: Target, settings: LiveSettings
) -> Iterator[StreamingQuery]:
    """Replicate rows appended by the Parquet sinks to the target's database, if it has one."""

    def start_table_sync(name: str) -> StreamingQuery:
        table = target.table(name)
        return start(
            table.read_stream(
                only_streamed=True, **get_batch_limit_options(target.spark)
            ),
            lambda batch_df, batch_id: target.database.append(batch_df, name, batch_id),
            target,
            f"{name}.mirror_{table.edition()}",
            every=settings.log_every,
        )

    if isinstance(target, MirroredTarget):
        yield start_table_sync("shipments")
        if settings.lateness:
            yield start_table_sync("windowed_metrics")


def _run_queries(
    queries: Iterable[StreamingQuery],
    deadline: float = math.inf,
    interrupt: InterruptHandler | None = None,
) -> None:
    started_queries = []
    try:
        started_queries.extend(queries)
        await_queries(started_queries, deadline, interrupt)
    finally:
        stop(started_queries)
