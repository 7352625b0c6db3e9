"""Tests for streaming behavior across micro-batches: late data, failures, shutdowns and restarts."""

from __future__ import annotations

import signal
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NON_JSON_PAYLOAD,
    make_cities_df,
    make_event,
    make_df,
    make_log_df,
    make_message_rows,
    write_data_folder,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from waybill import schema
from waybill.functions.clock import DAY, HOUR, MINUTE
from waybill.jobs.daily import verify_results
from waybill.operators.events import decode_events
from waybill.plans.live import queries
from waybill.session import BATCH_BYTES_PER_CORE_KEY, session_settings
from waybill.sources.files import Folder
from waybill.sources.tables import Table
from waybill.sources.topics import FolderTopic
from waybill.streaming import ingest, live, totals, tracking
from waybill.streaming.runtime import start, await_queries


class StreamFeeder:
    """Publishes test events to a topic before each streaming run."""

    def __init__(self, target):
        self.target = target
        self.topic = FolderTopic.inside(target)
        self.sent = 0

    def send(self, *payloads):
        rows = make_message_rows(payloads, first_offset=self.sent)
        self.topic.replay(make_df(self.target.spark, rows, schema.MESSAGE_SCHEMA))
        self.sent += len(rows)
        return self.topic.subscribe(self.target)


@pytest.fixture
def feed(target) -> StreamFeeder:
    return StreamFeeder(target)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that crashes a job after its first call to a `Table` method, then reruns it."""

    def crash_and_rerun(method: str, job):
        original_write = getattr(Table, method)

        def write_and_crash(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("crashed")

        with monkeypatch.context() as patch:
            patch.setattr(Table, method, write_and_crash)
            with pytest.raises(StreamingQueryException, match="crashed"):
                job()
        return job()

    return crash_and_rerun


def get_table_totals(target) -> dict[str, int]:
    return dict(
        collect_sorted_rows(verify_results(target).select("table_name", "count_total"))
    )


@pytest.mark.parametrize(
    ("lateness", "expected"),
    [
        (None, {"09:00:00": 3, "09:00:30": 1, "09:00:40": 2, "09:01:30": 1}),
        ("10 seconds", {"09:00:00": 2, "09:00:30": 1, "09:00:40": 2}),
    ],
)
def test_late_events_are_merged_unless_watermark_closed_window(
    feed, target, lateness, expected
):
    settings = replace(live.AVAILABLE_NOW_SETTINGS, lateness=lateness)
    for seconds in ([1, 5], [45, 46], [2, 38], [90]):
        events_df = decode_events(
            feed.send(
                *[make_event(second=second) for second in seconds], NON_JSON_PAYLOAD
            )
        )
        windows_df = live.start_summary(
            "windowed_metrics", events_df, target, settings
        ).drained()
    assert_rows_equal(
        windows_df.selectExpr("right(window_start, 8)", "shipment_count"),
        [*expected.items()],
    )
    state_df = target.spark.read.format("statestore").load(
        target.progress("windowed_metrics")
    )
    assert state_df.count() == (1 if lateness else 4)


def test_job_fails_on_write_error_and_recovers_on_restart(
    spark, feed, target, crash_after
):
    messages_df = feed.send(make_event("SH-1"), make_event("SH-2"), NON_JSON_PAYLOAD)
    crash_after("replace", lambda: live.run_available_now(messages_df, target))
    assert spark.streams.active == []
    assert get_table_totals(target).items() >= {
        ("shipments", 3),
        ("kpis", 2),
        ("vehicle_metrics", 2),
    }


def test_run_without_new_messages_writes_nothing(feed, target):
    def get_commits():
        return [target.table(name).commits() for name in schema.RESULT_TABLE_SCHEMAS]

    live.run_available_now(feed.send(make_event(priority="High")), target)
    commits_before = get_commits()
    live.run_available_now(feed.send(), target)
    assert get_commits() == commits_before


def test_write_error_during_shutdown_fails_job(feed, target):
    write_started = threading.Event()

    def fail_after_delay(df, batch_id):
        write_started.set()
        time.sleep(1)
        raise OSError("disk full")

    query = start(
        feed.send(make_event()), fail_after_delay, target, "doomed", every="1 second"
    )
    assert write_started.wait(60)
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_queries([query], deadline=time.monotonic())


def test_tables_refresh_while_the_live_job_runs(spark, feed, target):
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(live.run_live, feed.send(), target, timeout=300)
        try:
            for sent in (1, 2):
                feed.send(make_event())
                while collect_sorted_rows(
                    target.table("kpis").read().select("total_shipments")
                ) != [(sent,)]:
                    assert not job_future.done()
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
        job_future.result()
    assert get_table_totals(target)["windowed_metrics"] == 2


def test_log_batches_add_no_directory_listings_and_are_read_incrementally(
    spark, feed, target, monkeypatch
):
    original_names, listings = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listings.append(folder.path) or original_names(folder),
    )

    def count_listings(num_batches: int) -> int:
        for _ in range(num_batches):
            feed.send(make_event())
        topic = FolderTopic(
            spark, f"{target.path}/topic", options={"maxFilesPerTrigger": "1"}
        )
        events_df = decode_events(topic.subscribe(target))
        listings.clear()
        await_queries([live.start_log(events_df, target).query])
        return len(listings)

    assert count_listings(1) >= count_listings(3)
    with session_settings(spark, {BATCH_BYTES_PER_CORE_KEY: "1"}):
        live.run_available_now(feed.send(), target)
    assert len(target.table("kpis").commits()) == get_table_totals(target)["kpis"] == 4


def test_replayed_log_batch_does_not_duplicate_rows(feed, target):
    live.start_log(
        decode_events(feed.send(make_event(), NON_JSON_PAYLOAD)), target
    ).drained()
    # Simulate a crash between the sink write and the checkpoint commit.
    for commit_file in Path(target.progress("shipments"), "commits").iterdir():
        commit_file.unlink()
    assert (
        live.start_log(decode_events(feed.send(make_event())), target).drained().count()
        == 3
    )


def test_append_mode_windows_bound_state_and_support_pre_epoch_timestamps(
    spark, target, tmp_path
):
    timestamps = [
        datetime(1969, 12, 31, 23) + timedelta(seconds=10 * n) for n in range(800)
    ]
    message_rows = make_message_rows(make_event(timestamp=str(ts)) for ts in timestamps)
    data_dir = write_data_folder(
        tmp_path / "data", files=5, shipment_messages=message_rows[::-1]
    )
    windows_df = queries.stream_windows_append(spark, data_dir, target.path)
    assert_rows_equal(
        windows_df.select("window_start", "shipment_count"),
        [(str(ts), 1) for ts in timestamps[:-2]],
    )
    state_reader = spark.read.format("statestore").option(
        "path", target.progress("windowed_metrics")
    )
    assert (
        max(
            state_reader.option("batchId", batch_id).load().count()
            for batch_id in range(4)
        )
        < 220
    )


def test_lateness_is_tracked_per_topic_partition(feed, target):
    for seconds in ([100, 0, 95, 5], [80, 1]):
        messages_df = feed.send(*[make_event(second=second) for second in seconds])
        partitioned_df = messages_df.selectExpr(
            "int(msg_offset % 2) AS msg_partition",
            "msg_offset div 2 AS msg_offset",
            "value",
        )
        late_df = ingest.start_late_events(partitioned_df, target).drained()
    assert collect_sorted_rows(
        late_df.select("msg_partition", "msg_offset", "seconds_behind")
    ) == [(0, 2, 20.0)]


def test_vehicle_count_emits_only_vehicles_in_current_batch(feed, target):
    for vehicle_numbers in (range(2000), range(1995, 2005)):
        events_df = decode_events(
            feed.send(*[make_event(vehicle_id=f"V-{n}") for n in vehicle_numbers])
        )
        output = live.start_summary("vehicle_metrics", events_df, target)
        count_df = output.drained()
    assert collect_sorted_rows(count_df) == [(2005,)]
    assert output.query.lastProgress.stateOperators[0].numRowsUpdated == 10
    assert "Update" in output.query._jsq.explainInternal(False)


@contextmanager
def unreadable(folder: Path, pattern: str):
    """Temporarily corrupt the files matching `pattern` so that any read of them fails."""
    original_contents = {file: file.read_bytes() for file in folder.glob(pattern)}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not a Parquet file")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_status_counts_refresh_without_reading_unaffected_partitions(feed, target):
    history_df = feed.send(*[make_event(f"SH-{n}") for n in range(2000)])
    tracking.start_current_status(history_df, target).drained()
    feed.sent += 3 * DAY
    with unreadable(Path(target.path, "status_by_shipment"), "*/bucket=*/*.parquet"):
        for stage in (1, 2):
            messages_df = feed.send(*[make_event(f"new-{n}", stage) for n in range(10)])
            counts_df = tracking.start_current_status(messages_df, target).drained()
    assert_rows_equal(
        counts_df["status", "shipments"],
        [("Shipment Created", 2000), ("In Transit", 10)],
    )
    counts_df = tracking.start_current_status(
        feed.send(make_event("SH-7", 2)), target
    ).drained()
    assert_rows_equal(
        counts_df["status", "shipments"],
        [("Shipment Created", 1999), ("In Transit", 11)],
    )


def test_alerts_refresh_without_reading_already_overdue_shipments(feed, target):
    history = [make_event(f"SH-{n}", priority="High") for n in range(2000)] + [
        make_event(None, 2, 2 * DAY)
    ]
    tracking.start_overdue_alerts(feed.send(*history), target).drained()
    with unreadable(Path(target.path, "overdue_shipments"), "*/*.parquet"):
        messages_df = feed.send(*[make_event(f"SH-{n}", 4, HOUR) for n in range(10)])
        alerts = tracking.start_overdue_alerts(messages_df, target)
        await_queries([alerts.query])
    assert alerts.drained().count() == 1990
    assert target.table("awaited_shipments", schema.EVENT_SCHEMA).read().count() == 1


def test_delivery_matching_finds_all_pairs_for_hot_key_across_batches(
    feed, target, crash_after
):
    first_batch = [
        *(make_event(second=n) for n in range(2500)),
        make_event(stage=4, second=999),
    ]
    tracking.start_delivery_matching(feed.send(*first_batch), target).drained()
    messages_df = feed.send(
        make_event(second=-1),
        make_event(stage=4, second=7 * DAY + 100),
        *first_batch[-2:],
    )
    pairs_df = crash_after(
        "upsert",
        lambda: tracking.start_delivery_matching(messages_df, target).drained(),
    )
    assert collect_sorted_rows(
        pairs_df.groupBy("delivered_at").count().select("count")
    ) == [(1001,), (2400,)]


def test_starting_query_preserves_session_config(spark, feed, target):
    config_before = spark.conf.getAll
    live.run_available_now(feed.send(make_event()), target)
    assert spark.conf.getAll == config_before


def test_history_is_backfilled_only_once(spark, feed, target):
    for num_events in (2, 3):
        history_df = make_log_df(spark, [make_event()] * num_events)
        messages_df = feed.send(make_event(weight=400.0))
        city_metrics_df = totals.start_city_metrics_from_history(
            history_df, messages_df, target
        ).drained()
    assert collect_sorted_rows(city_metrics_df) == [("Birch", 2, 4, 4000.0, 250.0)]


def test_alert_is_raised_as_event_time_advances_and_retracted_by_late_delivery_event(
    feed, target
):
    def send_and_get_alerts(*events):
        alerts_df = tracking.start_overdue_alerts(feed.send(*events), target).drained()
        return collect_sorted_rows(alerts_df.select("shipment_id"))

    assert (
        send_and_get_alerts(
            make_event("urgent", priority="High"), make_event(None, 2, 24 * HOUR)
        )
        == []
    )
    assert send_and_get_alerts(make_event(None, 2, 24 * HOUR + 1)) == [("urgent",)]
    assert send_and_get_alerts(make_event("urgent", 4, 24 * HOUR)) == []


def test_late_event_merges_two_sessions(feed, target):
    def send_and_get_session_sizes(*minutes):
        messages_df = feed.send(
            *[make_event(second=minute * MINUTE) for minute in minutes]
        )
        activity_df = tracking.start_vehicle_activity(messages_df, target).drained()
        return collect_sorted_rows(
            tracking.vehicle_sessions(activity_df).select("events")
        )

    assert send_and_get_session_sizes(0, 30, 90) == [(1,), (2,)]
    assert send_and_get_session_sizes(60) == [(4,)]


def test_deduplication_recovers_from_crash_after_write(feed, target, crash_after):
    messages_df = feed.send(make_event("a"), make_event("a"))
    crash_after(
        "append", lambda: ingest.start_deduplication(messages_df, target).drained()
    )
    deduped_df = ingest.start_deduplication(
        feed.send(make_event("a"), make_event("b")), target
    ).drained()
    assert collect_sorted_rows(deduped_df.select("shipment_id")) == [("a",), ("b",)]


def test_validation_recovers_from_crash_between_writes(
    spark, feed, target, crash_after
):
    messages_df = feed.send(make_event(), NON_JSON_PAYLOAD)
    cities_df = make_cities_df(spark)
    crash_after(
        "append",
        lambda: await_queries(
            [ingest.start_validation(messages_df, cities_df, target)]
        ),
    )
    assert collect_sorted_rows(
        ingest.clean_table(target).read().select("msg_offset")
    ) == [(0,)]
    quarantined_df = ingest.quarantine_table(target).read().select("value", "reasons")
    assert collect_sorted_rows(quarantined_df) == [(NON_JSON_PAYLOAD, "missing_field")]


@pytest.mark.parametrize("method", ["append", "replace"])
def test_replayed_batch_measures_lateness_against_prior_max_event_time(
    feed, target, crash_after, method
):
    messages_df = feed.send(
        make_event("first", second=0), make_event("second", second=100)
    )
    late_df = crash_after(
        method, lambda: ingest.start_late_events(messages_df, target).drained()
    )
    assert collect_sorted_rows(late_df) == []
    messages_df = feed.send(
        make_event("in time", second=90), make_event("late", second=89)
    )
    late_df = ingest.start_late_events(messages_df, target).drained()
    assert collect_sorted_rows(late_df.select("shipment_id", "seconds_behind")) == [
        ("late", 11.0)
    ]


def test_zone_flows_count_replayed_batch_once(spark, feed, target, crash_after):
    messages_df = feed.send(make_event(), make_event())
    cities_df = make_cities_df(spark)
    vehicles_df = make_df(spark, [{"vehicle_id": "V-1"}], schema.VEHICLE_SCHEMA)
    flows_df = crash_after(
        "replace",
        lambda: totals.start_zone_flows(
            messages_df, cities_df, vehicles_df, target
        ).drained(),
    )
    assert collect_sorted_rows(flows_df.select("registered", "events")) == [(True, 2)]
