"""Idempotency and failure recovery tests for rebuilds, merges and the daily job."""

from __future__ import annotations

import logging
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    NON_JSON_PAYLOAD,
    START,
    at,
    make_event,
    make_df,
    make_log_df,
    make_log_rows,
    make_message_rows,
    write_data_folder,
)
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from waybill import schema
from waybill.functions.clock import DAY
from waybill.jobs import archive, daily, history, maintenance
from waybill.operators.events import decode_events
from waybill.plans.operations.queries import log_merge_new_messages
from waybill.session import get_shuffle_partitions
from waybill.sources import tables
from waybill.sources.tables import Table, Target
from waybill.sources.topics import FolderTopic


@pytest.fixture
def arriving(spark):
    def decode(*payloads):
        messages_df = make_df(spark, make_message_rows(payloads), schema.MESSAGE_SCHEMA)
        return decode_events(messages_df, keep=["msg_offset"])

    return decode


@pytest.fixture
def bookings(spark):
    return make_df(
        spark, [make_event(booked_at=START, priority="High")] * 2, schema.BOOKING_SCHEMA
    )


@pytest.fixture
def large_target(spark, tmp_path):
    """Return a target with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Target(session, str(tmp_path / "target"))


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the input column names of each shuffle in subsequent writes."""
    shuffle_columns = []

    def spy_writer(df):
        inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)", get_physical_plan(df), re.MULTILINE
        )
        shuffle_columns.extend(re.findall(r"(\w+)#", columns) for columns in inputs)
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_writer))
    return shuffle_columns


@pytest.fixture
def written(spark, monkeypatch):
    """Record the row count and column names of each subsequent Parquet write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        df = spark.read.parquet(path)
        writes.append((df.count(), df.columns))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return writes


class FlakyTopic(FolderTopic):
    """Topic that simulates lost acknowledgements by raising after the next `failures` publishes."""

    failures = 0

    def publish(self, messages, batch=None):
        super().publish(messages, batch)
        if self.failures:
            self.failures -= 1
            raise ConnectionError("no acknowledgement")


def list_committed_writes(target, table_name: str) -> list[Path]:
    return sorted(Path(target.path, table_name).glob("[0-9]*"))


def list_date_partitions(target, table_name: str) -> list[list[str]]:
    write_dirs = list_committed_writes(target, table_name)
    return [
        sorted(path.name for path in write_dir.glob("event_date=*"))
        for write_dir in write_dirs
    ]


def test_retried_step_does_not_duplicate_output(target, bookings, caplog):
    topic = FlakyTopic.inside(target)
    topic.failures = 1
    with caplog.at_level(logging.INFO, daily.logger.name):
        report_df = daily.run_daily(bookings, topic, target, "monday", retry_delay=0)
    assert ("kpis", True, 1, 2, 3000.0) in collect_sorted_rows(report_df)
    assert "Run monday succeeded" in caplog.text

    report_df = daily.run_daily(bookings, topic, target, "tuesday", retry_delay=0)
    assert ("kpis", True, 1, 4, 6000.0) in collect_sorted_rows(report_df)


def test_second_failure_aborts_run_without_logging_success(target, bookings, caplog):
    topic = FlakyTopic.inside(target)
    topic.failures = 2
    with caplog.at_level(logging.INFO, daily.logger.name), pytest.raises(
        ConnectionError
    ):
        daily.run_daily(bookings, topic, target, "monday", retry_delay=0)
    assert "succeeded" not in caplog.text
    assert not target.table("shipments").exists()


def test_state_merge_is_idempotent_and_never_regresses(spark, target, arriving):
    events = [
        make_event("ahead", 3, 50),
        make_event("tied", 1, 10),
        make_event("quiet"),
    ]
    maintenance.build_state(make_log_df(spark, events), target)
    batch_df = arriving(
        make_event("ahead", 1, 10),
        make_event("tied", 1, 10, vehicle_id=None),
        make_event("new"),
    )
    for _ in range(2):
        maintenance.merge_state(batch_df, target, "batch-1")
    state_df = maintenance.get_state_table(target).read()
    assert_rows_equal(
        state_df.select(
            "shipment_id", "stage", "vehicle_id", "event_count", "merge_action"
        ),
        [
            ("ahead", 3, "V-1", 2, "updated"),
            ("tied", 1, None, 2, "updated"),
            ("quiet", 0, "V-1", 1, "unchanged"),
            ("new", 0, "V-1", 1, "inserted"),
        ],
    )


def test_restatement_is_idempotent_and_writes_only_affected_partitions(
    spark, target, arriving
):
    events = [
        make_event(),
        make_event(second=DAY),
        make_event(second=DAY, destination="Cedar"),
    ]
    maintenance.build_daily_totals(make_log_df(spark, events), target)
    for _ in range(2):
        maintenance.restate_daily_totals(
            arriving(make_event(second=DAY), NON_JSON_PAYLOAD), target, "batch-1"
        )
    assert list_date_partitions(target, "daily_metrics") == [
        ["event_date=2024-01-01", "event_date=2024-01-02"],
        ["event_date=2024-01-02"],
    ]
    daily_df = maintenance.get_daily_table(target).read()
    assert_rows_equal(
        daily_df.selectExpr(
            "day(event_date)", "destination", "shipment_count", "restated"
        ),
        [(1, "Birch", 1, False), (2, "Birch", 2, True), (2, "Cedar", 1, True)],
    )


def test_log_merge_is_idempotent(spark, target, arriving):
    log_df = make_log_df(spark, [make_event("old", origin=None)] * 2)
    target.table("shipments").replace(log_df)
    batch_df = arriving(
        make_event("old", origin=None), make_event("new"), make_event("new"), b"{}"
    )
    first, second = (
        collect_sorted_rows(maintenance.merge_into_log(batch_df, target, log_df))
        for _ in range(2)
    )
    assert [row[1:] for row in first] == [
        ("already_logged", 10),
        ("inserted", None),
        ("repeat", None),
        ("blank", None),
    ]
    assert [row[1] for row in second] == ["already_logged"] * 3 + ["blank"]
    stored_df = target.table("shipments").read().select("shipment_id")
    assert collect_sorted_rows(stored_df) == [("new",), ("old",), ("old",)]


def test_log_merge_scans_source_log_instead_of_target_copy(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        make_event(None),
        make_event("", timestamp=None),
        make_event("old", weight=None),
    ]
    log_rows = make_log_rows([{}, *edge_cases, *edge_cases])
    message_rows = make_message_rows(
        [*edge_cases, NON_JSON_PAYLOAD, make_event(""), make_event("")]
    )
    data_dir = write_data_folder(
        tmp_path, shipment_log=log_rows, shipment_messages=message_rows
    )
    scanned_dirs = set()

    def spy_writer(df):
        scanned_dirs.update(path.rpartition("/")[0] for path in df.inputFiles())
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_writer))
    assert collect_sorted_rows(log_merge_new_messages(spark, data_dir)) == [
        (0, "already_logged", 20),
        (1, "already_logged", 30),
        (2, "already_logged", 40),
        (3, "blank", None),
        (4, "inserted", None),
        (5, "repeat", None),
    ]
    assert any(folder.endswith("/shipment_log.parquet") for folder in scanned_dirs)
    assert not any("/shipments/" in folder for folder in scanned_dirs)


@pytest.mark.parametrize("logged", [[], [make_event("old")] * 2])
def test_log_merge_reads_later_appends_when_skipping_initial_copy(
    spark, target, arriving, logged
):
    log_df = make_log_df(spark, logged)
    batch_df = arriving(make_event("old"), make_event("new"))
    target.table("shipments").replace(log_df, "copy")
    maintenance.merge_into_log(batch_df, target, log_df, "copy")
    for source_log_df in (log_df, None):
        rerun_df = maintenance.merge_into_log(batch_df, target, source_log_df, "copy")
        assert (
            collect_sorted_rows(rerun_df.select("outcome")) == [("already_logged",)] * 2
        )
    assert target.table("shipments").read().count() == (3 if logged else 2)


def test_compacted_log_is_partitioned_by_date_including_nulls(spark, target):
    maintenance.compact_log(
        make_log_df(spark, [make_event(), make_event(), make_event(timestamp="--")]),
        target,
    )
    assert list_date_partitions(target, "compacted_log") == [
        ["event_date=2024-01-01", "event_date=__HIVE_DEFAULT_PARTITION__"]
    ]


def test_batch_is_reapplied_after_rebuild(spark, target, arriving):
    log_df = make_log_df(spark, [make_event("old")])
    batch_df = arriving(make_event("new"))
    for _ in range(2):
        maintenance.build_state(log_df, target)
        maintenance.merge_state(batch_df, target, "batch-1")
        maintenance.build_daily_totals(log_df, target)
        maintenance.restate_daily_totals(batch_df, target, "batch-1")
    assert maintenance.get_state_table(target).read().count() == 2
    assert collect_sorted_rows(
        maintenance.get_daily_table(target).read().select("shipment_count")
    ) == [(2,)]


def test_late_messages_split_and_remove_versions_idempotently(spark, target, arriving):
    events = [
        make_event("split", 2, 0),
        make_event("split", 2, 20),
        make_event("quiet"),
    ]
    events += [
        make_event("joined", 2, 0),
        make_event("joined", 2, 10, vehicle_id="V-2"),
    ]
    history.build_history(make_log_df(spark, events), target)
    for batch_id in ("batch-1", "batch-1", "resent"):
        late_df = arriving(
            make_event("split", 2, 10, vehicle_id=None), make_event("joined", 2, 10)
        )
        history.update_history(late_df, target, batch_id)
    assert_rows_equal(
        history.get_history_table(target).read().drop("status", "destination"),
        [
            ("split", 1, "V-1", at(0), at(10)),
            ("split", 2, None, at(10), at(20)),
            ("split", 3, "V-1", at(20), None),
            ("joined", 1, "V-1", at(0), None),
            ("quiet", 1, "V-1", at(0), None),
        ],
    )


def test_history_build_and_update_each_shuffle_observations_once(
    large_target, shuffled
):
    log_df = make_log_df(
        large_target.spark, [make_event("late", 0, 0), make_event("quiet", 0, 0)]
    )
    late_df = make_log_df(large_target.spark, [make_event("late", 1, 5)])
    history.build_history(log_df, large_target)
    history.update_history(
        late_df.withColumnRenamed("log_id", "msg_offset"), large_target, "batch"
    )
    assert sum("vehicle_id" in columns for columns in shuffled) == 2
    assert_rows_equal(
        history.get_history_table(large_target)
        .read()
        .select("shipment_id", "version_no", "valid_to"),
        [("late", 1, at(5)), ("late", 2, None), ("quiet", 1, None)],
    )


def test_history_update_writes_only_incoming_observations(spark, target, arriving):
    history.build_history(
        make_log_df(spark, [make_event("late", 0, 0), make_event("late", 2, 20)]),
        target,
    )
    history.update_history(
        arriving(make_event("late", 1, 10), make_event("new")), target, "batch-1"
    )
    write_dirs = list_committed_writes(target, "shipment_sightings")
    assert [spark.read.parquet(str(write_dir)).count() for write_dir in write_dirs] == [
        2,
        2,
    ]


def test_history_deduplicates_events_and_skips_null_ids_and_timestamps(
    spark, target, arriving
):
    edge_cases = [
        make_event(None),
        make_event("untimed", timestamp=None),
        *[make_event("", status=None)] * 2,
    ]
    history.build_history(make_log_df(spark, edge_cases), target)
    history.update_history(
        arriving(*edge_cases, NON_JSON_PAYLOAD, *[make_event("", 1, 5)] * 2),
        target,
        "batch-1",
    )
    history.update_history(arriving(NON_JSON_PAYLOAD), target, "batch-2")
    assert_rows_equal(
        history.get_history_table(target).read().drop("vehicle_id", "destination"),
        [("", 1, None, at(0), at(5)), ("", 2, "Vehicle Assigned", at(5), None)],
    )


def test_history_update_recovers_from_partial_failure_after_compaction(
    spark, target, arriving, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UPSERT_PARTS", 2)
    history.build_history(make_log_df(spark, [make_event("late", 0, 0)]), target)
    late_df = arriving(make_event("late", 1, 5))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr("waybill.operators.history.versions")
        history.update_history(late_df, target, "batch-1")
    history.update_history(arriving(make_event("other")), target, "batch-2")
    history.update_history(late_df, target, "batch-1")
    assert_rows_equal(
        history.get_history_table(target)
        .read()
        .select("shipment_id", "version_no", "valid_to"),
        [("late", 1, at(5)), ("late", 2, None), ("other", 1, None)],
    )


def test_history_versions_are_correct_for_skewed_and_small_keys(
    strained_spark, tmp_path
):
    version_counts = {"dominant": 100, "small": 2}
    events = []
    expected = []
    for shipment_id, count in version_counts.items():
        for n in range(count):
            stages = [(1 + n % 2, 2 * n), (0, 2 * n), (1 + n % 2, 2 * n + 1)]
            events += [
                make_event(shipment_id, stage, second) for stage, second in stages
            ]
            expected.append(
                (
                    shipment_id,
                    n + 1,
                    at(2 * n),
                    at(2 * n + 2) if n + 1 < count else None,
                )
            )
    target = Target(strained_spark, str(tmp_path))
    history.build_history(make_log_df(strained_spark, events), target)
    history_df = history.get_history_table(target).read()
    assert_rows_equal(
        history_df.select("shipment_id", "version_no", "valid_from", "valid_to"),
        expected,
    )


def test_archiving_recovers_from_partial_failure_on_next_run(
    spark, target, monkeypatch
):
    events = [
        make_event("old", 0, timestamp=None),
        make_event("old", 4, -1),
        make_event("at the cutoff", 4, 0),
    ]
    events += [
        make_event("reused", 4, -9),
        make_event("reused", 0, -5),
        make_event(None, 4, DAY),
    ]
    live_table = archive.get_live_table(target)
    archive_table = archive.get_archive_table(target)
    live_table.replace(make_log_df(spark, events))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "replace")
        archive.archive_delivered(target, retention_hours=24)
    for _ in range(2):
        archive.archive_delivered(target, retention_hours=24)
        assert collect_sorted_rows(archive_table.read().select("log_id")) == [
            (10,),
            (20,),
        ]
        assert collect_sorted_rows(live_table.read().select("log_id")) == [
            (30,),
            (40,),
            (50,),
            (60,),
        ]
        assert (len(live_table.commits()), len(archive_table.commits())) == (2, 1)


def test_archiving_writes_retained_rows_once(spark, target, written):
    events = [make_event("old", 4, -1), *[make_event("new", 4, DAY)] * 10]
    archive.get_live_table(target).replace(make_log_df(spark, events))
    written.clear()
    archive.archive_delivered(target, retention_hours=24)
    assert [count for count, columns in written if "origin" in columns] == [11, 1]


def test_archiving_writes_one_file_per_shuffle_partition(large_target):
    session = large_target.spark
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    events = [make_event(f"SH-{n}", 4, -1) for n in range(200)]
    archive.get_live_table(large_target).replace(
        make_log_df(session, [*events, make_event("new", 0, DAY)])
    )
    archive.archive_delivered(large_target, retention_hours=24)
    files = archive.get_archive_table(large_target).read().inputFiles()
    assert len(files) == get_shuffle_partitions(session)


def test_archiving_preserves_duplicates_and_distinguishes_empty_id_from_null(
    spark, target
):
    events = [
        *[make_event("", 4, -1)] * 2,
        make_event("", timestamp=None, status=None),
        make_event(None, 4, -2),
    ]
    events += [
        make_event("untimed", 4, timestamp="--"),
        make_event("unknown", 4, -1, status="delivered"),
    ]
    live_table = archive.get_live_table(target)
    live_table.replace(make_log_df(spark, [*events, make_event(None, 0, DAY)]))
    archive.archive_delivered(target, retention_hours=24)
    archived_df = (
        archive.get_archive_table(target).read().select("log_id", "delivery_date")
    )
    assert collect_sorted_rows(archived_df) == [
        (log_id, date(2024, 1, 1)) for log_id in (10, 20, 30)
    ]
    assert collect_sorted_rows(live_table.read().select("log_id")) == [
        (40,),
        (50,),
        (60,),
        (70,),
    ]


def test_archiving_shuffles_full_rows_once(large_target, shuffled):
    live_table = archive.get_live_table(large_target)
    archive_table = archive.get_archive_table(large_target)
    live_table.replace(
        make_log_df(
            large_target.spark, [make_event("old", 4, -1), make_event("new", 4, DAY)]
        )
    )
    shuffled.clear()
    for _ in range(2):
        archive.archive_delivered(large_target, retention_hours=24)
    assert sum("origin" in columns for columns in shuffled) == 1
    assert collect_sorted_rows(archive_table.read().select("shipment_id")) == [("old",)]
    assert collect_sorted_rows(live_table.read().select("shipment_id")) == [("new",)]
