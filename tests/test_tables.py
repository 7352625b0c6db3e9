from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, when

from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from waybill.schema import LONG, TEXT, columns
from waybill.sources import tables

KEY_VALUE_SCHEMA = columns(key=TEXT, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, KEY_VALUE_SCHEMA)


@pytest.fixture
def table(target):
    return target.table("pairs", KEY_VALUE_SCHEMA)


def list_table_entries(target) -> list[str]:
    return [path.name for path in Path(target.path, "pairs").iterdir()]


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().schema == KEY_VALUE_SCHEMA
    assert collect_sorted_rows(table.read()) == []


def test_append_is_idempotent_per_batch_name(table, pairs):
    for batch in ("first", "second", "first"):
        table.append(pairs(("a", 1)), batch)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1)]


def test_replace_preserves_snapshot_for_existing_reader(table, pairs):
    table.append(pairs(("a", 1)))
    table.append(pairs(("b", 2)))
    snapshot_df = table.read()
    table.replace(pairs(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("c", 3)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 2)]


def test_replace_skips_empty_input_unless_store_empty_is_set(table, pairs):
    table.replace(pairs())
    assert not table.exists()
    table.replace(pairs(("a", 1)))
    table.replace(pairs())
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(pairs(), store_empty=True)
    assert collect_sorted_rows(table.read()) == []


def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, target, table, pairs
):
    table.replace(pairs(("a", 1)))
    value = when(col("id") < 99, col("id")).otherwise(raise_error("disk full"))
    failing_df = spark.range(100, numPartitions=4).withColumns(
        {"key": lit("b"), "value": value}
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df, "retried")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(pairs(("b", 2)), "retried")
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_orphaned_staging_directory_is_ignored_and_not_deleted(target, table, pairs):
    orphaned_dir = Path(target.path, "pairs", "_drafts", "of-another-run")
    pairs(("half", 0)).write.parquet(str(orphaned_dir))
    table.append(pairs(("a", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert orphaned_dir.is_dir()


def test_upsert_keeps_latest_rows_per_key_across_compaction(target, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UPSERT_PARTS", 3)
    table = target.table("pairs", KEY_VALUE_SCHEMA, key=["key"])
    expected = {}
    for step, keys in enumerate(
        [("a", "b", None), ("a",), ("a", None), ("c",), ("b", "c")]
    ):
        updates = dict.fromkeys(keys, step)
        table.upsert(pairs(*updates.items()), f"step-{step}")
        expected |= updates
        assert_rows_equal(table.read(), list(expected.items()))
    assert [commit.first_part for commit in table.commits()] == [0, 1, 2, 0, 4]
    table.upsert(pairs(("a", -1)), "step-1")
    assert_rows_equal(table.read(), list(expected.items()))


def test_small_upserts_compact_without_rewriting_large_part(
    spark, target, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UPSERT_PARTS", 3)
    table = target.table("pairs", KEY_VALUE_SCHEMA, key=["key"])
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "id AS value"), "history"
    )
    for step in range(5):
        table.upsert(pairs((str(step), -1)), f"step-{step}")
    table.expire_versions(grace_seconds=0)
    assert [commit.batch for commit in table.commits()] == ["history", "step-4"]
    assert (table.read().count(), table.read().filter("value < 0").count()) == (
        20_000,
        5,
    )


@pytest.mark.parametrize(
    ("leaves", "left", "stayed"),
    [("value > 1", "b", "ac"), ("true", "abc", ""), ("false", "", "abc")],
)
def test_split_takes_effect_only_after_commit(
    target, table, pairs, leaves, left, stayed
):
    table.replace(pairs(("a", 1), ("b", 2), ("c", None)))
    with table.split(table.read(), expr(leaves)) as (removed, retained):
        assert collect_sorted_rows(removed.select("key")) == [(key,) for key in left]
        assert table.read().count() == 3
        table.replace(retained, store_empty=True)
    assert collect_sorted_rows(table.read().select("key")) == [(key,) for key in stayed]
    assert not list(Path(target.path, "pairs", "_drafts").iterdir())


def test_skip_batch_applies_only_before_compaction(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UPSERT_PARTS", 2)
    table.upsert(pairs(("a", 1)), "first")
    assert collect_sorted_rows(table.read(skip_batch="first")) == []
    table.upsert(pairs(("b", 2)), "second")
    assert collect_sorted_rows(table.read(skip_batch="first")) == [("b", 2)]
    table.upsert(pairs(("c", 3)), "folding")
    for batch in ("first", "folding"):
        assert table.read(skip_batch=batch).count() == 3


def test_hold_caches_directory_listing(table, pairs, monkeypatch):
    table.hold()
    monkeypatch.delattr(tables.Table, "commits")
    for batch in ("first", "second", "second"):
        table.append(pairs(("a", 1)), batch)
    assert table.read().count() == 2


def test_expires_only_own_versions_after_grace_period(target, pairs):
    target.table("pairs", KEY_VALUE_SCHEMA).replace(pairs(("a", 0)), "earlier-run")
    table = target.table("pairs", KEY_VALUE_SCHEMA)
    for version in (1, 2, 3):
        table.replace(pairs(("a", version)), f"own-{version}")
    table.expire_versions(grace_seconds=3600)
    assert len(table.commits()) == 4
    table.expire_versions(grace_seconds=0)
    assert [commit.batch for commit in table.commits()] == ["earlier-run", "own-3"]


def test_non_table_directory_is_not_read_or_overwritten(target, table, pairs):
    pairs(("theirs", 0)).write.parquet(f"{target.path}/pairs")
    entries_before = list_table_entries(target)
    for action in (table.read, lambda: table.replace(pairs(("a", 1)))):
        with pytest.raises(OSError, match="not a result table"):
            action()
    assert list_table_entries(target) == entries_before


def test_rejects_path_traversal_in_batch_name(table, pairs):
    with pytest.raises(ValueError, match="Batch name"):
        table.append(pairs(("a", 1)), "../elsewhere")
