"""Tests for the skew-handling operators against plain Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    lpad,
    repeat,
    rpad,
    spark_partition_id,
    when,
)

from tests.builders import at, make_df
from tests.compare import assert_rows_equal, get_physical_plan
from waybill.operators import ordered
from waybill.operators.copies import with_duplicate_index
from waybill.operators.joins import (
    broadcast_if_small,
    join_salted,
    with_group_aggregates,
)
from waybill.operators.percentiles import (
    percentile,
    rank_values,
    row_count,
    value_count,
)

ROW_SCHEMA = "key string, at timestamp, id long, value long"


def make_skewed_rows(seed: int) -> list[tuple]:
    """Generate rows with two hot keys (one null), many small keys, and many tied or null timestamps."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", None, f"key-{rng.randrange(40)}"]),
            rng.choice(
                [None, at(0), at(rng.randrange(50) / 10**6), at(-rng.randrange(10**10))]
            ),
            row_id,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in range(600)
    ]


def brute_force_running_aggregates(rows: list[tuple], keyed: bool) -> list[tuple]:
    groups = defaultdict(list)
    for key, _, row_id, value in sorted(
        rows, key=lambda row: (row[1] or at(-(10**10)), row[2])
    ):
        groups[key if keyed else None].append((row_id, value))
    expected = []
    for group in groups.values():
        values = [value for _, value in group if value is not None]
        total = sum(values) if values else None
        for index, (row_id, _) in enumerate(group):
            preceding_values = [
                value for _, value in group[:index] if value is not None
            ]
            previous_id = group[index - 1][0] if index else None
            min_max = min(preceding_values, default=None), max(
                preceding_values, default=None
            )
            expected.append(
                (row_id, sum(preceding_values), *min_max, total, previous_id)
            )
    return expected


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_running_aggregates_match_reference_with_and_without_slicing(
    request, session, keys
):
    rows = make_skewed_rows(seed=3)
    result_df = ordered.with_running_aggregates(
        make_df(request.getfixturevalue(session), rows, ROW_SCHEMA),
        keys,
        ["at", "id"],
        added=ordered.sum_before("value"),
        least=ordered.min_before("value"),
        most=ordered.max_before("value"),
        total=ordered.key_total("value"),
        before=ordered.previous_row("id", "value"),
    )
    actual_df = result_df.select(
        "id", "added", "least", "most", "total", col("before")["id"]
    )
    assert_rows_equal(actual_df, brute_force_running_aggregates(rows, keyed=bool(keys)))


def test_running_aggregates_are_correct_when_slice_boundaries_are_capped(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_CUTS", 3)
    df = strained_spark.range(2000)
    numbered_df = ordered.with_running_aggregates(
        df, [], ["id"], ahead=ordered.sum_before(lit(1))
    )
    assert_rows_equal(numbered_df, [(row_id, row_id) for row_id in range(2000)])


@pytest.fixture
def wide_spark(spark):
    """Return a session with AQE and automatic broadcast joins disabled to simulate large-table shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ordered.MIN_SLICE_ROWS_KEY, "200")
    return session


def largest_task_share(df) -> float:
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_hot_key_is_distributed_across_partitions(wide_spark):
    df = wide_spark.range(30_000).withColumn("key", greatest("id", lit(15_000)))
    running_df = ordered.with_running_aggregates(
        df, ["key"], ["id"], ahead=ordered.sum_before(lit(1))
    )
    grouped_df = with_group_aggregates(
        df, ["key"], [F.count("*").alias("size")], spread_by="id"
    )
    assert largest_task_share(df.repartition("key")) > 0.5
    assert largest_task_share(running_df) < 0.1
    assert largest_task_share(grouped_df) < 0.1


def test_group_aggregates_are_joined_to_each_row_once(spark):
    rows = make_skewed_rows(seed=4)
    group_sizes = Counter(row[0] for row in rows)
    size_agg = F.count("*").alias("size")
    result_df = with_group_aggregates(
        make_df(spark, rows, ROW_SCHEMA), ["key"], [size_agg], spread_by="value"
    )
    assert_rows_equal(
        result_df.select("id", "size"), [(row[2], group_sizes[row[0]]) for row in rows]
    )


def test_lookup_table_is_broadcast_only_within_size_limit(wide_spark):
    def get_join_plan(max_bytes: int) -> str:
        lookup_df = broadcast_if_small(wide_spark.range(10), max_bytes)
        return get_physical_plan(wide_spark.range(100).join(lookup_df, "id"))

    assert "Broadcast" in get_join_plan(max_bytes=10 * len('{"id":0}'))
    assert "Broadcast" not in get_join_plan(max_bytes=10 * len('{"id":0}') - 1)


def test_percentiles_match_numpy(strained_spark):
    rng = random.Random(5)
    groups = {
        "large": [rng.choice([None, 7.0, rng.gauss(0, 100)]) for _ in range(900)],
        None: [float(rng.randrange(5)) for _ in range(100)],
        "pair": [1.0, 2.0],
        "single": [math.pi],
        "nulls": [None, None],
    }
    fractions = [0.0, 0.5, 0.9, 0.99, 1.0]
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = (
        rank_values(
            make_df(strained_spark, rows, "key string, value double"), ["key"], "value"
        )
        .groupBy("key")
        .agg(
            row_count(),
            value_count(),
            *[percentile("value", fraction) for fraction in fractions],
        )
    )

    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        quantiles = (
            np.quantile(non_null, fractions).tolist()
            if non_null
            else [None] * len(fractions)
        )
        expected.append((key, len(values), len(non_null), *quantiles))
    assert_rows_equal(result_df, expected)


def test_long_keys_and_sort_values_are_not_collected_to_driver(strained_spark):
    long_columns = {
        "key": repeat(lit("k"), 9000),
        "text": rpad(lpad("id", 3, "0"), 9000, "t"),
    }
    df = strained_spark.range(300).withColumns(long_columns)
    boundaries = ordered._find_slice_boundaries(df, ["key"], ["text"])
    assert boundaries and max(len(boundary.json) for boundary in boundaries) < 100
    numbered_df = ordered.with_running_aggregates(
        df, ["key"], ["text"], ahead=ordered.sum_before(lit(1))
    )
    assert_rows_equal(
        numbered_df.select("id", "ahead"), [(row_id, row_id) for row_id in range(300)]
    )


def test_salted_join_distributes_key_skewed_on_both_sides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(200).selectExpr("greatest(id, 149) AS key", "id")
    joined_df = join_salted(
        skewed_df, skewed_df.toDF("key", "other"), ["key"], "id", salt_rows=5
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 150 * 150 + 50
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_skewed_duplicates_are_indexed_across_partitions(spark):
    row_id = col("id")
    value = when(row_id < 80_001, "hot").when(row_id < 80_003, row_id.cast("string"))
    indexed_df = with_duplicate_index(spark.range(80_006).select(value.alias("value")))
    rows = indexed_df.select("value", "copy", spark_partition_id()).collect()
    value_counts = {"hot": 80_001, "80001": 1, "80002": 1, None: 3}
    expected = Counter(
        (value, index)
        for value, count in value_counts.items()
        for index in range(count)
    )
    assert Counter(row[:2] for row in rows) == expected
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 2
