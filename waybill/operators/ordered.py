"""Skew-resistant running aggregates over the ordered rows of each key.

A standard window sorts all rows of a key in one task, and a shared vehicle id or a reused shipment
id can account for a third of a table. This module samples the input to detect skewed keys and pick
boundaries that split them into slices. The window runs per slice, and a bounded table of slice
summaries carries results across slices. Sampling affects only partitioning, never the result.

The input is scanned once for sampling, and again for the summaries if any key is split, so
materialize an input that is expensive to compute.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from waybill.functions.evaluation import evaluate_once
from waybill.functions.measures import zero_if_null
from waybill.operators.joins import broadcast_if_small, join_null_safe
from waybill.session import materialize, get_shuffle_partitions

MIN_SLICE_ROWS_KEY = "spark.waybill.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

# Beyond this many boundaries, slices grow instead, capping the summary rows at twice this number.
MAX_CUTS = 16_384

# Slices are hash-partitioned, so using several per partition balances the load.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_SAMPLE_TASKS = 64
# A boundary need not match an actual row, so sampled strings are truncated to this length.
_MAX_SAMPLE_CHARS = 32
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed per slice and merged across slices.

    `over` evaluates it over a window, first on rows and then on slice summaries. `summarize`
    aggregates a slice, given each row's sort key. `stitch` merges a row's within-slice result with
    the value carried over from the summaries.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarize: Callable[[Column | str, Column], Column]
    stitch: Callable[[Column, Column], Column]


class _SortPosition(NamedTuple):
    key_hash: int
    json: str


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the sum of `value` over the key's preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        over=lambda column, window: zero_if_null(
            F.sum(column).over(_preceding_rows_frame(window))
        ),
        summarize=lambda column, sort_key: F.sum(column),
        stitch=lambda local, carried: local + zero_if_null(carried),
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum `value` over the key's preceding rows, or null if there are none."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, sort_key: F.max(column),
        stitch=greatest,
    )


def min_before(value: Column | str) -> RunningAggregate:
    """Return the minimum `value` over the key's preceding rows, or null if there are none."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.min(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, sort_key: F.min(column),
        stitch=least,
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return the previous row's `columns` as a struct, or null for the key's first row."""
    return RunningAggregate(
        struct(*columns),
        over=lambda column, window: lag(column).over(window),
        summarize=max_by,
        stitch=coalesce,
    )


def key_total(value: Column | str) -> RunningAggregate:
    """Return the sum of `value` over all rows of the key."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        summarize=lambda column, sort_key: F.sum(column),
        stitch=lambda local, carried: coalesce(carried, local),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate.

    Rows are ordered by `order_cols` ascending, nulls first. These columns must uniquely identify
    each row within a key. If `keys` is empty, the whole table is treated as one group.
    """
    boundaries = _find_slice_boundaries(rows, keys, order_cols)
    if not boundaries:
        return _with_window_aggregates(rows, keys, order_cols, aggregates)

    is_skewed = _key_hash(keys).isin({boundary.key_hash for boundary in boundaries})
    sliced = _with_slice_id(
        rows, is_skewed, struct(_key_hash(keys), *order_cols), boundaries
    )
    within_slices = _with_window_aggregates(
        sliced, [*keys, "_slice"], order_cols, aggregates
    )

    carried_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    sort_key = struct(*order_cols)
    summaries = (
        sliced.filter(is_skewed)
        .groupBy(*keys, "_slice")
        .agg(
            *[
                agg.summarize(agg.value, sort_key).alias(name)
                for name, agg in carried_aggs.items()
            ]
        )
    )
    summary_aggs = {
        name: agg._replace(value=name) for name, agg in carried_aggs.items()
    }
    across_slices = _with_window_aggregates(summaries, keys, ["_slice"], summary_aggs)

    merged_cols = {
        name: agg.stitch(col(name), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    joined = join_null_safe(
        within_slices,
        _broadcast_summaries_if_small(across_slices),
        [*keys, "_slice"],
        "left",
    )
    return joined.withColumns(merged_cols).drop("_slice", *carried_aggs)


def skewed_key_condition(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Column | None:
    """Return a predicate for keys too large for a standard window, or None if there are none."""
    skewed_hashes = {
        boundary.key_hash for boundary in _find_slice_boundaries(rows, keys, order_cols)
    }
    return _key_hash(keys).isin(skewed_hashes) if skewed_hashes else None


def _broadcast_summaries_if_small(summaries: DataFrame) -> DataFrame:
    """Broadcast if small. Row count is bounded, so only variable-length types need a size check."""
    if re.search(
        "string|binary|array|map", " ".join(dtype for _, dtype in summaries.dtypes)
    ):
        return broadcast_if_small(materialize(summaries))
    return broadcast(summaries)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return rows.withColumns(
        {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys).alias("_key_hash")


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> list[_SortPosition]:
    """Return up to `MAX_CUTS` evenly spaced boundaries in keys large enough to fill a partition."""
    num_slices = min(
        MAX_CUTS, _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    samples = _sample_sort_positions(
        rows, keys, order_cols, at_most=num_slices * _SAMPLES_PER_SLICE
    )
    boundaries = []
    for _, key_samples in groupby(samples, key=attrgetter("key_hash")):
        slice_ends = list(key_samples)[_SAMPLES_PER_SLICE - 1 :: _SAMPLES_PER_SLICE]
        if len(slice_ends) >= min(num_slices, _SLICES_PER_PARTITION):
            boundaries += slice_ends
    return boundaries


def _sample_sort_positions(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], at_most: int
) -> list[_SortPosition]:
    """Return sampled sort positions in order. The sampling rate avoids splitting small tables."""
    spark = rows.sparkSession
    position_cols = ["_key_hash", *order_cols]
    dtypes = dict(rows.dtypes)
    truncated_cols = [
        (
            substring(name, 1, _MAX_SAMPLE_CHARS).alias(name)
            if dtypes[name] == "string"
            else name
        )
        for name in order_cols
    ]
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_KEY, str(DEFAULT_MIN_SLICE_ROWS))
    )
    sampled = (
        rows.select(
            _key_hash(keys),
            *truncated_cols,
            xxhash64(*keys, *order_cols).alias("_draw"),
        )
        .sample(fraction=min(1.0, _SAMPLES_PER_SLICE / min_slice_rows), seed=0)
        .repartition(min(_SAMPLE_TASKS, spark.sparkContext.defaultParallelism))
        .orderBy("_draw")
        .limit(at_most)
        .orderBy(*position_cols)
        .select("_key_hash", to_json(struct(*position_cols), _JSON_OPTIONS))
    )
    return [_SortPosition(*row) for row in sampled.collect()]


def _with_slice_id(
    rows: DataFrame,
    is_skewed: Column,
    sort_key: Column,
    boundaries: Sequence[_SortPosition],
) -> DataFrame:
    """Add `_slice`: the number of boundaries before the row, or null if its key is not skewed.

    Uses a binary search, unrolled to one step per bit so that it runs in generated code.
    """
    boundaries_type = rows.select(array(sort_key)).schema[0].dataType
    slice_id = when(is_skewed, 0)
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(
            boundary.json for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivot = get(
            from_json(lit(f"[{pivots_json}]"), boundaries_type, _JSON_OPTIONS), slice_id
        )
        rows = rows.withColumn(
            "_slice",
            evaluate_once(2 * slice_id + when(pivot < sort_key, 1).otherwise(0)),
        )
        slice_id = col("_slice")
    return rows
