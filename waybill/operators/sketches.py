"""Approximate aggregations that merge bounded-size sketches instead of shuffling rows."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from waybill.functions import clock
from waybill.operators.events import drop_null_rows, filter_timestamped_events

# 2^14 registers: at most about 8 KB stored per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

_SKETCHES_PER_MERGE = 512


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute event counts and vehicle and shipment HLL sketches per destination and event date."""
    return (
        filter_timestamped_events(drop_null_rows(events, "destination"))
        .groupBy("destination", clock.utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("events"),
            _distinct_sketch("vehicle_id").alias("vehicles"),
            _distinct_sketch("shipment_id").alias("shipments"),
        )
    )


def rolling_distinct(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct vehicles and shipments over the trailing `days` per `daily_sketches` row."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_{days}d")
        for name in ("vehicles", "shipments")
    ]
    current_day_events = F.sum(when(col("age") == 0, col("events")))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("destination", date_add("event_date", "age").alias("event_date"))
        .agg(current_day_events.alias("events"), *estimates)
        .filter(isnotnull("events"))
    )


def hourly_distinct(events: DataFrame) -> DataFrame:
    """Compute exact event counts and approximate distinct vehicles and shipments per event hour."""
    return (
        filter_timestamped_events(events)
        .groupBy(clock.period_start("event_time", clock.HOUR).alias("hour_start"))
        .agg(
            count("*").alias("events"),
            hll_sketch_estimate(_distinct_sketch("vehicle_id")).alias(
                "approx_vehicles"
            ),
            hll_sketch_estimate(_distinct_sketch("shipment_id")).alias(
                "approx_shipments"
            ),
        )
    )


def weight_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate weight percentiles per destination and priority."""
    fractions = [pct / 100 for pct in percentiles]
    # The sketch cannot order NaN, so encode NaN as infinity and infinity as the maximum float,
    # then decode the results.
    weight = col("weight")
    max_float = sys.float_info.max
    encoded_weight = when(isnan(weight), math.inf).otherwise(
        least(weight, lit(max_float))
    )
    quantiles = transform(
        percentile_approx(encoded_weight, fractions, math.ceil(1 / rank_error)),
        lambda x: when(x == math.inf, math.nan)
        .when(x == max_float, math.inf)
        .otherwise(x),
    )
    quantile_cols = [
        col("quantiles")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)
    ]
    return (
        drop_null_rows(events, "weight")
        .groupBy("destination", "priority")
        .agg(count("*").alias("events"), quantiles.alias("quantiles"))
        .select("destination", "priority", "events", *quantile_cols)
    )


def heavy_hitter_vehicles(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all vehicles with more than `share` of the events, and none below `share / 2`.

    Builds a frequent-items sketch in a single pass. With k tracked items, the error is under 3 / k
    of the row count regardless of row order; k is chosen to keep that below `share / 4`.
    """
    num_candidates = lit(math.ceil(2 / share))
    max_tracked = lit(math.ceil(20 / share))
    sketch = call_function("approx_top_k_accumulate", "vehicle_id", max_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    frequent_items = call_function(
        "approx_top_k_estimate", merged_sketch, num_candidates
    )
    # Merge sketches in two levels, so no single task receives a sketch from every partition.
    return (
        drop_null_rows(events, "vehicle_id")
        .withColumn("task_group", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("task_group")
        .agg(sketch.alias("sketch"), count("*").alias("events"))
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("events").alias("total_events"))
        .select(inline("frequent").alias("vehicle_id", "approx_events"), "total_events")
        .filter(col("approx_events") >= 0.75 * share * col("total_events"))
    )


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), SKETCH_PRECISION
    )
