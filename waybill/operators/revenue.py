"""Revenue metrics, deduplicated by shipment because every event repeats its shipment's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    isnull,
    lead,
    unix_date,
    when,
)

from waybill.functions import clock, measures
from waybill.functions.tariff import STANDARD_TARIFF, TOLERANCE, Tariff
from waybill.operators.events import drop_null_rows
from waybill.operators.joins import broadcast_if_small
from waybill.operators.lifecycle import first_time, shipments


def revenue_cube(log: DataFrame) -> DataFrame:
    """Compute totals for every combination of origin, destination and priority.

    `rolled_up` is the grouping ID, a bitmask of the aggregated dimensions. It distinguishes a
    subtotal from a group with a null key.
    """
    dimensions = ["origin", "destination", "priority"]
    # Pre-aggregate, because the cube expands each input row into eight grouping sets.
    pre_aggregated = (
        shipments(log, [*dimensions, "weight", "revenue"])
        .groupBy(*dimensions)
        .agg(count("*").alias("shipments"), *measures.additive_aggregates())
    )
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    return (
        pre_aggregated.cube(*dimensions)
        .agg(rolled_up, *measures.sum_columns("shipments", *measures.ADDITIVE_MEASURES))
        .select(
            "rolled_up",
            *dimensions,
            "shipments",
            "revenue",
            measures.avg_weight_from_totals(),
        )
    )


def revenue_trend(log: DataFrame) -> DataFrame:
    """Compute revenue per destination and booking date, with 7-day rolling and cumulative totals."""
    daily = (
        drop_null_rows(
            shipments(log, ["destination", "revenue"], first_time()), "first_time"
        )
        .groupBy("destination", clock.utc_date("first_time").alias("booking_date"))
        .agg(
            count("*").alias("shipments"),
            measures.zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )
    # Each window partition has one row per day, regardless of the destination's shipment volume.
    date_window = Window.partitionBy("destination").orderBy(unix_date("booking_date"))
    return daily.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rangeBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(date_window),
        }
    )


def tariff_leakage(log: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Count and sum undercharges and overcharges against the tariff, per origin and priority."""
    priced = shipments(log, ["origin", "priority", "weight", "revenue"])
    gap = col("gap")
    is_undercharged = gap < -TOLERANCE
    is_overcharged = gap > TOLERANCE
    return (
        drop_null_rows(priced, "weight", "revenue")
        .withColumn("gap", tariff.gap())
        .groupBy("origin", "priority")
        .agg(
            count("*").alias("checked"),
            count_if(is_undercharged).alias("undercharged"),
            F.sum(when(is_undercharged, -gap).otherwise(0.0)).alias(
                "undercharged_amount"
            ),
            count_if(is_overcharged).alias("overcharged"),
            F.sum(when(is_overcharged, gap).otherwise(0.0)).alias("overcharged_amount"),
        )
    )


def rate_periods(rate_cards: DataFrame) -> DataFrame:
    """Drop incomplete rate cards and add `valid_until`, the next card's `valid_from`.

    A card superseded by a correction gets a zero-length validity period.
    """
    version_window = Window.partitionBy("destination", "priority").orderBy(
        "valid_from", "rate_id"
    )
    complete_cards = drop_null_rows(
        rate_cards, "destination", "priority", "valid_from", "rate_per_kg"
    )
    return complete_cards.withColumn(
        "valid_until", lead("valid_from").over(version_window)
    )


def reprice_by_rate_card(
    log: DataFrame, rate_cards: DataFrame, fallback: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Reprice each shipment using the rate card as of its first event, or `fallback` if none."""
    shipments_df = shipments(
        log, ["destination", "priority", "weight", "revenue"], first_time()
    )
    cards = broadcast_if_small(rate_periods(rate_cards)).withColumnsRenamed(
        {"destination": "card_destination", "priority": "card_priority"}
    )
    join_conditions = [
        col("destination") == col("card_destination"),
        col("priority") == col("card_priority"),
        col("first_time") >= col("valid_from"),
        isnull("valid_until") | (col("first_time") < col("valid_until")),
    ]
    rate = coalesce("rate_per_kg", fallback.rate())
    return shipments_df.join(cards, join_conditions, "left").select(
        "shipment_id",
        "rate_id",
        rate.alias("rate_per_kg"),
        "revenue",
        (col("weight") * rate).alias("new_revenue"),
    )
