"""Features available at shipment creation time, for the models that predict delivery outcomes."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    initcap,
    isnan,
    isnotnull,
    lit,
    struct,
    substring,
    trim,
    when,
)

from waybill.functions.stages import CREATED, DELIVERED, first_event_time
from waybill.functions.tariff import MAX_WEIGHT, PRIORITIES
from waybill.operators.events import drop_null_rows, filter_timestamped_events
from waybill.operators.transit import delivery_hours

# Shipment IDs ending in these characters (about 20%) are held out from training.
HOLDOUT_ID_SUFFIXES = ("0", "5")


def get_shipment_creations(log: DataFrame) -> DataFrame:
    """Return each shipment's earliest creation event.

    Includes `delivered_at` and `actual_hours`, which are null if unknown.
    """
    endpoint_events = log.filter(col("status").isin(CREATED, DELIVERED))
    created_at = col("event_time").alias("created_at")
    creation = struct(
        created_at, "log_id", "origin", "destination", "priority", "weight"
    )
    return (
        filter_timestamped_events(drop_null_rows(endpoint_events, "shipment_id"))
        .groupBy("shipment_id")
        .agg(
            F.min(when(col("status") == CREATED, creation)).alias("creation"),
            first_event_time(DELIVERED).alias("delivered_at"),
            delivery_hours().alias("actual_hours"),
        )
        .filter(isnotnull("creation"))
        .select("shipment_id", "creation.*", "delivered_at", "actual_hours")
        .drop("log_id")
    )


def is_holdout() -> Column:
    """Return whether the shipment is in the holdout set used for model evaluation."""
    return substring("shipment_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [`low`, `high`]. Null and NaN both return null."""
    clamped = when(value < low, low).when(value > high, high).otherwise(value)
    return when(~isnan(value), clamped)


def normalized_weight() -> Column:
    """Return the weight as a fraction of `MAX_WEIGHT`, clamped to [0, 1], or 0 if missing."""
    return coalesce(clamp(col("weight") / MAX_WEIGHT, 0.0, 1.0), lit(0.0))


def normalized_priority() -> Column:
    """Trim and title-case the priority, mapping unrecognised values to `other`."""
    normalized = initcap(trim("priority"))
    return when(normalized.isin(*PRIORITIES), normalized).otherwise("other")


def with_hashed_features(
    df: DataFrame, features: dict[str, Column], num_features: int
) -> DataFrame:
    """Add a hashed `features` vector.

    Numeric columns keep their values; strings and booleans are treated as categorical.
    """
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )
    return hasher.transform(df.withColumns(features))
