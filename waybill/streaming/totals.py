"""Streaming aggregations beyond those shown on the operations page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import BooleanType

from waybill.functions import measures
from waybill.operators.events import decode_events
from waybill.operators.metrics import sliding_metrics
from waybill.operators.registers import with_city_details
from waybill.operators.sketches import hourly_distinct
from waybill.schema import DOUBLE, LONG, TEXT, columns
from waybill.sources.tables import Target
from waybill.streaming.runtime import StreamOutput, StateSize, start
from waybill.streaming.sinks import (
    start_overwrite_query,
    start_upsert_query,
    table_sink,
)

_CITY_TOTALS_SCHEMA = columns(
    destination=TEXT,
    history_count=LONG,
    shipment_count=LONG,
    revenue=DOUBLE,
    avg_weight=DOUBLE,
)
_ZONE_FLOWS_SCHEMA = columns(
    origin_zone=TEXT,
    destination_zone=TEXT,
    registered=BooleanType(),
    events=LONG,
    revenue=DOUBLE,
    avg_weight=DOUBLE,
    weight_sum=DOUBLE,
    weight_count=LONG,
)


def start_sliding_metrics(
    messages: DataFrame, target: Target, every: str | None = None
) -> StreamOutput:
    """Maintain `sliding_metrics`: one-hour windows per destination, sliding every ten minutes."""
    windows = sliding_metrics(decode_events(messages))
    key_columns = ["window_start", "destination"]
    return start_upsert_query(
        windows, target, "sliding_metrics", key_columns, every=every
    )


def start_hourly_distinct(
    messages: DataFrame, target: Target, every: str | None = None
) -> StreamOutput:
    """Maintain `hourly_distinct`: sketch-based distinct vehicle and shipment counts per hour."""
    hourly_counts = hourly_distinct(decode_events(messages))
    return start_upsert_query(
        hourly_counts, target, "hourly_distinct", ["hour_start"], StateSize.SMALL, every
    )


def start_city_metrics_from_history(
    history: DataFrame, messages: DataFrame, target: Target, every: str | None = None
) -> StreamOutput:
    """Maintain `city_metrics` as the combined totals of stored `history` and the stream.

    The history is aggregated on the first run only. Rows added to it later are assumed to have
    been counted by the stream.
    """

    def aggregate_by_destination(events: DataFrame) -> DataFrame:
        return events.groupBy("destination").agg(
            measures.shipment_count(), *measures.additive_aggregates()
        )

    history_totals = aggregate_by_destination(history).withColumn(
        "history_count", col("shipment_count")
    )
    baseline_table = target.table("city_history", history_totals.schema)
    baseline_table.replace(history_totals, batch="history", store_empty=True)
    baseline_totals = baseline_table.read()

    def merge_with_history(stream_totals: DataFrame) -> DataFrame:
        return (
            stream_totals.withColumn("history_count", lit(0))
            .unionByName(baseline_totals)
            .groupBy("destination")
            .agg(
                *measures.sum_columns(
                    "history_count", "shipment_count", *measures.ADDITIVE_MEASURES
                )
            )
            .select("*", measures.avg_weight_from_totals())
        )

    initial_metrics = baseline_totals.select("*", measures.avg_weight_from_totals())
    table = target.table("city_metrics", _CITY_TOTALS_SCHEMA)
    if not table.exists():
        table.replace(initial_metrics)

    totals = aggregate_by_destination(decode_events(messages))
    return start_overwrite_query(
        totals,
        target,
        "city_metrics",
        every=every,
        finish=merge_with_history,
        schema=_CITY_TOTALS_SCHEMA,
    )


def start_zone_flows(
    messages: DataFrame,
    cities: DataFrame,
    vehicles: DataFrame,
    target: Target,
    every: str | None = None,
) -> StreamOutput:
    """Maintain `zone_flows`: totals per zone pair, split by whether the vehicle is registered.

    The vehicle table may be too large to broadcast and `vehicle_id` may be skewed, so each batch
    is pre-aggregated per vehicle before the join and then added to the stored totals.
    """
    enriched_events = with_city_details(
        decode_events(messages), cities, "zone_name"
    ).select(
        col("origin_zone_name").alias("origin_zone"),
        col("destination_zone_name").alias("destination_zone"),
        "vehicle_id",
        "revenue",
        "weight",
    )
    registered_vehicles = vehicles.select("vehicle_id", lit(True).alias("registered"))
    table = target.table("zone_flows", _ZONE_FLOWS_SCHEMA)

    def update_totals(batch_df: DataFrame, batch_id: str) -> None:
        totals = (
            batch_df.groupBy("origin_zone", "destination_zone", "vehicle_id")
            .agg(count("*").alias("events"), *measures.additive_aggregates())
            .join(registered_vehicles, "vehicle_id", "left")
            .fillna(False, ["registered"])
            .unionByName(table.read(), allowMissingColumns=True)
            .groupBy("origin_zone", "destination_zone", "registered")
            .agg(*measures.sum_columns("events", *measures.ADDITIVE_MEASURES))
        )
        table.replace(totals.select("*", measures.avg_weight_from_totals()), batch_id)

    sink = table_sink(table, update_totals)
    return StreamOutput(
        start(enriched_events, sink, target, "zone_flows", every=every), table
    )
