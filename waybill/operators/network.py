"""Graph analytics on the shipping network, with cities as nodes and lanes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    posexplode,
    struct,
    when,
)

from waybill.functions import clock
from waybill.functions.measures import zero_if_null
from waybill.functions.stages import IN_TRANSIT, OUT_FOR_DELIVERY, first_event_time
from waybill.operators.events import drop_null_rows, shipment_events
from waybill.operators.graphs import page_rank, shortest_paths
from waybill.operators.lifecycle import shipments
from waybill.operators.percentiles import percentile, rank_values
from waybill.operators.registers import LANE, between_different_cities
from waybill.session import materialize

# A median of microsecond values is a multiple of half a microsecond, so route costs sum exactly.
_TICKS_PER_SECOND = 2 * clock.MICROS_PER_SECOND


def city_flow_balance(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Return outbound and inbound shipments and weight, and net inbound weight, per listed city."""
    intercity_shipments = between_different_cities(
        shipments(log, [*LANE, "weight"]), cities
    )
    is_inbound = col("end") == LANE.index("destination")
    totals = {
        "outbound": count_if(~is_inbound),
        "outbound_kg": F.sum(when(~is_inbound, col("weight"))),
        "inbound": count_if(is_inbound),
        "inbound_kg": F.sum(when(is_inbound, col("weight"))),
    }
    flows = (
        intercity_shipments.select(
            "weight", posexplode(array(*LANE)).alias("end", "city")
        )
        .groupBy("city")
        .agg(*[total.alias(name) for name, total in totals.items()])
    )
    return (
        cities.join(flows, "city", "left")
        .select(
            "city", "zone_name", *[zero_if_null(name).alias(name) for name in totals]
        )
        .withColumn("net_kg", col("inbound_kg") - col("outbound_kg"))
    )


def lane_transit_times(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each lane's median seconds from first in-transit to first out-for-delivery event."""
    transit_events = log.filter(col("status").isin(IN_TRANSIT, OUT_FOR_DELIVERY))
    departure = when(col("status") == IN_TRANSIT, struct("event_time", "log_id", *LANE))
    trips = (
        drop_null_rows(shipment_events(transit_events), "event_time")
        .groupBy("shipment_id")
        .agg(
            F.min(departure).alias("departure"),
            first_event_time(OUT_FOR_DELIVERY).alias("arrived_at"),
        )
        .select("departure.*", "arrived_at")
        .withColumn("seconds", clock.seconds_between("event_time", "arrived_at"))
        .filter(col("seconds") > 0)
    )
    return (
        rank_values(between_different_cities(trips, cities), LANE, "seconds")
        .groupBy(*LANE)
        .agg(percentile("seconds", 0.5).alias("direct_seconds"))
    )


def fastest_routes(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the fastest route for each connected city pair, with the direct lane's time if any."""
    lanes = materialize(lane_transit_times(log, cities))
    ticks = F.round(col("direct_seconds") * _TICKS_PER_SECOND).cast("long")
    routes = shortest_paths(lanes.select(*LANE, ticks).toDF("source", "target", "cost"))
    return routes.select(
        col("source").alias("origin"),
        col("target").alias("destination"),
        (col("cost") / _TICKS_PER_SECOND).alias("best_seconds"),
        "legs",
    ).join(lanes, list(LANE), "left")


def hub_rank(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each city's PageRank and inbound total, weighting lanes by distinct shipments."""
    lanes = materialize(
        between_different_cities(drop_null_rows(log, "shipment_id"), cities)
        .groupBy(col("origin").alias("source"), col("destination").alias("target"))
        .agg(count_distinct("shipment_id").alias("weight"))
    )
    inbound = lanes.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("inbound")
    )
    return (
        page_rank(cities.select(col("city").alias("node")), lanes)
        .join(inbound, "node", "left")
        .select(
            col("node").alias("city"), zero_if_null("inbound").alias("inbound"), "score"
        )
    )
