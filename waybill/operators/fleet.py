"""Vehicle load intervals and fleet metrics.

Load overlaps are computed with running totals over each vehicle's timeline. This avoids a
self-join, so a widely shared vehicle ID does not produce a quadratic number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from waybill.functions import clock, measures
from waybill.functions.stages import DELIVERED, IN_TRANSIT, first_event_time
from waybill.functions.tariff import TOLERANCE
from waybill.operators.events import drop_null_rows, with_event_time
from waybill.operators.graphs import connected_components
from waybill.operators.joins import with_group_aggregates
from waybill.operators.ordered import (
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from waybill.operators.registers import LANE, with_distance
from waybill.session import materialize


def loads(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one half-open load interval [`start`, `end`) per vehicle and shipment."""
    return (
        with_event_time(drop_null_rows(log, "vehicle_id", "shipment_id"))
        .groupBy("vehicle_id", "shipment_id")
        .agg(
            first_event_time(IN_TRANSIT).alias("start"),
            first_event_time(DELIVERED).alias("end"),
            *extra_aggs,
        )
        .filter(col("end") > col("start"))
    )


def top_vehicles_per_city(log: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` vehicles per destination by distinct shipments, with their share."""
    shipment_counts = materialize(
        drop_null_rows(log, "destination", "vehicle_id", "shipment_id")
        .groupBy("destination", "vehicle_id")
        .agg(count_distinct("shipment_id").alias("shipments"))
    )
    totals = shipment_counts.groupBy("destination").agg(
        F.sum("shipments").alias("total")
    )
    # Spark applies the row_number limit before the shuffle, so each task sends only its top rows.
    ranking = Window.partitionBy("destination").orderBy(desc("shipments"), "vehicle_id")
    share = (col("shipments") / col("total")).alias("share")
    return (
        shipment_counts.withColumn("position", row_number().over(ranking))
        .filter(col("position") <= count)
        .join(totals, "destination")
        .select("destination", "position", "vehicle_id", "shipments", share)
    )


def vehicle_utilization(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute each vehicle's loaded time, in hours and as a fraction of the log's time span."""
    intervals = materialize(
        loads(log)
        .groupBy("vehicle_id", "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("loads"))
    )
    # Clip each interval to the time after all earlier loads end, to avoid double-counting.
    start, end = (greatest(bound, "covered_until") for bound in ("start", "end"))
    busy_time = (
        with_running_aggregates(
            intervals, ["vehicle_id"], ["start"], covered_until=max_before("end")
        )
        .groupBy("vehicle_id")
        .agg(
            *measures.sum_columns("loads"),
            F.sum(clock.hours_between(start, end)).alias("busy_hours"),
        )
    )

    log_hours = clock.hours_between(F.min("event_time"), F.max("event_time"))
    span_hours = with_event_time(log).agg(log_hours).scalar()
    return (
        vehicles.select("vehicle_id", lit(True).alias("registered"))
        .join(busy_time, "vehicle_id", "full")
        .fillna({"registered": False, "loads": 0, "busy_hours": 0.0})
        .withColumn("utilization", try_divide("busy_hours", span_hours))
    )


def vehicle_peak_load(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute each vehicle's peak concurrent load count and peak total weight."""
    intervals = loads(log, greatest(F.max("weight"), lit(0.0)).alias("kg"))
    # NaN and infinity cannot be subtracted back out of a running total, so they propagate to the
    # peak through `heaviest` instead.
    finite_kg = when(col("kg") < float("inf"), col("kg")).otherwise(0.0)
    deltas = materialize(
        _build_load_timeline(intervals)
        .groupBy("vehicle_id", "at")
        .agg(
            F.sum("step").alias("loads"),
            F.sum(col("step") * finite_kg).alias("kg"),
            F.max("kg").alias("heaviest"),
        )
    )
    running_totals = with_running_aggregates(
        deltas,
        ["vehicle_id"],
        ["at"],
        had_loads=sum_before("loads"),
        had_kg=sum_before("kg"),
    )
    peaks = running_totals.groupBy("vehicle_id").agg(
        F.max(col("had_loads") + col("loads")).alias("peak_loads"),
        F.max(greatest(col("had_kg") + col("kg"), "heaviest")).alias("peak_kg"),
    )
    is_overloaded = col("peak_kg") - col("capacity_kg") > TOLERANCE
    capacities = vehicles.select("vehicle_id", "capacity_kg")
    return peaks.join(capacities, "vehicle_id", "left").withColumn(
        "overloaded", is_overloaded
    )


def vehicle_double_booking(log: DataFrame) -> DataFrame:
    """Find loads that overlap loads for another destination on the same vehicle.

    A load's overlap count is the number of loads that start before it ends, minus those that have
    ended by its start. `conflicts` is its vehicle-wide count minus its same-destination count.
    """
    intervals = loads(log, F.min("destination").alias("destination"))
    endpoints = _build_load_timeline(
        materialize(drop_null_rows(intervals, "destination"))
    )
    # Emit each endpoint on two timelines: per destination and vehicle-wide (null scope).
    scoped = endpoints.withColumn("scope", explode(array("destination", lit(None))))
    is_start = col("step") == 1
    running_counts = with_running_aggregates(
        scoped,
        ["vehicle_id", "scope"],
        ["at", "step", "shipment_id"],
        started=sum_before(is_start.cast("long")),
        ended=sum_before((~is_start).cast("long")),
    )
    overlaps = when(is_start, -col("ended")).otherwise(col("started"))
    return (
        running_counts.groupBy("vehicle_id", "shipment_id", "destination")
        .agg(
            F.sum(when(isnull("scope"), overlaps).otherwise(-overlaps)).alias(
                "conflicts"
            )
        )
        .filter(col("conflicts") > 0)
    )


def vehicle_empty_runs(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the count and distance of each vehicle's empty runs from delivery to next pickup.

    The pickup is the origin of a load's earliest in-transit event, and the drop-off is the
    destination of its earliest delivery event, ignoring null locations. Runs to or from a location
    with no known coordinates are counted but add no distance.
    """

    def get_first_location(status: str, column: str) -> Column:
        is_candidate = (
            (col("status") == status) & isnotnull("event_time") & isnotnull(column)
        )
        return F.min(when(is_candidate, struct("event_time", column)))[column]

    locations = [
        get_first_location(IN_TRANSIT, "origin").alias("pickup"),
        get_first_location(DELIVERED, "destination").alias("drop_off"),
    ]
    last_delivery = max_before(struct("end", "drop_off"))
    sequenced_loads = with_running_aggregates(
        materialize(loads(log, *locations)),
        ["vehicle_id"],
        ["start", "shipment_id"],
        last=last_delivery,
    )
    empty_runs = (
        sequenced_loads.filter(col("last.end") <= col("start"))
        .select("vehicle_id", "last.drop_off", "pickup")
        .filter(col("drop_off") != col("pickup"))
        .toDF("vehicle_id", *LANE)
    )
    return (
        with_distance(empty_runs, cities)
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("empty_runs"),
            measures.zero_if_null(F.sum("km")).alias("empty_km"),
        )
    )


def vehicle_handover_groups(log: DataFrame) -> DataFrame:
    """Return each vehicle's connected component in the freight handover graph, and its size.

    Shipment IDs are reused, so freight is identified by a composite key of ID, origin and weight.
    """
    freight_key = ["shipment_id", "origin", "weight"]
    carriers = materialize(
        drop_null_rows(log, "vehicle_id").select(*freight_key, "vehicle_id").distinct()
    )
    # Link each freight key's vehicles to its minimum vehicle ID to avoid generating all pairs.
    keyed_carriers = drop_null_rows(carriers, *freight_key)
    edges = with_running_aggregates(
        keyed_carriers, freight_key, ["vehicle_id"], least=min_before("vehicle_id")
    )
    components = connected_components(edges, "vehicle_id", "least").toDF(
        "vehicle_id", "group_id"
    )
    grouped = materialize(
        carriers.select("vehicle_id")
        .distinct()
        .join(components, "vehicle_id", "left")
        .withColumn("group_id", coalesce("group_id", "vehicle_id"))
    )
    size = F.count("*").alias("group_size")
    return with_group_aggregates(grouped, ["group_id"], [size], spread_by="vehicle_id")


def _build_load_timeline(intervals: DataFrame) -> DataFrame:
    """Explode each load into two rows: `step` 1 at its start time and -1 at its end time."""
    endpoints = array(
        struct(col("start").alias("at"), lit(1).alias("step")),
        struct(col("end").alias("at"), lit(-1).alias("step")),
    )
    return intervals.select("*", inline(endpoints)).drop("start", "end")
