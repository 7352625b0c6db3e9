"""Shipment stage transitions, transit times and on-time delivery metrics."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from waybill.functions import clock, measures
from waybill.functions.stages import CREATED, DELIVERED, STAGES, first_event_time
from waybill.functions.tariff import HIGH
from waybill.operators.events import drop_null_rows, max_event_time, shipment_events
from waybill.operators.joins import broadcast_if_small, with_group_aggregates
from waybill.operators.lifecycle import first_time, shipments
from waybill.operators.ordered import previous_row, with_running_aggregates
from waybill.operators.percentiles import (
    percentile,
    rank_values,
    row_count,
    value_count,
)
from waybill.operators.registers import LANE
from waybill.session import materialize

# Timestamp column names for stages 0 to 4.
MILESTONES = (
    "created_at",
    "assigned_at",
    "in_transit_at",
    "out_for_delivery_at",
    "delivered_at",
)


def shipment_milestones(log: DataFrame) -> DataFrame:
    """Return each shipment's first timestamp per stage and its hours from creation to delivery."""
    milestone_cols = [
        first_event_time(status).alias(name) for status, name in zip(STAGES, MILESTONES)
    ]
    return (
        shipment_events(log)
        .groupBy("shipment_id")
        .agg(*milestone_cols)
        .withColumn("total_hours", clock.hours_between("created_at", "delivered_at"))
    )


def delivery_hours() -> Column:
    """Return an aggregate of hours from first creation to first delivery, null unless positive."""
    hours = clock.hours_between(first_event_time(CREATED), first_event_time(DELIVERED))
    return when(hours > 0, hours)


def status_funnel(log: DataFrame) -> DataFrame:
    """Count the shipments that reached each stage and that stopped there, per daily cohort.

    Reaching a stage implies all earlier stages, so missing events leave no gaps in the funnel.
    """
    max_stage = col("top_stage")
    funnel_steps = [
        struct(
            lit(stage).alias("stage"),
            count_if(max_stage >= stage).alias("reached"),
            count_if(max_stage == stage).alias("stopped"),
            (100.0 * count_if(max_stage >= stage) / count("*")).alias("reached_pct"),
        )
        for stage in range(len(STAGES))
    ]
    return (
        drop_null_rows(shipment_events(log), "event_time", "stage")
        .groupBy("shipment_id")
        .agg(first_time(), F.max("stage").alias("top_stage"))
        .groupBy(clock.utc_date("first_time").alias("cohort_date"))
        .agg(array(*funnel_steps).alias("steps"))
        .select("cohort_date", inline("steps"))
    )


def status_transition_matrix(log: DataFrame) -> DataFrame:
    """Compute the count, share and mean duration of each status transition within shipments."""
    order_by = ["event_time", "stage", "log_id"]
    events = drop_null_rows(shipment_events(log), "status", "event_time")
    previous_event = previous_row("status", "event_time")
    transitions = with_running_aggregates(
        events, ["shipment_id"], order_by, before=previous_event
    )
    matrix = materialize(
        drop_null_rows(transitions, "before")
        .groupBy(
            col("before.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            avg(clock.seconds_between("before.event_time", "event_time")).alias(
                "mean_seconds"
            ),
        )
    )
    outgoing_total = F.sum("transitions").alias("leaving")
    return with_group_aggregates(
        matrix, ["from_status"], [outgoing_total], spread_by="to_status"
    ).select(
        "from_status",
        "to_status",
        "transitions",
        (col("transitions") / col("leaving")).alias("share"),
        "mean_seconds",
    )


def stage_dwell_times(log: DataFrame) -> DataFrame:
    """Summarize the seconds between consecutive stages, per destination, priority and stage."""
    durations = [
        clock.seconds_between(first_event_time(a), first_event_time(b))
        for a, b in pairwise(STAGES)
    ]
    dwell_times = (
        shipments(log, ["destination", "priority"], array(*durations).alias("waits"))
        .select(
            "destination", "priority", posexplode("waits").alias("stage", "seconds")
        )
        .filter(col("seconds") >= 0)
    )
    group_cols = ["destination", "priority", "stage"]
    return (
        rank_values(dwell_times, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(
            row_count().alias("shipments"),
            (F.sum(col("seconds") * col("copies")) / row_count()).alias("mean_seconds"),
            percentile("seconds", 0.5).alias("median_seconds"),
            percentile("seconds", 0.9).alias("p90_seconds"),
        )
    )


def lane_delivery_times(log: DataFrame) -> DataFrame:
    """Compute shipment count, revenue and exact delivery time percentiles per lane."""
    lane_cols = ["origin", "destination"]
    delivery_times = shipments(
        log, [*lane_cols, "revenue"], delivery_hours().alias("hours")
    )
    return (
        rank_values(delivery_times, lane_cols, "hours", measures.revenue())
        .groupBy(*lane_cols)
        .agg(
            row_count().alias("shipments"),
            measures.revenue(),
            value_count().alias("timed"),
            percentile("hours", 0.5).alias("median_hours"),
            percentile("hours", 0.95).alias("p95_hours"),
        )
    )


def on_time_delivery(
    log: DataFrame, high_priority_hours: int = 24, default_hours: int = 48
) -> DataFrame:
    """Compute on-time delivery metrics for shipments that are due, per destination and priority.

    Shipments not yet due are excluded even if delivered, so fast deliveries do not inflate the
    on-time rate. A delivery timestamped before creation is unreliable and counted as `misdated`.
    """
    sla_hours = when(col("priority") == HIGH, high_priority_hours).otherwise(
        default_hours
    )
    return _aggregate_on_time_metrics(
        log, _get_journey_endpoints(log), sla_hours, ["destination", "priority"]
    )


def promise_keeping(log: DataFrame, promises: DataFrame) -> DataFrame:
    """Compute the `on_time_delivery` metrics for each delivery promise (SLA) with due shipments.

    Each shipment is matched to the SLA for its lane and priority, falling back to the default SLA
    for its priority. Among SLAs with positive `promised_hours`, the latest by `promise_id` applies.
    """
    active_slas = broadcast_if_small(
        promises.filter(col("promised_hours") > 0)
        .groupBy(*LANE, "priority")
        .agg(
            F.max(struct("promise_id", *LANE, "priority", "promised_hours")).alias(
                "promise"
            )
        )
    )
    default_slas = active_slas.filter(isnull("origin") & isnull("destination"))
    shipments_with_sla = (
        _get_journey_endpoints(log, "origin")
        .join(active_slas, [*LANE, "priority"], "left")
        .join(
            default_slas.select("priority", col("promise").alias("general")),
            "priority",
            "left",
        )
        .select(
            "created_at",
            "delivered_at",
            coalesce("promise", "general").alias("promise"),
        )
    )
    sla_metrics = _aggregate_on_time_metrics(
        log, shipments_with_sla, col("promise.promised_hours"), ["promise"]
    )
    return sla_metrics.select("promise.*", *sla_metrics.columns[1:])


def _get_journey_endpoints(log: DataFrame, *extra_cols: str) -> DataFrame:
    milestone_cols = [
        first_event_time(CREATED).alias("created_at"),
        first_event_time(DELIVERED).alias("delivered_at"),
    ]
    return shipments(log, [*extra_cols, "destination", "priority"], *milestone_cols)


def _aggregate_on_time_metrics(
    log: DataFrame, endpoints: DataFrame, sla_hours: Column, group_cols: list[str]
) -> DataFrame:
    elapsed_hours = clock.hours_between("created_at", "delivered_at")
    return (
        endpoints.filter(
            clock.hours_between("created_at", max_event_time(log)) >= sla_hours
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("due"),
            count_if(elapsed_hours.between(0, sla_hours)).alias("on_time"),
            count_if(elapsed_hours > sla_hours).alias("late"),
            count_if(elapsed_hours.isNull()).alias("undelivered"),
            count_if(elapsed_hours < 0).alias("misdated"),
        )
        .withColumn("on_time_pct", 100.0 * col("on_time") / col("due"))
    )
