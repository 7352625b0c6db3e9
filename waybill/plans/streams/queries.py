"""Queries that run one streaming job and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waybill.models.delivery_time import DeliveryTimeModel
from waybill.models.features import get_shipment_creations
from waybill.session import materialize, new_scratch_path
from waybill.sources import datasets
from waybill.sources.ordering import stream_in_order
from waybill.sources.tables import Target
from waybill.streaming import ingest, scoring, totals, tracking
from waybill.streaming.runtime import await_queries


def stream_dedup_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate and store events, regardless of how often or how late they are resent."""
    messages = datasets.message_stream(spark, data_dir)
    return ingest.start_deduplication(messages, Target(spark, target)).drained()


def stream_validated_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store valid events and quarantine the rest; return each message's outcome and reasons."""
    output = Target(spark, target)
    messages = datasets.message_stream(spark, data_dir)
    await_queries(
        [ingest.start_validation(messages, datasets.cities(spark, data_dir), output)]
    )
    valid_df = ingest.clean_table(output).read().withColumn("reasons", lit(""))
    all_df = valid_df.unionByName(
        ingest.quarantine_table(output).read(), allowMissingColumns=True
    )
    is_accepted = (col("reasons") == "").alias("accepted")
    return all_df.select("msg_offset", "shipment_id", is_accepted, "reasons")


def stream_late_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Route events more than 10 seconds behind stream time to a late-events table."""
    output = Target(spark, target)
    messages = stream_in_order(datasets.messages(spark, data_dir), output)
    return ingest.start_late_events(messages, output).drained().drop("msg_partition")


def stream_shipment_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the current state of every shipment."""
    messages = datasets.message_stream(spark, data_dir)
    return tracking.start_shipment_state(messages, Target(spark, target)).drained()


def stream_current_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain shipment counts by destination and current status."""
    messages = datasets.message_stream(spark, data_dir)
    return tracking.start_current_status(messages, Target(spark, target)).drained()


def stream_overdue_high_priority(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track high-priority shipments not delivered within 24 hours."""
    messages = datasets.message_stream(spark, data_dir)
    return tracking.start_overdue_alerts(messages, Target(spark, target)).drained()


def stream_delivery_matching(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match delivery and creation events in either arrival order and store the elapsed hours."""
    messages = datasets.message_stream(spark, data_dir)
    return tracking.start_delivery_matching(messages, Target(spark, target)).drained()


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each vehicle's events using a 30-minute inactivity gap."""
    messages = datasets.message_stream(spark, data_dir)
    activity = tracking.start_vehicle_activity(
        messages, Target(spark, target)
    ).drained()
    return tracking.vehicle_sessions(activity)


def stream_sliding_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain per-destination metrics over a one-hour window that slides every ten minutes."""
    messages = datasets.message_stream(spark, data_dir)
    return totals.start_sliding_metrics(messages, Target(spark, target)).drained()


def stream_active_vehicles_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain approximate distinct counts of vehicles and shipments per hour."""
    messages = datasets.message_stream(spark, data_dir)
    return totals.start_hourly_distinct(messages, Target(spark, target)).drained()


def stream_bootstrap_from_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bootstrap destination totals from the log, then update them from the stream."""
    log = datasets.log(spark, data_dir)
    messages = datasets.message_stream(spark, data_dir)
    return totals.start_city_metrics_from_history(
        log, messages, Target(spark, target)
    ).drained()


def stream_zone_flows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain zone-to-zone flows for registered and unregistered vehicles."""
    flows = totals.start_zone_flows(
        datasets.message_stream(spark, data_dir),
        datasets.cities(spark, data_dir),
        datasets.vehicles(spark, data_dir),
        Target(spark, target),
    )
    return flows.drained().drop("weight_sum", "weight_count")


def stream_eta_scoring(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a delivery time model on the log, then score new shipments as they arrive."""
    cities = datasets.cities(spark, data_dir)
    training_df = materialize(get_shipment_creations(datasets.log(spark, data_dir)))
    model_path = new_scratch_path(spark, "delivery-time-model")
    DeliveryTimeModel.train(training_df, cities).save(model_path)

    messages = datasets.message_stream(spark, data_dir)
    return scoring.start_eta_scoring(
        messages, model_path, cities, Target(spark, target)
    ).drained()
