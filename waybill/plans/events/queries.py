"""Row-level queries on events and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.tariff import HIGH
from waybill.jobs import daily
from waybill.operators import events
from waybill.sources import datasets
from waybill.sources.tables import Target
from waybill.sources.topics import FolderTopic


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode saved messages into typed events, keeping malformed messages as rows of nulls."""
    return events.decode_events(datasets.messages(spark, data_dir), keep=["msg_offset"])


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each logged event as JSON and return it with the fields a consumer would decode."""
    messages = events.encode_events(datasets.log(spark, data_dir), keep=["log_id"])
    return events.decode_events(
        messages, keep=["log_id", "value"], allow_non_finite=True
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed event time, or null if unparseable."""
    parsed = events.with_event_time(datasets.log(spark, data_dir))
    return parsed.select("log_id", "timestamp", "event_time")


def priority_filter(
    spark: SparkSession, data_dir: str, priority: str = HIGH
) -> DataFrame:
    """Filter the event log to the given priority."""
    return events.filter_by_priority(datasets.log(spark, data_dir), priority)


def price_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's rate and price under the standard tariff."""
    priced = events.price_shipments(datasets.bookings(spark, data_dir))
    return priced.select("shipment_id", "weight", "priority", "rate_per_kg", "revenue")


def publish_bookings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish bookings to a file-backed topic and return the events its consumers receive."""
    topic = FolderTopic.inside(Target(spark, target))
    daily.publish_bookings(datasets.bookings(spark, data_dir), topic)
    return events.decode_events(topic.read(), allow_non_finite=True)
