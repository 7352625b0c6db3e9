"""Readers for the input tables, each stored at `<data_dir>/<name>.parquet`.

Schemas are explicit, so opening a table triggers no schema inference job, and timestamps stored
without a time zone are interpreted as UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill import schema
from waybill.session import get_batch_limit_options
from waybill.sources.topics import MessageDump


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical event log: one decoded, uncleaned row per status event."""
    return _read(spark, data_dir, "shipment_log", schema.LOG_SCHEMA)


def message_dump(spark: SparkSession, data_dir: str) -> MessageDump:
    """Return the Parquet dump of the shipment topic."""
    return MessageDump(spark, data_dir, "shipment_messages.parquet")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages that are not yet in the log."""
    return message_dump(spark, data_dir).read()


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages in micro-batches sized to the cluster. Order is not guaranteed."""
    return message_dump(spark, data_dir).read_stream(**get_batch_limit_options(spark))


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new shipments waiting to be priced and published."""
    return _read(spark, data_dir, "shipment_bookings", schema.BOOKING_SCHEMA)


def vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vehicle registry, which grows with the business."""
    return _read(spark, data_dir, "vehicles", schema.VEHICLE_SCHEMA)


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of cities served."""
    return _read(spark, data_dir, "cities", schema.CITY_SCHEMA)


def rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the proposed rates by destination, priority and effective date."""
    return _read(spark, data_dir, "rate_cards", schema.RATE_CARD_SCHEMA)


def delivery_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the default and lane-specific delivery SLAs, in hours from creation to delivery."""
    return _read(spark, data_dir, "delivery_promises", schema.PROMISE_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{data_dir}/{name}.parquet")
