"""Explicit schemas for the input tables and the seven result tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


EVENT_SCHEMA = columns(
    shipment_id=TEXT,
    origin=TEXT,
    destination=TEXT,
    vehicle_id=TEXT,
    weight=DOUBLE,
    priority=TEXT,
    revenue=DOUBLE,
    status=TEXT,
    timestamp=TEXT,
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

# Fields that should be constant across all events of a shipment.
SHIPMENT_ATTRIBUTES = (
    "origin",
    "destination",
    "vehicle_id",
    "weight",
    "priority",
    "revenue",
)

LOG_SCHEMA = StructType([StructField("log_id", LONG), *EVENT_SCHEMA])
MESSAGE_SCHEMA = columns(msg_offset=LONG, arrived_at=TIMESTAMP, value=BinaryType())
BOOKING_SCHEMA = columns(
    shipment_id=TEXT,
    origin=TEXT,
    destination=TEXT,
    vehicle_id=TEXT,
    weight=DOUBLE,
    priority=TEXT,
    booked_at=TIMESTAMP,
)
VEHICLE_SCHEMA = columns(vehicle_id=TEXT, home_city=TEXT, capacity_kg=DOUBLE)
CITY_SCHEMA = columns(city=TEXT, zone_name=TEXT, east_km=DOUBLE, north_km=DOUBLE)
RATE_CARD_SCHEMA = columns(
    rate_id=LONG,
    destination=TEXT,
    priority=TEXT,
    valid_from=TIMESTAMP,
    rate_per_kg=DOUBLE,
)
PROMISE_SCHEMA = columns(
    promise_id=LONG,
    origin=TEXT,
    destination=TEXT,
    priority=TEXT,
    promised_hours=IntegerType(),
)

RESULT_TABLE_SCHEMAS = {
    "shipments": EVENT_SCHEMA,
    "kpis": columns(total_shipments=LONG, total_revenue=DOUBLE, avg_weight=DOUBLE),
    "city_metrics": columns(
        destination=TEXT, shipment_count=LONG, revenue=DOUBLE, avg_weight=DOUBLE
    ),
    "status_metrics": columns(status=TEXT, count=LONG),
    "vehicle_metrics": columns(unique_vehicles=LONG),
    "high_priority_metrics": columns(
        destination=TEXT, shipment_count=LONG, avg_weight=DOUBLE
    ),
    "windowed_metrics": columns(
        window_start=TEXT,
        window_end=TEXT,
        destination=TEXT,
        shipment_count=LONG,
        avg_weight=DOUBLE,
    ),
}

# Each summary table has exactly one of these columns.
COUNT_COLUMNS = ("total_shipments", "shipment_count", "count", "unique_vehicles")
