"""Row-level event decoding, encoding, timestamp parsing and filtering for batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    json_object_keys,
    least,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from waybill.functions import clock
from waybill.functions.evaluation import evaluate_once
from waybill.functions.stages import CREATED, stage
from waybill.functions.tariff import HIGH, STANDARD_TARIFF, Tariff
from waybill.schema import EVENT_SCHEMA, EVENT_FIELDS, TEXT

_CORRUPT_RECORD_COLUMN = "_faulty_text"
_PAYLOAD_SCHEMA = StructType([*EVENT_SCHEMA, StructField(_CORRUPT_RECORD_COLUMN, TEXT)])


def decode_events(
    messages: DataFrame, keep: Sequence[str] = (), allow_non_finite: bool = False
) -> DataFrame:
    """Parse each message's JSON `value` into the nine event fields, retaining the `keep` columns.

    A type mismatch nulls only the affected field. If the value is not a single well-formed JSON
    object, the row is kept with all nine fields null. JSON does not support NaN or infinity; set
    `allow_non_finite` to parse the strings that `encode_events` writes for them.
    """
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
    }
    payload = from_json(col("value").cast("string"), _PAYLOAD_SCHEMA, options)
    parsed = messages.withColumn("_payload", evaluate_once(payload)).select(
        *keep, "_payload.*"
    )

    # The parser can return partial results for truncated JSON, so check corrupt records' syntax.
    is_well_formed = (
        isnull(_CORRUPT_RECORD_COLUMN)
        | json_object_keys(_CORRUPT_RECORD_COLUMN).isNotNull()
    )
    fields = [when(col("_whole"), col(name)).alias(name) for name in EVENT_FIELDS]
    return parsed.withColumn("_whole", is_well_formed).select(*keep, *fields)


def encode_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns and a JSON `value` with all nine event fields, including nulls."""
    value = to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(*keep, value.alias("value"))


def is_blank() -> Column:
    """Return whether all nine event fields are null, as they are for a malformed message."""
    return least(*[isnull(name) for name in EVENT_FIELDS])


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from the producer's `timestamp` string, or null if unparseable."""
    return events.withColumn(
        "event_time", evaluate_once(clock.parse_timestamp(col("timestamp")))
    )


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Add `event_time` and drop events where it is null."""
    return with_event_time(events).filter(isnotnull("event_time"))


def shipment_events(events: DataFrame) -> DataFrame:
    """Return events that have a `shipment_id`, adding nullable `event_time` and `stage` columns."""
    return with_event_time(events.filter(isnotnull("shipment_id"))).withColumn(
        "stage", stage()
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`.

    Unlike `dropna`, this keeps NaN values and supports predicate pushdown.
    """
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def max_event_time(events: DataFrame) -> Column:
    """Return the latest event time in `events` as a scalar subquery."""
    return with_event_time(events).agg(F.max("event_time")).scalar()


def filter_by_priority(events: DataFrame, priority: str = HIGH) -> DataFrame:
    """Return events whose priority exactly matches `priority`."""
    return events.filter(col("priority") == priority)


def price_shipments(bookings: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Add `rate_per_kg` and `revenue`. Weights are not validated."""
    return bookings.withColumns(
        {"rate_per_kg": tariff.rate(), "revenue": tariff.price()}
    )


def build_creation_events(
    bookings: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Build a priced creation event for each booking, timestamped with its booking time."""
    creation_columns = {
        "status": lit(CREATED),
        "timestamp": clock.format_utc("booked_at"),
    }
    return (
        price_shipments(bookings, tariff)
        .withColumns(creation_columns)
        .select(*EVENT_FIELDS)
    )
