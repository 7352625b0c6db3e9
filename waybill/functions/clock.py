"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    date_from_unix_date,
    floor,
    lit,
    rtrim,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_DATETIME_PATTERN = (
    rf"^ *\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?{_ZONE_OFFSET_PATTERN}? *\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO datetime string, assuming UTC if it has no offset. Return null if invalid.

    The format is validated first because a plain cast also accepts a year alone, or a time alone,
    which it resolves against the current date.
    """
    # In a UTC session this is constant-folded to true, avoiding a per-row zone suffix and lookup.
    zone_is_known = current_timezone().isin("UTC", "Etc/UTC") | text.rlike(
        rf"{_ZONE_OFFSET_PATTERN} *\z"
    )
    zoned_text = when(zone_is_known, text).otherwise(concat(rtrim(text), lit("Z")))
    return when(text.rlike(_ISO_DATETIME_PATTERN), zoned_text.try_cast("timestamp"))


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` from the epoch to `timestamp`."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing `timestamp`."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a `timestamp_ntz` in UTC, truncated to whole seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch)


def format_utc(timestamp: Column | str) -> Column:
    """Format `timestamp` as `yyyy-MM-dd HH:mm:ss` in UTC."""
    return to_utc_timestamp_ntz(timestamp).cast("string")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to `timestamp`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed microseconds, negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return micros_between(start, end) / (HOUR * MICROS_PER_SECOND)
