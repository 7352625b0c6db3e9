from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import MALFORMED_PAYLOADS, make_event, make_df, make_message_rows
from tests.compare import assert_rows_equal, assert_results_equal, collect_sorted_rows
from waybill import schema
from waybill.functions import clock
from waybill.functions.tariff import Tariff
from waybill.operators import events
from waybill.plans.events import queries
from waybill.sources import datasets

NULL_EVENT = (None,) * len(schema.EVENT_FIELDS)

TIMESTAMP_CASES = {
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "  2025-11-02T01:30:00  ": datetime(2025, 11, 2, 1, 30),
    "2025-03-03T10:00:00.250Z": datetime(2025, 3, 3, 10, 0, 0, 250_000),
    "2025-03-03T01:00:00+02:00": datetime(2025, 3, 2, 23),
    "2025-03-03 10:00:00-0530 ": datetime(2025, 3, 3, 15, 30),
    "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    "2024-02-29 00:00:00": datetime(2024, 2, 29),
    "2025-02-29 00:00:00": None,
    "2025-03-03 25:00:00": None,
    "2025-03-03 10:00:00+25:00": None,
    "2025-03-03 10:00:00 sharp": None,
    "0000-00-00 00:00:00": None,
    "03/04/2025 10:00": None,
    "10:00:00": None,
    "2025": None,
    "now": None,
    "": None,
    None: None,
}


@pytest.fixture(params=["spark", "strained_spark"])
def any_zone(request):
    return request.getfixturevalue(request.param)


def decode_payloads(spark, payloads):
    return events.decode_events(
        make_df(spark, make_message_rows(payloads), schema.MESSAGE_SCHEMA)
    )


def test_malformed_messages_decode_to_null_rows(spark):
    assert collect_sorted_rows(decode_payloads(spark, MALFORMED_PAYLOADS)) == [
        NULL_EVENT
    ] * len(MALFORMED_PAYLOADS)


def test_truncated_messages_decode_to_null_rows(spark):
    # Synthetic message with nested values that would make the parser return partial results.
    payload = json.dumps(
        make_event(origin={"name": [1.5, "é"]}, weight="x", extra={"a": 1})
    ).encode()
    truncated = [payload[:length] for length in range(len(payload))]
    assert collect_sorted_rows(decode_payloads(spark, truncated)) == [NULL_EVENT] * len(
        truncated
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    weights = ["12.5", "NaN", "", True, [1], {"kg": 1}]
    decoded_df = decode_payloads(
        spark, [make_event(weight=weight) for weight in weights]
    )
    assert collect_sorted_rows(decoded_df) == [
        tuple(make_event(weight=None).values())
    ] * len(weights)


def test_keys_match_exactly_and_numeric_ids_are_cast_to_string(spark):
    payload = {
        "shipment_id": 2002,
        "Status": "Delivered",
        "weight": 20,
        "x": {"status": "a"},
    }
    decoded_df = decode_payloads(spark, [payload]).select(
        "shipment_id", "status", "weight"
    )
    assert collect_sorted_rows(decoded_df) == [("2002", None, 20.0)]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_encoding_round_trip_is_lossless(spark, request, data):
    data_dir = request.getfixturevalue(data)
    encoded_df = queries.encode_events(spark, data_dir)
    assert_results_equal(encoded_df.drop("value"), datasets.log(spark, data_dir))
    for (value,) in collect_sorted_rows(encoded_df.select("value")):
        assert tuple(json.loads(value)) == schema.EVENT_FIELDS


def test_encoded_events_are_readable_by_standard_json_parser(spark):
    original = make_event(
        origin=' "quoted" \\ \n ☃ ', vehicle_id=None, weight=0.1 + 0.2
    )
    (value,) = events.encode_events(
        make_df(spark, [original], schema.EVENT_SCHEMA)
    ).first()
    assert json.loads(value) == original


def test_event_time_parses_iso_timestamps_as_utc(any_zone):
    timestamps_df = make_df(
        any_zone, [(text,) for text in TIMESTAMP_CASES], "timestamp string"
    )
    assert (
        dict(collect_sorted_rows(events.with_event_time(timestamps_df)))
        == TIMESTAMP_CASES
    )


def test_clock_functions_use_utc_and_round_down(any_zone):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 19, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    actual_df = make_df(any_zone, [(ts,) for ts in timestamps], "at timestamp").select(
        clock.utc_date("at"), clock.period_start("at", 10), clock.format_utc("at")
    )
    assert_rows_equal(
        actual_df,
        [
            (date(2025, 3, 9), datetime(2025, 3, 9, 2, 30, 10), "2025-03-09 02:30:19"),
            (
                date(1969, 12, 31),
                datetime(1969, 12, 31, 23, 59, 50),
                "1969-12-31 23:59:59",
            ),
        ],
    )


def test_priority_filter_requires_exact_match(spark):
    priorities = [
        (priority,) for priority in ("High", "high", "High ", "", None, "Low")
    ]
    priorities_df = make_df(spark, priorities, "priority string")
    assert collect_sorted_rows(events.filter_by_priority(priorities_df)) == [("High",)]
    assert collect_sorted_rows(events.filter_by_priority(priorities_df, "Low")) == [
        ("Low",)
    ]


def test_pricing_applies_default_and_custom_tariffs(spark):
    bookings = [(33.33, "High"), (33.33, "high"), (-2.0, None), (None, "Low")]
    bookings_df = make_df(spark, bookings, "weight double, priority string")
    default_df = events.price_shipments(bookings_df).select("rate_per_kg", "revenue")
    assert_rows_equal(
        default_df, [(15.0, 499.95), (10.0, 333.3), (10.0, -20.0), (10.0, None)]
    )
    custom_df = events.price_shipments(
        bookings_df, Tariff({"High": 2, "Low": 3}, default_rate=1)
    )
    assert custom_df.agg(F.sum("rate_per_kg")).first()[0] == 7.0
