"""Test the operations dashboard against hand-calculated metrics for twelve events."""

from __future__ import annotations

import pytest

from tests.builders import make_event, make_df, make_log_df
from tests.compare import assert_rows_equal, collect_sorted_rows
from waybill import schema
from waybill.operators import lifecycle, metrics, reports

# Shipment ID, destination, vehicle, weight, priority, revenue, and each stage's offset in seconds.
SHIPMENTS = [
    ("SH-1", "Birch", "V-101", 100.0, "High", 1500.0, [0, 3, 9, 10, 21]),
    ("SH-2", "Birch", "V-102", 250.5, "Medium", 2505.0, [1, 12, 12]),
    ("SH-3", "Cedar", "V-101", 10.0, "Low", 100.0, [5]),
    ("SH-4", "Elm", "V-300", 1500.0, "High", 22500.0, [19, 20]),
    ("SH-5", "Ash", "V-100", 33.33, "Low", 333.3, [29]),
]
ATTRIBUTES = ("destination", "vehicle_id", "weight", "priority", "revenue")


@pytest.fixture(scope="module")
def log(spark):
    events = [
        make_event(
            shipment_id, stage, offset_seconds, **dict(zip(ATTRIBUTES, attributes))
        )
        for shipment_id, *attributes, stage_offsets in SHIPMENTS
        for stage, offset_seconds in enumerate(stage_offsets)
    ]
    return make_log_df(spark, reversed(events))


def test_totals_count_every_event(log):
    assert_rows_equal(metrics.kpis(log), [(12, 60448.3, 357.9025)])
    assert_rows_equal(
        metrics.city_metrics(log),
        [
            ("Ash", 1, 333.3, 33.33),
            ("Birch", 8, 15015.0, 156.4375),
            ("Cedar", 1, 100.0, 10.0),
            ("Elm", 2, 45000.0, 1500.0),
        ],
    )
    assert_rows_equal(
        metrics.high_priority_metrics(log), [("Birch", 5, 100.0), ("Elm", 2, 1500.0)]
    )


def test_event_with_null_ids_contributes_to_revenue_and_vehicle_count(spark):
    log_df = make_log_df(spark, [make_event(), make_event(None, vehicle_id=None)])
    assert_rows_equal(metrics.kpis(log_df), [(1, 2000.0, 100.0)])
    assert_rows_equal(metrics.vehicle_metrics(log_df), [(2,)])
    assert_rows_equal(metrics.status_metrics(log_df), [("Shipment Created", 2)])


def test_windows_are_start_inclusive_and_end_exclusive(log):
    windows_df = (
        metrics.windowed_metrics(log)
        .filter("destination = 'Birch'")
        .drop("destination")
    )
    assert_rows_equal(
        windows_df,
        [
            ("2024-01-01 09:00:00", "2024-01-01 09:00:10", 4, 137.625),
            ("2024-01-01 09:00:10", "2024-01-01 09:00:20", 3, 601 / 3),
            ("2024-01-01 09:00:20", "2024-01-01 09:00:30", 1, 100.0),
        ],
    )


def test_kpi_summary_formats_values(log):
    summary_df = reports.kpi_summary(metrics.kpis(log), metrics.vehicle_metrics(log))
    assert_rows_equal(
        summary_df, [(12, 60448.3, 357.9025, 4, "12", "₹60,448.30", "357.90 kg", "4")]
    )


def test_ranking_breaks_ties_by_name_with_nulls_last(spark):
    cities = [("b", 1), (None, 1), ("B", 1), ("a", 2), ("z", 0)]
    cities_df = make_df(spark, cities, "destination string, shipment_count long")
    ascending_df = reports.city_ranking(cities_df).orderBy("position")
    assert [row.destination for row in ascending_df.collect()] == [
        "z",
        "B",
        "b",
        None,
        "a",
    ]
    descending_df = reports.high_priority_ranking(cities_df).orderBy("position")
    assert [row.destination for row in descending_df.collect()] == [
        "a",
        "B",
        "b",
        None,
        "z",
    ]


def test_latest_windows_limits_row_count_not_window_count(log):
    latest_df = reports.latest_windows(metrics.windowed_metrics(log), rows=2)
    window = "09:00:20 - 09:00:30"
    assert_rows_equal(
        latest_df, [(1, window, "Ash", 1, 33.33), (2, window, "Birch", 1, 100.0)]
    )


def test_recent_events_sorts_timestamps_lexicographically(spark):
    events = [
        make_event("late", second=50),
        make_event("iso", timestamp="2024-01-01T00:00:00"),
        {},
    ]
    recent_df = reports.recent_events(make_df(spark, events, schema.EVENT_SCHEMA))
    assert collect_sorted_rows(recent_df.select("position", "shipment_id")) == [
        (1, "iso"),
        (2, "late"),
        (3, None),
    ]


def test_active_shipments_breaks_timestamp_ties_by_stage(log):
    assert dict(
        collect_sorted_rows(
            lifecycle.active_shipments(log).select("shipment_id", "status")
        )
    ) == {
        "SH-2": "In Transit",
        "SH-3": "Shipment Created",
        "SH-4": "Vehicle Assigned",
        "SH-5": "Shipment Created",
    }
