"""Small hand-computed test cases, each covering a boundary condition or a tie."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.builders import (
    START,
    at,
    make_cities_df,
    make_event,
    make_df,
    make_log_df,
    make_message_rows,
)
from tests.compare import assert_rows_equal
from waybill import schema
from waybill.functions.clock import DAY, HOUR
from waybill.functions.stages import ASSIGNED, CREATED, DELIVERED, IN_TRANSIT
from waybill.operators import (
    fleet,
    lateness,
    lifecycle,
    metrics,
    quality,
    reports,
    revenue,
    transit,
)
from waybill.operators.repair import repair_events


@pytest.fixture
def log(spark):
    return lambda *events: make_log_df(spark, events)


def load(name, start, end, **overrides):
    """Build a shipment's in-transit event at hour `start` and its delivery event at hour `end`."""
    return [
        make_event(name, 2, start * HOUR, **overrides),
        make_event(name, 4, end * HOUR, **overrides),
    ]


def make_delivered_shipment(name, hours, **overrides):
    """Build a shipment's creation event and its delivery event `hours` later."""
    return [
        make_event(name, 0, 0, **overrides),
        make_event(name, 4, hours * HOUR, **overrides),
    ]


def test_contract_violations_reports_each_failed_rule(spark, log):
    events = log(
        make_event(weight=10.0, revenue=100.004),
        make_event(weight=1500.01, revenue=15000.1),
        make_event(priority="high", revenue=1500.0),
        make_event(origin="Birch", status="", timestamp="2024-02-30 10:00:00"),
        make_event(destination="Birch "),
        {},
    )
    assert_rows_equal(
        quality.contract_violations(events, make_cities_df(spark)).select(
            "log_id", "rule"
        ),
        [
            (20, "weight_range"),
            (30, "unknown_priority"),
            (30, "wrong_tariff"),
            (40, "same_city"),
            (40, "unknown_status"),
            (40, "bad_time"),
            (50, "unknown_city"),
            (60, "missing_field"),
        ],
    )


def test_transitions_are_ordered_by_time_then_stage_then_arrival(log):
    events = log(
        make_event("tied", 1, 0),
        make_event("tied", 0, 0),
        make_event("tied", 1, 0),
        make_event("tied", 3, 9, vehicle_id=None),
        make_event("headless", 2),
    )
    assert_rows_equal(
        quality.transition_violations(events).drop("shipment_id"),
        [
            (30, "bad_step", 1, 1),
            (40, "bad_step", 3, 1),
            (40, "changed_attribute", 3, 1),
            (50, "bad_start", 2, None),
        ],
    )
    assert_rows_equal(
        transit.status_transition_matrix(events),
        [
            (CREATED, ASSIGNED, 1, 1.0, 0.0),
            (ASSIGNED, ASSIGNED, 1, 0.5, 0.0),
            (ASSIGNED, "Out for Delivery", 1, 0.5, 9.0),
        ],
    )


def test_status_shares_include_null_status(log):
    shares = reports.status_share(
        metrics.status_metrics(log(make_event(), make_event(), make_event(stage=4), {}))
    )
    assert_rows_equal(
        shares, [(CREATED, 2, 50.0), (DELIVERED, 1, 25.0), (None, 1, 25.0)]
    )


def test_latest_windows_handles_end_of_year_9999(log):
    windows = metrics.windowed_metrics(
        log(make_event(), make_event(timestamp="9999-12-31 23:59:59"))
    )
    latest_df = reports.latest_windows(windows, rows=1)
    assert_rows_equal(latest_df, [(1, "23:59:50 - 00:00:00", "Birch", 1, 100.0)])


def test_daily_snapshot_includes_event_at_cutoff_and_defers_later_events(log):
    events = log(
        make_event("a", 0, 0),
        make_event("a", 4, 1),
        make_event("b", 2, 5 * DAY, revenue=None),
    )
    assert_rows_equal(
        lifecycle.status_as_of_daily(events),
        [
            (date(2024, 1, 1), CREATED, 1, 1000.0),
            (date(2024, 1, 6), DELIVERED, 1, 1000.0),
            (date(2024, 1, 6), IN_TRANSIT, 1, None),
        ],
    )


def test_daily_snapshots_over_a_thousand_dates(log):
    events = [make_event(f"SH-{n}", 0, 2 * n * DAY) for n in range(1000)]
    events += [make_event(f"SH-{n}", 4, 4 * n * DAY) for n in range(500)]
    expected = []
    for n in range(1000):
        day = START.date() + timedelta(days=2 * n)
        delivered = n // 2 + 1
        expected += [(day, DELIVERED, delivered), (day, CREATED, n + 1 - delivered)]
    snapshots = lifecycle.status_as_of_daily(log(*events)).drop("revenue")
    assert_rows_equal(snapshots, [row for row in expected if row[2]])


def test_creation_event_starts_new_journey_unless_duplicate(log):
    events = log(
        make_event("a", 4, 0),
        make_event("a", 1, 5),
        make_event("a", 0, 5),
        make_event("a", 0, 5),
        make_event("b"),
    )
    assert_rows_equal(
        lifecycle.split_into_journeys(events),
        [
            ("a", 1, at(0), at(0), 1, 4, True),
            ("a", 2, at(5), at(5), 3, 1, True),
            ("b", 1, at(0), at(0), 1, 0, False),
        ],
    )


def test_window_closes_when_watermark_reaches_window_end(spark):
    events = [make_event(second=second) for second in (19, 0, 20, 9, 70, 1, 10, 70)]
    messages = make_df(spark, make_message_rows(events), schema.MESSAGE_SCHEMA)
    assert_rows_equal(
        lateness.watermark_sizing(messages, [10, 60]),
        [(10, 3, 37.5, 2), (60, 1, 12.5, 1)],
    )


def test_classifies_malformed_messages_by_cause(spark):
    # Synthetic corrupted messages.
    payloads = [None, b" ", b"\xff", b'{"a": ', b"oops", b"[1]", b"", b"{}"]
    causes = quality.broken_message_causes(
        make_df(spark, make_message_rows(payloads), schema.MESSAGE_SCHEMA)
    )
    assert_rows_equal(
        causes.drop("arrival_date"),
        [
            ("missing", 1, 0),
            ("empty", 2, 1),
            ("not_utf8", 1, 2),
            ("damaged_object", 1, 3),
            ("not_json", 1, 4),
            ("not_an_object", 1, 5),
        ],
    )


def test_missing_stage_is_reported_and_still_counted_in_funnel(log):
    events = log(
        make_event("a", 0),
        make_event("a", 2),
        make_event("b", 1),
        make_event("c", 0),
        make_event("d", 0),
    )
    missing_stages = quality.lost_stage_events(events).drop("origin")
    assert_rows_equal(missing_stages, [(0, 2, 1, 50.0), (1, 1, 1, 100.0)])
    assert_rows_equal(
        transit.status_funnel(events).drop("cohort_date"),
        [
            (0, 4, 2, 100.0),
            (1, 2, 1, 50.0),
            (2, 1, 1, 25.0),
            (3, 0, 0, 0.0),
            (4, 0, 0, 0.0),
        ],
    )


def test_milestones_and_dwell_times_use_first_event_per_stage(log):
    events = log(
        *make_delivered_shipment("a", 2),
        *make_delivered_shipment("b", 4),
        make_event("a", 1, 10),
        make_event("a", 1, 99),
        make_event("b", 1),
    )
    milestones = transit.shipment_milestones(events).select(
        "shipment_id", "assigned_at", "total_hours"
    )
    assert_rows_equal(milestones, [("a", at(10), 2.0), ("b", at(0), 4.0)])
    assert_rows_equal(
        transit.stage_dwell_times(events), [("Birch", "Low", 0, 2, 5.0, 5.0, 9.0)]
    )
    assert_rows_equal(
        transit.lane_delivery_times(events),
        [("Alder", "Birch", 2, 2000.0, 2, 3.0, 3.9)],
    )


def test_delivery_before_creation_is_not_on_time(log):
    events = [
        *make_delivered_shipment("exact", 48),
        *make_delivered_shipment("late", 49),
        *make_delivered_shipment("misdated", -100),
        make_event("silent"),
    ]
    on_time_metrics = transit.on_time_delivery(
        log(*events, make_event("not due", 0, 2 * HOUR))
    )
    assert_rows_equal(on_time_metrics, [("Birch", "Low", 4, 1, 1, 1, 1, 25.0)])


def test_latest_valid_lane_promise_overrides_default(spark, log):
    promises = [
        (1, "Alder", "Birch", "Low", 99),
        (2, "Alder", "Birch", "Low", 5),
        (3, "Alder", "Birch", "Low", 0),
        (4, None, None, "Low", 6),
        (5, "Cedar", None, "Low", 1),
    ]
    events = log(
        *make_delivered_shipment("lane", 6),
        *make_delivered_shipment("general", 6, origin="Cedar"),
        make_event(priority="High"),
    )
    sla_compliance = transit.promise_keeping(
        events, make_df(spark, promises, schema.PROMISE_SCHEMA)
    )
    assert_rows_equal(
        sla_compliance.select("promise_id", "due", "on_time", "late"),
        [(2, 1, 0, 1), (4, 1, 1, 0)],
    )


def test_rerouted_load_ends_at_delivery_destination(spark, log):
    cities = [
        ("Alder", None, 0.0, 0.0),
        ("Birch", None, 300.0, 0.0),
        ("Cedar", None, 300.0, 400.0),
    ]
    rerouted = [make_event("a", 2, 0), make_event("a", 4, HOUR, destination="Cedar")]
    events = log(*rerouted, *load("b", 1, 2, origin="Cedar"), *load("c", 2, 3))
    empty_runs = fleet.vehicle_empty_runs(
        events, make_df(spark, cities, schema.CITY_SCHEMA)
    )
    assert_rows_equal(empty_runs, [("V-1", 1, 300.0)])


def test_adjacent_load_intervals_do_not_overlap(spark, log):
    events = log(
        *load("a", 0, 2), *load("b", 1, 3, destination="Cedar"), *load("c", 3, 4), {}
    )
    events = events.union(log(make_event(None, 0, 8 * HOUR)))
    vehicles = make_df(
        spark, [("V-1", None, 200.0), ("idle", None, None)], schema.VEHICLE_SCHEMA
    )
    conflicts = fleet.vehicle_double_booking(events).select("shipment_id", "conflicts")
    assert_rows_equal(conflicts, [("a", 1), ("b", 1)])
    assert_rows_equal(
        fleet.vehicle_peak_load(events, vehicles), [("V-1", 2, 200.0, 200.0, False)]
    )
    assert_rows_equal(
        fleet.vehicle_utilization(events, vehicles),
        [("V-1", True, 3, 4.0, 0.5), ("idle", True, 0, 0.0, 0.0)],
    )


def test_vehicles_rank_by_distinct_shipments_and_group_by_handovers(log):
    assignments = [
        ("a", "V-3"),
        ("a", "V-3"),
        ("a", "V-2"),
        ("b", "V-2"),
        ("b", "V-4"),
        ("c", "V-5"),
    ]
    events = log(
        *[make_event(name, vehicle_id=vehicle) for name, vehicle in assignments]
    )
    top_vehicles = fleet.top_vehicles_per_city(events, count=2).drop("destination")
    assert_rows_equal(top_vehicles, [(1, "V-2", 2, 0.4), (2, "V-3", 1, 0.2)])
    assert_rows_equal(
        fleet.vehicle_handover_groups(events),
        [("V-2", "V-2", 3), ("V-3", "V-2", 3), ("V-4", "V-2", 3), ("V-5", "V-5", 1)],
    )


def test_revenue_deduplicates_shipments_and_uses_seven_day_rolling_window(log):
    events = log(
        *make_delivered_shipment("a", 1),
        make_event("b", 0, 6 * DAY, origin=None),
        make_event("c", 0, 7 * DAY),
    )
    trend = revenue.revenue_trend(events).selectExpr("day(booking_date)", "revenue_7d")
    assert_rows_equal(trend, [(1, 1000.0), (7, 2000.0), (8, 2000.0)])
    cube = revenue.revenue_cube(events).filter("rolled_up IN (3, 7)")
    assert_rows_equal(
        cube.select("rolled_up", "origin", "shipments", "revenue"),
        [(3, "Alder", 2, 2000.0), (3, None, 1, 1000.0), (7, None, 3, 3000.0)],
    )


def test_tariff_leakage_ignores_rounding_differences(log):
    events = log(
        *[
            make_event(str(price), revenue=price)
            for price in (999.996, 999.99, 1002.0, None)
        ]
    )
    assert_rows_equal(
        revenue.tariff_leakage(events), [("Alder", "Low", 3, 1, 0.01, 1, 2.0)]
    )


def test_corrected_rate_card_applies_from_effective_time_inclusive(spark, log):
    rates = [(1, at(0), 7.0), (2, at(0), 8.0), (3, at(1), None)]
    rate_cards = make_df(
        spark,
        [(n, "Birch", "Low", *card) for n, *card in rates],
        schema.RATE_CARD_SCHEMA,
    )
    events = log(
        make_event("before", 0, -1), make_event("at", 0, 0), make_event("after", 0, 5)
    )
    repriced_df = revenue.reprice_by_rate_card(events, rate_cards)[
        "shipment_id", "rate_id", "new_revenue"
    ]
    assert_rows_equal(
        repriced_df, [("before", None, 1000.0), ("at", 2, 800.0), ("after", 2, 800.0)]
    )


def test_repair_normalizes_and_fills_only_unambiguous_values(spark, log):
    cities = make_cities_df(spark, ["Caf\xe9", "Birch", "BIRCH"])
    dirty_fields = {
        "origin": " CAFÉ",
        "destination": "birch",
        "vehicle_id": " ",
        "weight": None,
    }
    events = log(
        make_event(
            " sh-1",
            **dirty_fields,
            status="delivered ",
            timestamp="2024-01-01T14:30:00.9+05:30",
        ),
        make_event(origin="Caf\xe9"),
        make_event(origin=None, weight=5.0),
        make_event("", origin=None),
        make_event(None, origin="Caf\xe9"),
    )
    repaired_df = repair_events(events, cities)
    assert_rows_equal(
        repaired_df.select("origin", "destination", "weight", "changed_fields"),
        [
            (
                "Caf\xe9",
                "birch",
                None,
                "origin,shipment_id,status,timestamp,vehicle_id",
            ),
            ("Caf\xe9", "Birch", 100.0, ""),
            ("Caf\xe9", "Birch", 5.0, "origin"),
            (None, "Birch", 100.0, "shipment_id"),
            ("Caf\xe9", "Birch", 100.0, ""),
        ],
    )
    second_pass_df = repair_events(repaired_df, cities).select(
        "vehicle_id", "timestamp", "changed_fields"
    )
    assert_rows_equal(second_pass_df, [("V-1", str(START), "")] * 5)
