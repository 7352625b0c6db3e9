"""Tests for the physical plan properties that determine query scalability."""

from __future__ import annotations

import re

import pytest

from tests.compare import get_physical_plan
from waybill.operators import metrics
from waybill.operators.events import decode_events
from waybill.plans.catalog import all_queries
from waybill.sources import datasets

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_data):
    return lambda name: get_physical_plan(QUERIES[name](spark, small_data))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("status_metrics", "status"),
        ("kpis", "shipment_id weight revenue"),
        ("windowed_metrics", "shipment_id destination weight timestamp"),
        ("revenue_trend", "log_id shipment_id destination revenue status timestamp"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert re.findall(r"(\w+):", read_schema) == columns.split()


def test_priority_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(priority,High\)", plan_of("priority_filter")
    )


def test_json_and_timestamps_are_parsed_once_despite_filters(spark, small_data):
    events_df = decode_events(datasets.messages(spark, small_data)).where(
        "priority = 'High'"
    )
    plan = get_physical_plan(metrics.windowed_metrics(events_df))
    assert plan.count("from_json(") == 1
    assert plan.count("RLIKE(") == 1


@pytest.mark.parametrize("name", ["recent_events", "latest_windows"])
def test_latest_rows_are_selected_without_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_vehicles_are_limited_before_the_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_vehicles_per_city")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_events", 0),
        ("contract_violations", 0),
        ("shipment_state", 1),
        ("transition_violations", 1),
        ("window_rollup", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange$", plan_of(name), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary",
        "status_share",
        "active_shipments",
        "status_as_of_daily",
        "reprice_by_rate_card",
        "vehicle_double_booking",
        "watermark_sizing",
        "volume_forecast",
    ],
)
def test_queries_avoid_cartesian_products_and_python_udfs(
    strained_spark, small_data, name
):
    plan = get_physical_plan(QUERIES[name](strained_spark, small_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_decoding_does_not_shuffle_at_any_scale(spark, data_root, size):
    assert "Exchange" not in get_physical_plan(
        QUERIES["decode_events"](spark, str(data_root / size))
    )
