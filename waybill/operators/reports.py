"""Operations dashboard panels, computed from the seven result tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
)

from waybill.functions import display
from waybill.functions.measures import zero_if_null
from waybill.functions.stages import stage
from waybill.operators.ordered import sum_before, with_running_aggregates
from waybill.schema import COUNT_COLUMNS, RESULT_TABLE_SCHEMAS

KPI_COLUMNS = ("total_shipments", "total_revenue", "avg_weight", "unique_vehicles")

# Columns of the recent events panel, in display order.
RECENT_COLUMNS = (
    "timestamp",
    "shipment_id",
    "priority",
    "origin",
    "destination",
    "vehicle_id",
    "weight",
    "status",
    "revenue",
)


def kpi_summary(kpis: DataFrame, vehicle_metrics: DataFrame) -> DataFrame:
    """Return exactly one row with the four KPIs (0 if missing) and their display strings."""
    kpi_values = kpis.unionByName(vehicle_metrics, allowMissingColumns=True).agg(
        *[zero_if_null(F.max(name)).alias(name) for name in KPI_COLUMNS]
    )
    return kpi_values.withColumns(
        {
            "shipments_text": display.count_text("total_shipments"),
            "revenue_text": display.rupee_text("total_revenue"),
            "weight_text": display.weight_text("avg_weight"),
            "vehicles_text": col("unique_vehicles").cast("string"),
        }
    )


def status_share(status_metrics: DataFrame) -> DataFrame:
    """Add `share_pct`, each status's percentage of all events."""
    total_events = status_metrics.agg(F.sum("count")).scalar()
    return status_metrics.withColumn(
        "share_pct", try_divide(100.0 * col("count"), total_events)
    )


def city_ranking(city_metrics: DataFrame) -> DataFrame:
    """Rank destinations by event count, ascending."""
    return _rank_rows(city_metrics, col("shipment_count"), "destination")


def high_priority_ranking(high_priority_metrics: DataFrame) -> DataFrame:
    """Rank destinations by high-priority event count, descending."""
    return _rank_rows(high_priority_metrics, -col("shipment_count"), "destination")


def latest_windows(windowed_metrics: DataFrame, rows: int = 10) -> DataFrame:
    """Return the latest rows of the windowed metrics. Each window has one row per destination."""
    # Unlike window_end, window_start always has a four-digit year, so it sorts correctly as a string.
    latest = _top_n(
        windowed_metrics, rows, desc("window_start"), asc_nulls_last("destination")
    )
    return latest.select(
        "position",
        display.window_text("window_start", "window_end").alias("window_time"),
        "destination",
        "shipment_count",
        "avg_weight",
    )


def recent_events(
    events: DataFrame, rows: int = 15, last_tiebreak: str = "revenue"
) -> DataFrame:
    """Return the latest events, ordered lexicographically by the raw `timestamp` string."""
    order_by = [
        desc("timestamp"),
        asc_nulls_last("shipment_id"),
        desc("stage"),
        desc(last_tiebreak),
    ]
    latest = _top_n(events.withColumn("stage", stage()), rows, *order_by)
    return latest.select("position", *RECENT_COLUMNS)


def dashboard_panels(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels into one DataFrame of `panel`, `position`, `label`, `detail` and `amount`."""
    kpi_structs = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("name"),
            col(name).cast("double").alias("number"),
        )
        for position, name in enumerate(KPI_COLUMNS, start=1)
    ]
    summary = kpi_summary(tables["kpis"], tables["vehicle_metrics"])
    headline = summary.select(inline(array(*kpi_structs)))
    cities = city_ranking(tables["city_metrics"])
    statuses = _rank_rows(
        status_share(tables["status_metrics"]), -col("count"), "status"
    )
    high_priority = high_priority_ranking(tables["high_priority_metrics"])
    windows = latest_windows(tables["windowed_metrics"])
    recent = recent_events(tables["shipments"])
    panels = [
        _build_panel("headline", headline, "name", "number"),
        _build_panel("cities", cities, "destination", "shipment_count"),
        _build_panel("statuses", statuses, "status", "share_pct"),
        _build_panel("high_priority", high_priority, "destination", "shipment_count"),
        _build_panel(
            "windows", windows, "destination", "shipment_count", detail="window_time"
        ),
        _build_panel("recent", recent, "shipment_id", "revenue", detail="timestamp"),
    ]
    return reduce(DataFrame.union, panels)


def audit_panel(audit: DataFrame) -> DataFrame:
    """Build a panel of audited row counts for the seven result tables, ordered by table name."""
    ranked = _top_n(audit, len(RESULT_TABLE_SCHEMAS), col("table_name"))
    return _build_panel("audit", ranked, "table_name", "row_count")


def union_result_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the seven result tables, reducing the event log to its row count."""
    column_mapping = dict.fromkeys(COUNT_COLUMNS, "n")
    column_mapping.update(
        destination="group_key", status="group_key", total_revenue="revenue"
    )
    labelled_dfs = [
        df.withColumnsRenamed(column_mapping).withColumn("table_name", lit(name))
        for name, df in {
            **tables,
            "shipments": tables["shipments"].groupBy().count(),
        }.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    return combined.select(
        "table_name", "group_key", "window_start", "n", "revenue", "avg_weight"
    )


def _rank_rows(rows: DataFrame, measure: Column, label_col: str) -> DataFrame:
    """Assign row numbers ordered by `measure` ascending, then by `label_col` with nulls last.

    Labels come from uncleaned strings, so their cardinality may be too high for a single task.
    """
    with_sort_keys = rows.withColumns(
        {"_measure": measure, "_unlabelled": isnull(label_col)}
    )
    order_by = ["_measure", "_unlabelled", label_col]
    ranked = with_running_aggregates(
        with_sort_keys, [], order_by, _ahead=sum_before(lit(1))
    )
    return ranked.select(
        (col("_ahead") + 1).cast("int").alias("position"), *rows.columns
    )


def _top_n(rows: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top `n` rows with their `position`. The limit is applied before the window."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def _build_panel(
    name: str,
    rows: DataFrame,
    label_col: str,
    amount_col: str,
    detail: str | None = None,
) -> DataFrame:
    return rows.select(
        lit(name).alias("panel"),
        "position",
        col(label_col).alias("label"),
        (col(detail) if detail else lit(None).cast("string")).alias("detail"),
        col(amount_col).cast("double").alias("amount"),
    )
