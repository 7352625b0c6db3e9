"""SCD Type 2 history of each shipment's status, vehicle and destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, unix_micros

from waybill.operators.events import drop_null_rows, shipment_events
from waybill.operators.ordered import (
    skewed_key_condition,
    key_total,
    min_before,
    previous_row,
    sum_before,
    with_running_aggregates,
)
from waybill.session import materialize

TRACKED_COLUMNS = ("status", "vehicle_id", "destination")

_TIEBREAK_COLUMNS = ("stage", "source", "position")


def build_observations(
    events: DataFrame, source_rank: int, position_col: str
) -> DataFrame:
    """Return timestamped shipment events with their tracked and tiebreak columns.

    Ties on event time are broken by stage, then `source_rank`, then `position_col` in that source.
    """
    return drop_null_rows(shipment_events(events), "event_time").select(
        "shipment_id",
        "event_time",
        "stage",
        lit(source_rank).alias("source"),
        col(position_col).alias("position"),
        *TRACKED_COLUMNS,
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the highest-ranked `build_observations` row per shipment and event time."""
    top_ranked = F.max(struct(*_TIEBREAK_COLUMNS, *TRACKED_COLUMNS)).alias("best")
    dedup_keys = ["shipment_id", "event_time"]
    return (
        observations.groupBy(dedup_keys).agg(top_ranked).select(*dedup_keys, "best.*")
    )


def versions(observations: DataFrame) -> DataFrame:
    """Collapse `build_observations` rows into one numbered version per period of unchanged state.

    Ties are resolved as in `deduplicate_observations`. Most shipments need a single shuffle;
    skewed IDs with too many observations for one task are processed in slices.
    """
    is_skewed = skewed_key_condition(
        observations, ["shipment_id"], ["event_time", *_TIEBREAK_COLUMNS]
    )
    if is_skewed is None:
        return _build_versions_unsliced(observations)
    sliced = _build_versions_sliced(
        materialize(deduplicate_observations(observations.filter(is_skewed)))
    )
    return _build_versions_unsliced(observations.filter(~is_skewed)).union(sliced)


def _build_versions_unsliced(observations: DataFrame) -> DataFrame:
    """Build versions using window functions that share one shuffle and one sort."""
    by_rank = Window.partitionBy("shipment_id").orderBy(
        "event_time", *_TIEBREAK_COLUMNS, *TRACKED_COLUMNS
    )
    by_time = Window.partitionBy("shipment_id").orderBy("event_time")
    event_time = col("event_time")
    state = struct(*TRACKED_COLUMNS)
    return (
        observations.withColumn(
            "outranked", lead(event_time).over(by_rank).eqNullSafe(event_time)
        )
        .filter(~col("outranked"))
        .withColumn("unchanged", lag(state).over(by_time).eqNullSafe(state))
        .filter(~col("unchanged"))
        .select(
            "shipment_id",
            row_number().over(by_time).alias("version_no"),
            *TRACKED_COLUMNS,
            event_time.alias("valid_from"),
            lead(event_time).over(by_time).alias("valid_to"),
        )
    )


def _build_versions_sliced(observations: DataFrame) -> DataFrame:
    """Build versions from deduplicated observations, supporting any number of rows per ID."""
    lagged = with_running_aggregates(
        observations,
        ["shipment_id"],
        ["event_time"],
        before=previous_row(*TRACKED_COLUMNS),
    )
    changes = materialize(
        lagged.filter(~col("before").eqNullSafe(struct(*TRACKED_COLUMNS))).select(
            "shipment_id",
            *TRACKED_COLUMNS,
            col("event_time").alias("valid_from"),
            (-unix_micros("event_time")).alias("age"),
        )
    )
    # Rows are ordered newest first, so the preceding row is the next version.
    intervals = with_running_aggregates(
        changes,
        ["shipment_id"],
        ["age"],
        valid_to=min_before("valid_from"),
        later=sum_before(lit(1)),
        total=key_total(lit(1)),
    )
    version_no = (col("total") - col("later")).cast("int").alias("version_no")
    return intervals.select(
        "shipment_id", version_no, *TRACKED_COLUMNS, "valid_from", "valid_to"
    )
