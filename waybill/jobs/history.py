"""Build and maintain the versioned shipment history table, including late-arriving events.

A late event can split an existing version, and the state after the split can only be recomputed
from the events that were collapsed into that version. Observations are therefore stored in a
separate table, exactly once each, tagged with the batch that delivered them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType

from waybill.operators import history
from waybill.operators.joins import broadcast_if_small
from waybill.schema import TIMESTAMP, LONG, TEXT, columns
from waybill.session import materialize, release
from waybill.sources.tables import Table, Target

_FROM_LOG, _FROM_MESSAGES = 0, 1
_TRACKED_FIELDS = dict.fromkeys(history.TRACKED_COLUMNS, TEXT)
_OBSERVATION_SCHEMA = columns(
    shipment_id=TEXT,
    event_time=TIMESTAMP,
    stage=IntegerType(),
    source=IntegerType(),
    position=LONG,
    **_TRACKED_FIELDS,
    batch=TEXT,
)
_VERSION_SCHEMA = columns(
    shipment_id=TEXT,
    version_no=IntegerType(),
    **_TRACKED_FIELDS,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


def get_history_table(target: Target) -> Table:
    """Return the history table: one row per shipment version, with a null `valid_to` if current."""
    return target.table("shipment_history", _VERSION_SCHEMA, key=["shipment_id"])


def build_history(log: DataFrame, target: Target) -> None:
    """Rebuild the observations and history tables from the event log."""
    observations_table = _get_observations_table(target)
    observations = history.build_observations(log, _FROM_LOG, "log_id")
    observations_table.replace(
        observations.withColumn("batch", lit(None).cast(TEXT)), store_empty=True
    )
    get_history_table(target).replace(
        history.versions(observations_table.read()), store_empty=True
    )


def update_history(events: DataFrame, target: Target, batch: str) -> None:
    """Recompute and upsert the history of the shipments in `events`. Idempotent per `batch`.

    Observations are written first, so a retry can complete a run that failed after that write.
    """
    history_table = get_history_table(target)
    observations_table = _get_observations_table(target)
    incoming = history.build_observations(events, _FROM_MESSAGES, "msg_offset")
    observations_table.upsert(incoming.withColumn("batch", lit(batch)), batch)
    if history_table.has_batch(batch):
        return
    # Parquet statistics let both reads skip data that does not match their batch filter.
    in_batch = col("batch").eqNullSafe(batch)
    new = observations_table.read(where=in_batch)
    existing = observations_table.read(where=~in_batch)
    # Find previously seen shipments by id alone. If few, broadcast them to avoid shuffling stored rows.
    matched_ids = materialize(
        _ids(existing).join(_ids(new), "shipment_id", "left_semi")
    )
    prior = materialize(
        existing.join(broadcast_if_small(matched_ids), "shipment_id", "left_semi")
    )
    history_table.upsert(history.versions(prior.union(new)), batch)
    release(matched_ids, prior)


def _ids(observations: DataFrame) -> DataFrame:
    return observations.select("shipment_id").distinct()


def _get_observations_table(target: Target) -> Table:
    return target.table("shipment_sightings", _OBSERVATION_SCHEMA)
