"""Streaming delivery time predictions for newly created shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waybill.functions.stages import CREATED
from waybill.models.delivery_time import DeliveryTimeModel
from waybill.operators.events import (
    decode_events,
    drop_null_rows,
    filter_timestamped_events,
)
from waybill.sources.tables import Target
from waybill.streaming.runtime import StreamOutput
from waybill.streaming.sinks import start_append_query


def start_eta_scoring(
    messages: DataFrame,
    model_path: str,
    cities: DataFrame,
    target: Target,
    every: str | None = None,
) -> StreamOutput:
    """Score creation events with the saved model and append delivery hours to `predictions`."""
    events = drop_null_rows(decode_events(messages, keep=["msg_offset"]), "shipment_id")
    creation_events = filter_timestamped_events(events.filter(col("status") == CREATED))
    scored = DeliveryTimeModel.load(model_path).predict(
        creation_events.withColumnRenamed("event_time", "created_at"), cities
    )
    predictions = scored.select(
        "msg_offset", "shipment_id", "created_at", "predicted_hours"
    )
    return start_append_query(predictions, target, "predictions", every=every)
