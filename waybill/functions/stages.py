"""Shipment lifecycle stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Status values for stages 0 to 4.
CREATED = "Shipment Created"
ASSIGNED = "Vehicle Assigned"
IN_TRANSIT = "In Transit"
OUT_FOR_DELIVERY = "Out for Delivery"
DELIVERED = "Delivered"
STAGES = (CREATED, ASSIGNED, IN_TRANSIT, OUT_FOR_DELIVERY, DELIVERED)


def stage() -> Column:
    """Map `status` to its stage number, or null if it is unrecognized."""
    stage_expr = when(col("status") == STAGES[0], 0)
    for stage_number, status in enumerate(STAGES[1:], start=1):
        stage_expr = stage_expr.when(col("status") == status, stage_number)
    return stage_expr


def is_active() -> Column:
    """Return whether `status` differs from `DELIVERED`, or null if `status` is null."""
    return col("status") != DELIVERED


def first_event_time(status: str) -> Column:
    """Return an aggregate for the earliest `event_time` among rows with the given status."""
    return F.min(when(col("status") == status, col("event_time")))
