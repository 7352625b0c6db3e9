"""Predict which new shipments will not be delivered on time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from waybill.functions import clock
from waybill.models.features import (
    get_shipment_creations,
    is_holdout,
    normalized_priority,
    normalized_weight,
    with_hashed_features,
)
from waybill.operators.events import max_event_time
from waybill.session import materialize

_NUM_FEATURES = 4096
_RIDGE_STRENGTH = 3.0
_DEFAULT_RISK = 0.5


def label_stall_outcomes(log: DataFrame, horizon_hours: int = 168) -> DataFrame:
    """Label shipments as `stalled` if not delivered within `horizon_hours` of creation.

    Shipments whose horizon extends past the end of the log are excluded.
    """
    deadline = clock.add_seconds("created_at", horizon_hours * clock.HOUR)
    is_stalled = isnull("delivered_at") | (col("delivered_at") > deadline)
    return (
        get_shipment_creations(log)
        .filter(deadline <= max_event_time(log))
        .withColumn("stalled", is_stalled)
    )


def with_stall_risk(shipments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fit a logistic regression on `outcomes` and add the predicted `risk` to `shipments`.

    `outcomes` is evaluated more than once.
    """
    num_examples = outcomes.count()
    if num_examples == 0:
        return shipments.withColumn("risk", lit(_DEFAULT_RISK))
    regression = LogisticRegression(
        family="binomial",
        regParam=_RIDGE_STRENGTH / num_examples,
        standardization=False,
        tol=1e-4,
    )
    labelled = outcomes.withColumn("label", col("stalled").cast("int"))
    model = regression.fit(_with_features(labelled))
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(_with_features(shipments)).select(*shipments.columns, risk)


def evaluate_stall_risk(log: DataFrame) -> DataFrame:
    """Return each labelled shipment's outcome and risk, excluding the holdout set from training."""
    shipments = materialize(
        label_stall_outcomes(log).withColumn("held_out", is_holdout())
    )
    scored = with_stall_risk(shipments, shipments.filter(~col("held_out")))
    return scored.select("shipment_id", "held_out", "stalled", "risk")


def _with_features(shipments: DataFrame) -> DataFrame:
    features = {
        "_weight": normalized_weight(),
        "_priority": normalized_priority(),
        "_origin": col("origin"),
    }
    return with_hashed_features(shipments, features, _NUM_FEATURES)
