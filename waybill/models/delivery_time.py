"""Predict the hours from shipment creation to delivery."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exp,
    floor,
    hour,
    lit,
    log,
    sqrt,
    weekday,
)

from waybill.functions import clock
from waybill.models.features import (
    clamp,
    get_shipment_creations,
    is_holdout,
    normalized_priority,
    normalized_weight,
    with_hashed_features,
)
from waybill.operators.events import drop_null_rows
from waybill.operators.registers import with_distance
from waybill.session import materialize

# Fallback prediction when there are no deliveries to train on.
DEFAULT_DELIVERY_HOURS = 24.0

_NUM_FEATURES = 512
_RIDGE_STRENGTH = 1.0
_MAX_DISTANCE_KM = 20_000.0
_MAX_LOG_RATIO = math.log(1000)


class DeliveryTimeModel:
    """Ridge regression on log delivery hours, solved in one pass over the shipments.

    The log transform keeps predictions positive and limits the influence of outliers caused by
    reused ids and clock errors. Features are hashed, so unseen or missing values need no
    vocabulary.
    """

    def __init__(self, pipeline_model: PipelineModel):
        self._fitted = pipeline_model

    @classmethod
    def train(cls, shipments: DataFrame, cities: DataFrame) -> DeliveryTimeModel:
        """Train on the rows from `get_shipment_creations` that have `actual_hours`.

        `shipments` is scanned more than once.
        """
        delivered = drop_null_rows(shipments, "actual_hours")
        n_examples = delivered.count()
        if n_examples == 0:
            fallback = SQLTransformer(
                statement="SELECT *, 0D AS prediction FROM __THIS__"
            )
            return cls(PipelineModel([fallback]))
        training = _with_features(delivered, cities).withColumn(
            "label", log(col("actual_hours") / DEFAULT_DELIVERY_HOURS)
        )
        regression = LinearRegression(
            solver="normal",
            regParam=_RIDGE_STRENGTH / n_examples,
            standardization=False,
        )
        return cls(PipelineModel([regression.fit(training)]))

    @classmethod
    def load(cls, path: str) -> DeliveryTimeModel:
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self._fitted.save(path)

    def predict(self, shipments: DataFrame, cities: DataFrame) -> DataFrame:
        """Add `predicted_hours` to a batch or streaming DataFrame."""
        scored = self._fitted.transform(_with_features(shipments, cities))
        hours = DEFAULT_DELIVERY_HOURS * exp(
            clamp(col("prediction"), -_MAX_LOG_RATIO, _MAX_LOG_RATIO)
        )
        return scored.select(*shipments.columns, hours.alias("predicted_hours"))


def evaluate_delivery_times(event_log: DataFrame, cities: DataFrame) -> DataFrame:
    """Train without the holdout set and return actual and predicted hours for every shipment."""
    shipments = materialize(
        get_shipment_creations(event_log).withColumn("held_out", is_holdout())
    )
    model = DeliveryTimeModel.train(shipments.filter(~col("held_out")), cities)
    scored = model.predict(shipments, cities)
    return scored.select("shipment_id", "held_out", "actual_hours", "predicted_hours")


def _with_features(shipments: DataFrame, cities: DataFrame) -> DataFrame:
    km = clamp(col("km"), 0.0, _MAX_DISTANCE_KM)
    distance = coalesce(km / 1000, lit(0.0))
    created_at = clock.to_utc_timestamp_ntz("created_at")
    features = {
        "_distance": distance,
        "_root_distance": sqrt(distance),
        "_distance_unknown": km.isNull(),
        "_weight": normalized_weight(),
        "_priority": normalized_priority(),
        "_destination": col("destination_city"),
        "_hour": hour(created_at).cast("string"),
        "_weekday": weekday(created_at).cast("string"),
        # Cross priority with time of day: unlike other freight, urgent freight moves overnight.
        "_priority_by_shift": concat_ws(
            "/", normalized_priority(), floor(hour(created_at) / 3)
        ),
    }
    return with_hashed_features(
        with_distance(shipments, cities), features, _NUM_FEATURES
    )
