"""Cluster lanes by volume, weight and priority."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, log

from waybill.functions import measures
from waybill.functions.tariff import HIGH, MAX_WEIGHT, MIN_WEIGHT
from waybill.operators.registers import LANE, between_listed_cities
from waybill.session import run_concurrently, materialize

# K-means can converge to a poor local optimum, so it is run with several seeds.
_SEEDS = (1, 2, 3, 4)


def build_lane_profiles(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the event count, mean weight and high-priority share per lane.

    Only events with a valid weight are included.
    """
    valid_events = events.filter(col("weight").between(MIN_WEIGHT, MAX_WEIGHT))
    return (
        between_listed_cities(valid_events, cities)
        .groupBy(*LANE)
        .agg(
            count("*").alias("events"),
            measures.avg_weight(),
            (count_if(col("priority") == HIGH) / count("*")).alias("high_share"),
        )
    )


def segment_lanes(
    events: DataFrame, cities: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Return lane profiles with a `segment` assigned by k-means on standardised features.

    Volume is log-transformed so that the few trunk lanes do not each form their own cluster.
    """
    lanes = materialize(build_lane_profiles(events, cities))
    if lanes.isEmpty():
        return lanes.withColumn("segment", lit(0))
    assembler = VectorAssembler(
        inputCols=["volume", "avg_weight", "high_share"], outputCol="raw"
    )
    assembled = assembler.transform(lanes.withColumn("volume", log("events")))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005, solver="row")
        return kmeans.setPredictionCol("segment").fit(scaled)

    models = run_concurrently(events.sparkSession, fit_kmeans, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*lanes.columns, "segment")
