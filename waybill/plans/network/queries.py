"""City network queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import network
from waybill.sources import datasets


def city_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outbound and inbound freight per city to identify where vehicles run empty."""
    log = datasets.log(spark, data_dir)
    cities = datasets.cities(spark, data_dir)
    return network.city_flow_balance(log, cities)


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path between each pair of cities, weighted by observed transit times."""
    return network.fastest_routes(
        datasets.log(spark, data_dir), datasets.cities(spark, data_dir)
    )


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's centrality in the shipment network."""
    return network.hub_rank(
        datasets.log(spark, data_dir), datasets.cities(spark, data_dir)
    )
