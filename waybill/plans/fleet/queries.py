"""Vehicle fleet queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import fleet
from waybill.sources import datasets


def top_vehicles_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vehicles by shipment count for each destination."""
    return fleet.top_vehicles_per_city(datasets.log(spark, data_dir))


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of time each vehicle is loaded, including idle and unregistered ones."""
    log = datasets.log(spark, data_dir)
    vehicles = datasets.vehicles(spark, data_dir)
    return fleet.vehicle_utilization(log, vehicles)


def vehicle_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's peak concurrent load with its capacity."""
    log = datasets.log(spark, data_dir)
    vehicles = datasets.vehicles(spark, data_dir)
    return fleet.vehicle_peak_load(log, vehicles)


def vehicle_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose vehicle is carrying freight to another destination at the same time."""
    return fleet.vehicle_double_booking(datasets.log(spark, data_dir))


def vehicle_empty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and distance (km) of each vehicle's empty runs between loads."""
    return fleet.vehicle_empty_runs(
        datasets.log(spark, data_dir), datasets.cities(spark, data_dir)
    )


def vehicle_handover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the vehicle handover graph, e.g. for recalls or loss inquiries."""
    return fleet.vehicle_handover_groups(datasets.log(spark, data_dir))
