"""Priorities, weight limits and prices."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

# Valid priority values and shipment weight limits in kg.
HIGH = "High"
PRIORITIES = (HIGH, "Medium", "Low")
MIN_WEIGHT = 10.0
MAX_WEIGHT = 1500.0

# Prices and weights have two decimal places, so smaller differences are rounding error.
TOLERANCE = 0.005


@dataclass(frozen=True)
class Tariff:
    """Rates in rupees per kg by exact priority match, with a default for other or null values."""

    rates: Mapping[str, float]
    default_rate: float

    def rate(self) -> Column:
        """Return the rate for the row's `priority`."""
        rate = lit(float(self.default_rate))
        for priority, rate_per_kg in self.rates.items():
            rate = when(col("priority") == priority, float(rate_per_kg)).otherwise(rate)
        return rate

    def price(self) -> Column:
        """Return the price for the row's `weight`, rounded to two decimal places."""
        return F.round(col("weight") * self.rate(), 2)

    def gap(self) -> Column:
        """Return the row's `revenue` minus the unrounded price."""
        return col("revenue") - col("weight") * self.rate()


STANDARD_TARIFF = Tariff(rates={HIGH: 15.0}, default_rate=10.0)
