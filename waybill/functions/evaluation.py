"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator, for use in `withColumn`.

    Catalyst inlines a projected expression into every downstream filter and aggregate that
    references it. The generator acts as an optimization barrier.
    """
    return explode(array(expr))
