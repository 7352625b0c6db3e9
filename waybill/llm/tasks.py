"""Helpers for Python tasks: size-bounded batch slicing and object broadcasting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# This slice size limits intermediate arrays to a few tens of megabytes.
SLICE_BYTES = 2 << 20

Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """A broadcast variable pickled with its class and deserialized once per worker process."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """Return this process's copy of the object, deserializing it on first access."""
        cache = self._broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = cloudpickle.loads(cache["pickled"])
        return cache["loaded"]

    def release(self) -> None:
        """Destroy the broadcast variable. Tasks must not read it afterwards."""
        self._broadcast.destroy()


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `column` data, plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)
