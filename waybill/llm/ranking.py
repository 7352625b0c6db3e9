"""Distributed reranking step: sort the record keys of all documents and return their ranks.

Each document's records are packed into one array in the binary column `records`, and documents
are hash-partitioned into shards of a few megabytes. Each shard hashes its distinct keys into
buckets and emits one block per bucket. Spark shuffles the blocks, each bucket is sorted and ranked
in a task, and the ranks are shuffled back. Even a hot key is sent only once per shard, and blocks
cost far less CPU time than one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from waybill.llm.documents import KEY, KEY_SCHEMA

UNTIED = -1
RECORDS_SCHEMA = f"{KEY_SCHEMA}, records binary, unfinished boolean"

_RANK_BITS_PER_BUCKET = 36
_TWICE, _WANTED = 1, 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shard:
    """Distinct `documents` in a fixed order. Record `i` belongs to document `owners[i]`."""

    documents: pa.Table
    records: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, record_type: np.dtype) -> Shard:
        """Sort, deduplicate and unpack a shard's rows, which may arrive in any order."""
        rows = rows.sort_by([(name, "ascending") for name in KEY])
        doc_keys = np.column_stack([rows[name].to_numpy() for name in KEY])
        rows = rows.take(_find_run_starts(doc_keys))
        records, sizes = unpack_blocks(rows["records"], record_type)
        return cls(rows, records, np.repeat(np.arange(len(rows)), sizes))

    def with_records(
        self,
        records: np.ndarray,
        owners: np.ndarray,
        unfinished: np.ndarray | bool = False,
    ) -> pa.Table:
        """Pack `records` into `RECORDS_SCHEMA` rows, omitting documents that have no records."""
        doc_starts = _find_run_starts(owners[:, None])
        has_unfinished = np.isin(
            owners[doc_starts], owners[np.broadcast_to(unfinished, len(owners))]
        )
        rows = self.documents.select(KEY).take(owners[doc_starts])
        rows = rows.append_column("records", _pack_blocks(records, doc_starts))
        return rows.append_column("unfinished", pa.array(has_unfinished))


class Step(Protocol):
    """A reranking step, which defines the keys to rank and how to apply their ranks."""

    record_type: np.dtype

    def keys(self, shard: Shard) -> tuple[list[np.ndarray], np.ndarray | bool]:
        """Return the key columns and a mask of the keys that need a rank."""

    def apply(self, shard: Shard, ranks: np.ndarray) -> pa.Table:
        """Return the shard's updated rows, given one rank per key."""


def rerank(documents: DataFrame, step: Step, n_shards: int) -> DataFrame:
    """Apply `step`. Equal keys share a rank; a key is UNTIED if unique or no copy needs a rank."""

    def emit_key_blocks(rows: pa.Table) -> pa.Table:
        bucketed_keys = _BucketedKeys(Shard.of(rows, step.record_type), step, n_shards)
        return bucketed_keys.blocks(sender=rows["shard"][0].as_py())

    def apply_ranks(rows: pa.Table, rank_blocks: pa.Table) -> pa.Table:
        shard = Shard.of(rows, step.record_type)
        return step.apply(
            shard, _BucketedKeys(shard, step, n_shards).ranks(rank_blocks)
        )

    shard_id = pmod(xxhash64(*KEY), lit(n_shards))
    shards = documents.withColumn("shard", shard_id).groupBy("shard")
    ranks_df = (
        shards.applyInArrow(
            emit_key_blocks, "sender long, bucket long, keys binary, marks binary"
        )
        .groupBy("bucket")
        .applyInArrow(_rank_bucket, "sender long, bucket long, ranks binary")
    )
    return shards.cogroup(ranks_df.groupBy("sender")).applyInArrow(
        apply_ranks, RECORDS_SCHEMA
    )


def unpack_blocks(
    blocks: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of items and the item count of each block."""
    items = np.frombuffer(bytearray().join(blocks.to_numpy()), dtype)
    return items, pc.binary_length(blocks).to_numpy() // items.itemsize


class _BucketedKeys:
    """A shard's distinct keys by bucket. Rebuilt deterministically to decode the returned ranks."""

    def __init__(self, shard: Shard, step: Step, n_buckets: int):
        columns, needs_rank = step.keys(shard)
        keys = np.column_stack(columns).astype(np.int64, copy=False)
        buffers = [None, pa.py_buffer(keys.tobytes())]
        packed_keys = pa.Array.from_buffers(
            pa.binary(8 * len(columns)), len(keys), buffers
        )
        self._codes = packed_keys.dictionary_encode().indices.to_numpy()
        counts = np.bincount(self._codes)
        self._keys = np.empty((len(counts), len(columns)), np.int64)
        self._keys[self._codes] = keys
        self._marks = np.where(counts > 1, _TWICE, 0).astype(np.uint8)
        self._marks[self._codes[np.broadcast_to(needs_rank, len(keys))]] |= _WANTED

        hashes = np.zeros(len(counts), np.uint64)
        for column in self._keys.view(np.uint64).T:
            hashes = (hashes ^ hashes >> 29 ^ column) * _HASH_MULTIPLIER
        self._buckets = ((hashes >> 32) * n_buckets >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        self._order = np.argsort(self._buckets, kind="stable")

    def blocks(self, sender: int) -> pa.Table:
        buckets = self._buckets[self._order].astype(np.int64)
        bucket_starts = _find_run_starts(buckets[:, None])
        return pa.table(
            {
                "sender": np.full(len(bucket_starts), sender),
                "bucket": buckets[bucket_starts],
                "keys": _pack_blocks(self._keys[self._order], bucket_starts),
                "marks": _pack_blocks(self._marks[self._order], bucket_starts),
            }
        )

    def ranks(self, rank_blocks: pa.Table) -> np.ndarray:
        ranks = np.empty(len(self._order), np.int64)
        ranks[self._order], _ = unpack_blocks(
            rank_blocks.sort_by("bucket")["ranks"], np.int64
        )
        return ranks[self._codes]


def _rank_bucket(blocks: pa.Table) -> pa.Table:
    flags, sizes = unpack_blocks(blocks["marks"], np.uint8)
    keys = unpack_blocks(blocks["keys"], np.int64)[0].reshape(len(flags), -1)
    order = np.lexsort(keys.T[::-1])
    starts = _find_run_starts(keys[order])
    n_senders = np.diff(starts, append=len(keys))
    run_flags = np.bitwise_or.reduceat(flags[order], starts) | np.where(
        n_senders > 1, _TWICE, 0
    )
    run_ranks = (blocks["bucket"][0].as_py() << _RANK_BITS_PER_BUCKET) + np.arange(
        len(starts)
    )
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(
        np.where(run_flags == _TWICE | _WANTED, run_ranks, UNTIED), n_senders
    )
    rank_blocks = _pack_blocks(ranks, np.cumsum(sizes) - sizes)
    return blocks.select(["sender", "bucket"]).append_column("ranks", rank_blocks)


def _pack_blocks(items: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `items` at the `starts` indices and pack each slice into one binary value."""
    data = items.tobytes()
    offsets = np.append(starts * (len(data) // max(1, len(items))), len(data))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def _find_run_starts(rows: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows in a matrix."""
    is_run_start = np.zeros(len(rows), bool)
    is_run_start[:1] = True
    for column in rows.T:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
