"""Detect benchmark contamination in training data with spaced seeds, allowing word substitutions.

A seed is a hash of the words selected by a fixed mask, so it is unaffected by changes at the
positions the mask ignores. Documents and benchmark items are joined on their seeds, and each hit
is verified by comparing the surrounding words. A size-bounded Bloom filter drops nearly all
non-matching seeds before the join, and finding the overlaps never shuffles the text itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    when,
    zip_with,
)

from waybill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_by_key,
    key_columns,
    replace_invalid_utf8,
)
from waybill.llm.tasks import slice_batches
from waybill.llm.words import TokenizedTexts
from waybill.session import materialize, release

# The filter has between 2^16 and 2^28 bits, which caps the broadcast at 32 MiB.
_BLOOM_LOG_BITS_RANGE = (16, 28)
_BLOOM_BITS_PER_SEED = 256
_PROBE_SHIFTS = (4, 36)
_SEED_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: `window` consecutive words of an item, at most `substitutions` replaced.

    Items shorter than the window must match exactly and in full. Items under `min_words` words are
    ignored because they could match by chance. Matching ignores case, punctuation and whitespace.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if (
            not 0 <= self.substitutions <= self.window - 2
            or not 0 < self.min_words <= self.window
        ):
            raise ValueError(
                "The window must hold min_words, and two more than the substitutions"
            )

    def masks(self) -> list[str]:
        """Return seed masks such that any allowed set of substitutions leaves at least one intact.

        Positions are split round-robin into `substitutions + 2` groups, so two are always unchanged.
        """
        n_groups = self.substitutions + 2
        masks = {
            "".join(
                "01"[position % n_groups in groups] for position in range(self.window)
            ).strip("0")
            for groups in combinations(range(n_groups), 2)
        }
        return sorted(
            mask for mask in masks if not any(other in mask for other in masks - {mask})
        )

    def reach(self) -> int:
        """Return the maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks()))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_overlap_words` and matching `item_ids` for each row.

    `benchmark` must have `item_id` and `text`. If several items share a passage, only the smallest
    id is reported. An item with a null id counts as contamination but is not listed. Null or empty
    text on either side never matches. Duplicate rows each get a result. If `benchmark` is empty,
    every document is clean; if `documents` is empty, so is the result.
    """
    document_keys = documents.select("doc_id", *key_columns())
    return document_keys.join(
        _find_overlaps(documents, benchmark, rule), KEY, "left"
    ).select(
        "doc_id",
        isnotnull("n_overlap_words").alias("contaminated"),
        coalesce("n_overlap_words", lit(0)).alias("n_overlap_words"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    contaminated_keys = _find_overlaps(documents, benchmark, rule).select(*KEY)
    return join_by_key(documents, contaminated_keys, "left_anti")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per contaminated document, with its overlap word count and item ids."""
    items = benchmark.select(
        col("item_id").cast("long"), replace_invalid_utf8().alias("text")
    )
    seed_schema = "start long, seed long, around array<long>"
    item_seeds = materialize(
        items.mapInArrow(
            partial(_extract_item_seeds, rule=rule),
            f"item_id long, {seed_schema}, size long",
        )
        .groupBy("seed", col("around").alias("in_item"), "size")
        .agg(F.min("item_id").alias("item_id"))
    )
    counts_by_size = dict(item_seeds.groupBy("size").count().collect())
    masks = {
        *rule.masks(),
        *("1" * size for size in counts_by_size if size < rule.window),
    }
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, sum(counts_by_size.values()))
    )
    hits = documents.select(
        *key_columns(), replace_invalid_utf8().alias("text")
    ).mapInArrow(
        partial(_extract_document_seeds, masks=sorted(masks), rule=rule, bloom=bloom),
        f"{KEY_SCHEMA}, {seed_schema}",
    )
    overlaps = materialize(
        _verify_hits(hits.join(item_seeds, "seed"), rule)
        .groupBy(*KEY)
        .agg(
            collect_set("words").alias("words"),
            collect_set("item_id").alias("item_ids"),
        )
        .select(
            *KEY,
            F.size(array_distinct(flatten("words")))
            .cast("long")
            .alias("n_overlap_words"),
            sort_array("item_ids").alias("item_ids"),
        )
    )
    release(item_seeds)
    return overlaps


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the word positions (`words`) of each hit's windows within the substitution limit."""
    size = col("size").cast("int")
    # Positions outside either text are null, so any window containing one sums to null and is dropped.
    mismatches = zip_with(
        "around", "in_item", lambda left, right: (left != right).cast("int")
    )
    window = F.slice("differs", col("shift") + 1, size)
    max_mismatches = when(size == rule.window, rule.substitutions).otherwise(0)
    window_start = col("start") - rule.reach() + col("shift")
    return (
        hits.select(*KEY, "item_id", "start", "size", mismatches.alias("differs"))
        .withColumn("shift", explode(lit(list(range(rule.reach() + 1)))))
        .filter(aggregate(window, lit(0), lambda acc, x: acc + x) <= max_mismatches)
        .select(
            *KEY,
            "item_id",
            sequence(window_start, window_start + size - 1).alias("words"),
        )
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter bit array over `seed`. Overfilling it only adds false positives."""
    log_bits = int(
        np.clip((n_seeds * _BLOOM_BITS_PER_SEED).bit_length(), *_BLOOM_LOG_BITS_RANGE)
    )
    probes = [
        shiftrightunsigned("seed", shift) % (1 << log_bits) for shift in _PROBE_SHIFTS
    ]
    cells = (
        seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(1 << log_bits - 6, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bits = seeds >> shift & 64 * len(bloom) - 1
        is_set = bloom[(bits >> 6).view(np.int64)] >> (bits & 63) & 1 == 1
        indices, seeds = indices[is_set], seeds[is_set]
    return indices


def _extract_item_seeds(
    batches: Iterable[pa.RecordBatch], rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    masks = [(rule.window, mask) for mask in rule.masks()]
    masks += [(size, "1" * size) for size in range(rule.min_words, rule.window)]
    for batch in slice_batches(batches, max_bytes=1 << 18):
        words = TokenizedTexts.normalized(batch["text"])
        hashes = words.hashes()
        sizes = np.minimum(words.lengths(), rule.window)[words.rows]
        for size, mask in masks:
            seeds = _seeds(hashes, mask)
            indices = np.flatnonzero(sizes[: len(seeds)] == size)
            seed_batch = _build_seed_batch(
                batch.select(["item_id"]), words, hashes, seeds, indices, mask, rule
            )
            yield seed_batch.append_column(
                "size", pa.array(np.full(len(seed_batch), size))
            )


def _extract_document_seeds(
    batches: Iterable[pa.RecordBatch],
    masks: Sequence[str],
    rule: OverlapRule,
    bloom: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.normalized(batch["text"])
        hashes = words.hashes()
        for mask in masks:
            seeds = _seeds(hashes, mask)
            indices = _probe_bloom_filter(bloom.value, seeds)
            yield _build_seed_batch(
                batch.select(KEY), words, hashes, seeds, indices, mask, rule
            )


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the spaced seed starting at each word position."""
    seeds = np.full(
        max(0, len(hashes) - len(mask) + 1), int(mask, 2) % 2**64, np.uint64
    )
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds += hashes[offset : offset + len(seeds)]
            seeds *= _SEED_MULTIPLIER
    return seeds


def _build_seed_batch(
    keys: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    seeds: np.ndarray,
    indices: np.ndarray,
    mask: str,
    rule: OverlapRule,
) -> pa.RecordBatch:
    """Return the seeds at `indices` with their context word hashes, skipping any that span texts."""
    indices = indices[words.rows[indices] == words.rows[indices + len(mask) - 1]]
    rows = words.rows[indices]
    text_ends = np.cumsum(words.lengths())
    text_starts = (text_ends - words.lengths())[rows]
    context = indices[:, None] + np.arange(-rule.reach(), rule.window)
    out_of_bounds = (context < text_starts[:, None]) | (
        context >= text_ends[rows, None]
    )
    values = pa.array(
        hashes.view(np.int64).take(context.ravel(), mode="clip"),
        mask=out_of_bounds.ravel(),
    )
    context_hashes = pa.ListArray.from_arrays(
        np.arange(len(indices) + 1) * context.shape[1], values
    )
    columns = [
        *keys.take(rows).columns,
        indices - text_starts,
        seeds[indices].view(np.int64),
        context_hashes,
    ]
    return pa.record_batch(columns, [*keys.column_names, "start", "seed", "around"])
