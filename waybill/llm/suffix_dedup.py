"""Remove long duplicate substrings using prefix doubling over a sparse suffix array.

A suffix array with one row per byte would shuffle on the order of 100x the corpus size. Texts are
instead split into phrases at minimizers (Roberts et al., 2004). These depend only on nearby bytes,
so all occurrences of a substring are split the same way, and only suffixes at phrase boundaries
need ranks.

1. Rank suffixes by their first phrase.
2. Apply prefix doubling (Manber and Myers, 1993): pair each suffix's rank with the rank 1, 2,
   4, ... phrases ahead, and sort the pairs into new ranks. A suffix is finished once it is unique,
   or once it is still tied past the length threshold, which confirms a duplicate.
3. Duplicates rarely start and end on phrase boundaries. Individually compare the substrings that
   start between boundaries near either end of a duplicate, which makes the result byte-exact.

Phrases and the substrings in step 3 are shuffled as 64-bit hashes. A false positive requires a
hash collision between two strings that already match on another whole phrase.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from waybill.llm.documents import (
    KEY,
    has_duplicate_ids,
    key_columns,
    encode_utf8,
    join_results,
)
from waybill.llm.ranking import UNTIED, Shard, rerank
from waybill.llm.words import concat_ranges
from waybill.session import SHUFFLE_CLEANUP_KEY, materialize, release, session_settings

# A suffix starts at byte `start` and reaches the length threshold after `goal` phrases. It
# represents the `n_strings` substrings from byte `start - lead` onwards that have it as their first
# phrase boundary. `context` is a checksum of the bytes from `start` that all of them contain.
_POSITION_FIELDS = [
    ("start", "i4"),
    ("goal", "u2"),
    ("lead", "u2"),
    ("n_strings", "u2"),
    ("context", "u4"),
]
_NEW_SUFFIX_DTYPE = np.dtype([("phrase_hash", "u8"), *_POSITION_FIELDS])
# Suffixes at consecutive phrase boundaries have consecutive `number` values.
_SUFFIX_DTYPE = np.dtype(
    [
        ("rank", "i8"),
        ("first_rank", "i8"),
        ("number", "i4"),
        ("proven", "?"),
        *_POSITION_FIELDS,
    ]
)
# A byte range: either a confirmed duplicate, or candidate substrings to compare within a `group`.
_SPAN_DTYPE = np.dtype([("start", "i4"), ("end", "i4"), ("group", "i8")])

_UNREACHABLE = np.iinfo(np.uint16).max
_SCAN_BYTES = 1 << 18
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Add a `repeats` struct with each text's `removed` spans and remaining `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` UTF-8 bytes that also occurs
    elsewhere, in the same document or another. All occurrences are removed, including overlapping
    ones, and matches never cross document boundaries. `removed` lists the maximal spans as
    (`start`, `length`). `kept` is binary because a span may end inside a multi-byte character.
    Each task processes the suffixes of about `shard_bytes` of text at a time.

    Nothing is removed from null, empty or short texts. Empty input returns an empty result. Rows
    with the same id and text count as one document, so they do not match each other.
    """
    if not 2 <= min_bytes < _UNREACHABLE // 2:
        raise ValueError(f"min_bytes must be at least 2 and below {_UNREACHABLE // 2}")
    spark = documents.sparkSession
    texts = documents.select(*key_columns(), encode_utf8().alias("text"))
    if has_duplicate_ids(documents):
        # Deduplicate first to avoid skew: all copies of a row would hash to the same shard.
        texts = texts.distinct()
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(n_bytes // shard_bytes, 3 * spark.sparkContext.defaultParallelism)

    @arrow_udf("binary")
    def extract_suffixes_udf(text: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_suffixes(value.as_py(), min_bytes) for value in text], pa.binary()
        )

    @arrow_udf("removed array<struct<start: long, length: long>>, kept binary")
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(text, spans)

    def replace_state(old_state: DataFrame, new_state: DataFrame) -> DataFrame:
        materialized_df = materialize(new_state)
        release(old_state)
        return materialized_df

    with session_settings(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        suffixes_df = texts.select(*KEY, extract_suffixes_udf("text").alias("records"))
        state, length = (
            materialize(rerank(suffixes_df, _InitialRankStep(), n_shards)),
            1,
        )
        while not (active_df := state.filter("unfinished")).isEmpty():
            reranked_df = rerank(active_df, _PrefixDoublingStep(length), n_shards)
            state, length = (
                replace_state(state, reranked_df.union(state.filter("NOT unfinished"))),
                2 * length,
            )
        state = replace_state(
            state, rerank(state, _GroupCandidatesStep(min_bytes), n_shards)
        )
        state = replace_state(
            state,
            rerank(state.join(texts, KEY), _VerifyCandidatesStep(min_bytes), n_shards),
        )

    joined_df = join_results(
        documents, state.select(*KEY, col("records").alias("repeats"))
    )
    return joined_df.withColumn("repeats", remove_spans_udf(encode_utf8(), "repeats"))


class _InitialRankStep:
    """Rank all suffixes by their first phrase, and keep those that are tied."""

    record_type = _NEW_SUFFIX_DTYPE

    def keys(self, shard: Shard) -> tuple[list[np.ndarray], bool]:
        return [shard.records["phrase_hash"].astype(np.int64)], True

    def apply(self, shard: Shard, ranks: np.ndarray) -> pa.Table:
        tied_indices = np.flatnonzero(ranks != UNTIED)
        suffixes = np.empty(len(tied_indices), _SUFFIX_DTYPE)
        for name, _ in _POSITION_FIELDS:
            suffixes[name] = shard.records[name][tied_indices]
        suffixes["rank"] = suffixes["first_rank"] = ranks[tied_indices]
        suffixes["number"] = tied_indices
        suffixes["proven"] = suffixes["goal"] == 1
        return shard.with_records(
            suffixes, shard.owners[tied_indices], ~suffixes["proven"]
        )


@dataclass(frozen=True)
class _PrefixDoublingStep:
    """Rank prefixes of `2 * length` phrases from the ranks of prefixes of `length` phrases."""

    length: int
    record_type = _SUFFIX_DTYPE

    def keys(self, shard: Shard) -> tuple[list[np.ndarray], bool]:
        left, right = self._pairs(shard)
        ranks = shard.records["rank"]
        return [ranks[left], ranks[right], right - left], True

    def apply(self, shard: Shard, ranks: np.ndarray) -> pa.Table:
        suffixes, (left, _) = shard.records, self._pairs(shard)
        suffixes["rank"] = UNTIED
        suffixes["rank"][left] = ranks
        is_tied = suffixes["rank"] != UNTIED
        suffixes["proven"] |= is_tied & (suffixes["goal"] <= 2 * self.length)
        return shard.with_records(suffixes, shard.owners, is_tied & ~suffixes["proven"])

    def _pairs(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix indices of both halves of each active prefix whose halves are tied."""
        ranks, target_lengths, ordinals = (
            shard.records[name] for name in ("rank", "goal", "number")
        )
        left = np.flatnonzero((ranks != UNTIED) & (target_lengths > self.length))
        # In a suffix's last round the halves overlap, so the prefix is exactly `goal` phrases long.
        right = left + np.minimum(self.length, target_lengths[left] - self.length)
        left = left[right < len(ranks)]
        right = right[right < len(ranks)]
        is_contiguous = ordinals[right] - ordinals[left] == right - left
        is_same_document = shard.owners[right] == shard.owners[left]
        is_valid = is_contiguous & is_same_document & (ranks[right] != UNTIED)
        return left[is_valid], right[is_valid]


@dataclass(frozen=True)
class _GroupCandidatesStep:
    """Merge confirmed duplicates into spans and group candidates with their possible matches."""

    min_bytes: int
    record_type = _SUFFIX_DTYPE

    def keys(self, shard: Shard) -> tuple[list[np.ndarray], np.ndarray]:
        suffixes = shard.records
        positions = _places(shard.owners, suffixes["start"])
        confirmed = np.r_[-2 * self.min_bytes, positions[suffixes["proven"]]]
        preceding = confirmed[
            np.searchsorted(confirmed, positions - suffixes["lead"], "right") - 1
        ]
        is_covered = suffixes["proven"] & (preceding + self.min_bytes >= positions)
        return [suffixes["first_rank"], suffixes["context"]], ~is_covered & (
            suffixes["n_strings"] > 0
        )

    def apply(self, shard: Shard, ranks: np.ndarray) -> pa.Table:
        suffixes = shard.records
        positions = _places(shard.owners, suffixes["start"])
        confirmed = positions[suffixes["proven"]]
        starts, ends = _merge_intervals(confirmed, confirmed + self.min_bytes)
        is_candidate = (ranks != UNTIED) & (suffixes["n_strings"] > 0)
        first_starts = (positions - suffixes["lead"])[is_candidate]
        last_starts = first_starts + suffixes["n_strings"][is_candidate] - 1
        groups = np.r_[np.full(len(starts), UNTIED), ranks[is_candidate]]
        return _build_span_records(
            shard,
            np.r_[starts, first_starts],
            np.r_[ends, last_starts + self.min_bytes],
            groups,
        )


@dataclass(frozen=True)
class _VerifyCandidatesStep:
    """Compare candidate substrings by hash and merge the duplicates into the confirmed spans."""

    min_bytes: int
    record_type = _SPAN_DTYPE

    def keys(self, shard: Shard) -> tuple[list[np.ndarray], bool]:
        span_indices, starts = self._strings(shard)
        texts = shard.documents["text"].to_pylist()
        size = self.min_bytes
        locations = zip(
            shard.owners[span_indices].tolist(), starts.tolist(), strict=True
        )
        substrings = (
            texts[doc_index][start : start + size] for doc_index, start in locations
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, substrings), np.uint64)
        return [shard.records["group"][span_indices], hashes.view(np.int64)], True

    def apply(self, shard: Shard, ranks: np.ndarray) -> pa.Table:
        span_indices, starts = self._strings(shard)
        match_starts = _places(shard.owners[span_indices], starts)[ranks != UNTIED]
        is_confirmed = shard.records["group"] == UNTIED
        starts, ends = (
            _places(shard.owners, shard.records[field])[is_confirmed]
            for field in ("start", "end")
        )
        starts, ends = _merge_intervals(
            np.r_[starts, match_starts], np.r_[ends, match_starts + self.min_bytes]
        )
        return _build_span_records(shard, starts, ends, np.full(len(starts), UNTIED))

    def _strings(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return the span index and start offset of each candidate substring."""
        span_indices = np.flatnonzero(shard.records["group"] != UNTIED)
        starts, ends = (
            shard.records[field][span_indices].astype(np.int64)
            for field in ("start", "end")
        )
        counts = ends - starts - self.min_bytes + 1
        return np.repeat(span_indices, counts), concat_ranges(starts, counts)


def _places(doc_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode byte offsets as shard-wide positions, with the document index in the high 32 bits."""
    return doc_indices << 32 | offsets


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def _build_span_records(
    shard: Shard, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> pa.Table:
    order = np.argsort(starts, kind="stable")
    spans = np.rec.fromarrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF, groups], _SPAN_DTYPE
    )
    return shard.with_records(spans[order], starts[order] >> 32)


def _extract_suffixes(text: bytes, min_bytes: int) -> bytes:
    """Return the packed suffix records of a text.

    The window and overlap are sized so that any substring of `min_bytes` bytes contains its first
    phrase and all bytes that determine that phrase's boundaries. Each phrase overlaps the next,
    so short phrases rarely match by chance.
    """
    if len(text) < min_bytes:
        return b""
    window = max(1, min_bytes // 3)
    overlap = max(1, min_bytes // 6)
    boundaries, window_starts = _find_minimizers(text, window, gram=min(8, overlap))
    ends = (
        boundaries[1 : boundaries.searchsorted(len(text) - overlap, "right")] + overlap
    )
    count = len(ends)
    context_bytes = min_bytes - window + 1
    starts = boundaries[:count]
    last_phrase = ends.searchsorted(starts + min_bytes)
    substring_bounds = np.minimum(window_starts[: count + 1], len(text) - min_bytes + 1)

    suffixes = np.empty(count, _NEW_SUFFIX_DTYPE)
    phrases = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    suffixes["phrase_hash"] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, phrases), np.uint64, count
    )
    suffixes["context"] = [
        xxhash.xxh32_intdigest(text[start : start + context_bytes])
        for start in starts.tolist()
    ]
    suffixes["start"] = starts
    suffixes["goal"] = np.where(
        last_phrase < count, last_phrase - np.arange(count) + 1, _UNREACHABLE
    )
    suffixes["lead"] = starts - window_starts[:count]
    suffixes["n_strings"] = substring_bounds[1:] - substring_bounds[:-1]
    return suffixes.tobytes()


def _find_minimizers(
    text: bytes, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each minimizer's position and the first window in which it has the lowest hash."""
    ngrams = np.ndarray(len(text) - gram + 1, "<u8", text + bytes(8), strides=1)
    multiplier = _GOLDEN_RATIO << np.uint64(64 - 8 * gram)
    minimizers = []
    window_starts = []
    prev_position = -1
    for offset in range(0, len(ngrams) - window + 1, _SCAN_BYTES):
        minima = (
            ngrams[offset : offset + _SCAN_BYTES + window - 1] * multiplier
            & ~_LOW_32_MASK
        )
        minima |= np.arange(offset, offset + len(minima), dtype=np.uint64)
        width = 1
        while width < window:
            step = min(width, window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions = (minima & _LOW_32_MASK).view(np.int64)
        changes = np.flatnonzero(
            positions != np.concatenate([[prev_position], positions[:-1]])
        )
        minimizers.append(positions[changes])
        window_starts.append(offset + changes)
        prev_position = positions[-1]
    return np.concatenate(minimizers), np.concatenate(window_starts)


def _remove_spans(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
    results = []
    for text, packed in zip(texts.to_pylist(), packed_spans.to_pylist(), strict=True):
        spans = [
            record[:2] for record in np.frombuffer(packed or b"", _SPAN_DTYPE).tolist()
        ]
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        remaining = b"".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
        results.append(([(start, end - start) for start, end in spans], remaining))
    span_type = pa.struct({"start": pa.int64(), "length": pa.int64()})
    return pa.array(
        results, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
    )
