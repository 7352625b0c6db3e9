"""Pack documents into training sequences so that related documents share a context window.

Each window starts with a seed document, whose terms form a query against the whole corpus. Its
unplaced BM25 neighbours fill the window in descending score order. A document that overflows is
split, and the remainder seeds the next window in the same run of sequences. Only the last window
of a run can be partially filled.

Many runs are filled concurrently (more for a larger corpus), so their seeds share one scan of the
shards. Per-shard results are merged only as far as the global ranking is guaranteed, and a seed
that needs more is queried again. Placed documents are pruned from the shards whenever they make up
half of the text. The search is exact, so its cost scales with seeds times unplaced documents.
Texts, tokens and candidates stay on the executors, and pieces are written out as they are placed.
The driver holds one flag per document, plus the seeds and neighbours of the current pass.
"""

from __future__ import annotations

import itertools
import string
from array import array
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)

from waybill.llm.documents import encode_utf8
from waybill.llm.encoding import Encoder
from waybill.llm.spans import SPAN_SLICE_BYTES, Spans
from waybill.llm.tasks import SLICE_BYTES, PortableBroadcast, slice_batches
from waybill.llm.words import count_pairs, hash_strings
from waybill.session import (
    SHUFFLE_CLEANUP_KEY,
    SHUFFLE_PARTITIONS_KEY,
    materialize,
    new_scratch_path,
    release,
    session_settings,
    get_shuffle_partitions,
)

_ENCODED_SCHEMA = (
    "doc_id long, variant long, n_bytes int, doc_tokens long, ids binary, terms binary, "
    "counts binary, n_words long, commonest long"
)
_LAYOUT_COLUMNS = ["number", "start", "length", "sequence_id", "offset"]
# A task holds a whole row group, plus several off-heap copies of an Arrow batch. By default either
# can be most of a shard. Row sizes vary widely, so Parquet must run its size checks often.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "parquet.block.size": str(4 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "10",
}
# Half the bytes of the packed integers are zero, and the default codec compresses them poorly.
_COMPACT_STORAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    SHUFFLE_CLEANUP_KEY: "true",
}
# Each shard is one file. Prevent splitting or combining files so each task reads exactly one.
_SHARD_READ_CONF = _SMALL_BATCH_CONF | {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    SHUFFLE_CLEANUP_KEY: "true",
}
# Every pass launches one task per shard, so use one shard per core, up to this much text each.
_MAX_SHARD_BYTES = 256 << 20
_TERM_BITS = 18
_TERM_BUCKETS = 1 << _TERM_BITS
# `terms` stores each term's count in the high bits. Counts at or above this cap go in `counts`.
_MAX_PACKED_COUNT = (1 << 32 - _TERM_BITS) - 1
_SEQUENCE_BITS = 32
# `monotonically_increasing_id` stores the partition id above these bits.
_ROW_BITS = 33
# Document sizes are rounded up to this minimum, which bounds the number of rows in a run.
_MIN_DOCUMENT_BYTES = 512
# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Weights are quantized to multiples of this, so scores do not depend on summation order.
_WEIGHT_UNIT = 2.0**-20
# A term shared by this fraction of (seed, document) pairs uses a dense row instead of postings.
_DENSE_SHARE = 1 / 200
# Building a dense row costs about as much as using it to score this many documents.
_DENSE_SETUP_TEXTS = 64
# Use concurrent runs only if each gets about this many windows.
_WINDOWS_PER_RUN = 16
# Each pass scans all shards to fill one window per run. For a large corpus, add runs beyond the
# default count rather than exceed this many windows per run.
_USUAL_RUNS, _MANY_WINDOWS = 512, 64
# Batch size limits that bound memory use. Any excess is deferred to the next step.
_SEEDS_AT_ONCE = 1 << 12
_CANDIDATES_AT_ONCE = 1 << 20
_TERMS_AT_ONCE = 1 << 17
_TEXTS_AT_ONCE, _PIECES_AT_ONCE = 1 << 12, 1 << 14
_SCORED_AT_ONCE = 1 << 10
_POSTINGS_AT_ONCE = 1 << 17
_SCORES_AT_ONCE = 1 << 20
_DENSE_AT_ONCE = 1 << 22
_SEED_BYTES_AT_ONCE = 24 << 20
_LOW_32_MASK = 0xFFFFFFFF
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    window: int = 2048,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of `window` tokens.

    A document is encoded as its token ids followed by `separator_id`, `doc_tokens` in total. Each
    piece holds `length` tokens beginning at `start`, as little-endian 32-bit `ids`, and is placed at
    `offset` in sequence `sequence_id`. Sequences have no gaps; their ids are unique but not
    consecutive.

    Neighbours come from the whole corpus, regardless of `shard_bytes`. The search is distributed
    over shards of about that much text or more, and a run of consecutive sequences ends once it
    reaches that size.

    A null or empty text is encoded as just the separator. Every row is packed, including those with
    null or duplicate ids. Ties are broken by the smaller id, so partitioning matters only when a
    seed has to be queried again. Other columns are ignored. Empty input returns an empty result.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), encode_utf8().alias("text"))
    corpus_stats = PortableBroadcast(spark, _compute_corpus_stats(texts))
    encoder = PortableBroadcast(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers are reused across jobs, so release Arrow memory left from earlier batches.
        pa.default_memory_pool().release_unused()
        for batch in slice_batches(batches):
            yield _encode_batch(batch, encoder.value, separator_id)

    n_shards = min(
        corpus_stats.value.n_bytes // shard_bytes + 1, get_shuffle_partitions(spark)
    )
    encoded = _materialize_compressed(
        texts.repartition(n_shards)
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
        .withColumn("row", monotonically_increasing_id())
    )
    doc_metadata = _number_texts(encoded)
    doc_numbers = doc_metadata.select("row", "number")
    unplaced = _UnplacedTexts(doc_metadata)
    with closing(
        _BM25Search(encoded, doc_numbers, n_shards, unplaced, corpus_stats)
    ) as search:
        layout = _fill_windows(
            search, unplaced, _LayoutWriter(spark), window, shard_bytes
        )
    ids = col("ids").substr(4 * col("start") + 1, 4 * col("length")).alias("ids")
    pieces = encoded.join(layout.join(doc_numbers, "number"), "row")
    return pieces.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", ids
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids`, `n_tokens` and `offsets`.

    A short sequence is padded to `window`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    n_tokens = col("n_tokens").cast("int")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, 4 * padded_length, lit(padding_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .withColumns({"ids": padded_ids, "offsets": col("pieces.offset")})
        .drop("pieces")
    )


class _HashedTerms:
    """Hashed terms for a batch of texts, split on spaces and punctuation with A-Z lowercased."""

    def __init__(self, texts: pa.Array):
        chunks = slice_batches(
            [pa.record_batch({"text": texts})], max_bytes=SPAN_SLICE_BYTES
        )
        chunk_spans = (
            Spans.between_spaces(chunk["text"], _TERM_TRANSLATION_TABLE)
            for chunk in chunks
        )
        hashes, lengths = zip(
            *((spans.hashes(), np.diff(spans.bounds)) for spans in chunk_spans)
        )
        self._hashes = np.concatenate(hashes)
        self.lengths = np.concatenate(lengths)
        self._firsts = np.cumsum(self.lengths) - self.lengths

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of document index, distinct term and term frequency."""
        doc_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return count_pairs(doc_indices, self._hashes.view(np.int64) & _TERM_BUCKETS - 1)


@dataclass(frozen=True)
class _CorpusStats:
    """Fixed-size corpus statistics. `holders` is the document frequency of each term bucket."""

    n_documents: int
    n_words: int
    n_bytes: int
    holders: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency of each term."""
        doc_freqs = self.holders[terms]
        return np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturation(self, lengths: np.ndarray) -> np.ndarray:
        """Return, per document length, the term frequency that gives half the maximum weight."""
        relative_length = lengths * (self.n_documents / max(self.n_words, 1))
        return _K1 * (1 - _B + _B * relative_length)


class _InvertedIndex:
    """An inverted index over seed queries that scores a document against all of them at once."""

    def __init__(self, queries: pa.Array, corpus_stats: _CorpusStats):
        self._corpus = corpus_stats
        self._n_seeds = len(queries)
        seeds, terms, _ = _unpack_terms(queries)
        posting_counts = np.bincount(terms, minlength=_TERM_BUCKETS)

        # Slot 0 is reserved for terms that appear in no seed.
        query_terms = np.flatnonzero(posting_counts)
        self._slots = np.zeros(_TERM_BUCKETS, np.int32)
        self._slots[query_terms] = np.arange(1, len(query_terms) + 1)
        self._sizes = np.r_[0, posting_counts[query_terms]]
        self._rarity = np.r_[0, corpus_stats.rarity(query_terms) / _WEIGHT_UNIT]

        postings = np.sort(terms << 32 | seeds).astype(np.uint16)
        buffers = map(pa.py_buffer, [np.r_[0, 2 * np.cumsum(self._sizes)], postings])
        self._postings = pa.Array.from_buffers(
            pa.large_binary(), len(query_terms) + 1, [None, *buffers]
        )
        self._max_dense = _DENSE_AT_ONCE // max(self._n_seeds, _SCORED_AT_ONCE)
        self._make_dense(query_terms[:0])

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a BM25 score matrix with one row per encoded document and one column per seed."""
        doc_indices, terms, counts = _unpack_terms(batch["terms"])
        counts[counts == _MAX_PACKED_COUNT] = _numbers(batch["counts"])
        slots = self._slots.take(terms).astype(np.int64)
        saturation = self._corpus.saturation(batch["n_words"].to_numpy()).take(
            doc_indices
        )
        weights = np.ceil(
            self._rarity.take(slots) * counts * (_K1 + 1) / (counts + saturation)
        )

        # Column 0 is reserved for terms that have no dense row.
        self._adapt(slots, len(batch))
        columns = self._columns.take(slots)
        dense = np.zeros((len(batch), len(self._common) + 1))
        dense.ravel()[doc_indices * dense.shape[1] + columns] = weights
        scores = dense[:, 1:] @ self._holders

        sparse = np.flatnonzero((columns == 0) & (slots > 0))
        self._add_postings(
            scores, doc_indices.take(sparse), slots.take(sparse), weights.take(sparse)
        )
        return scores

    def _adapt(self, slots: np.ndarray, n_docs: int) -> None:
        """Rebuild the dense rows only if the savings for these `slots` outweigh the setup cost."""
        pair_counts = np.bincount(slots, minlength=len(self._sizes)) * self._sizes
        reuse_cost = _DENSE_SHARE * self._n_seeds * n_docs
        rebuild_cost = _DENSE_SHARE * self._n_seeds * (n_docs + _DENSE_SETUP_TEXTS)
        dense_slots = np.flatnonzero(pair_counts >= rebuild_cost)
        dense_slots = dense_slots[
            np.argsort(-pair_counts[dense_slots])[: self._max_dense]
        ]
        if (pair_counts[dense_slots] - rebuild_cost).sum() > (
            pair_counts[self._common] - reuse_cost
        ).sum():
            self._make_dense(dense_slots)

    def _make_dense(self, slots: np.ndarray) -> None:
        self._common, self._columns = slots, np.zeros(len(self._sizes), np.uint16)
        self._columns[slots] = np.arange(1, len(slots) + 1)
        self._holders = np.zeros((len(slots), self._n_seeds))
        row_offsets = (np.arange(len(slots)) * self._n_seeds).repeat(
            self._sizes.take(slots)
        )
        self._holders.ravel()[row_offsets + self._seeds(slots, len(row_offsets))] = 1

    def _add_postings(
        self,
        scores: np.ndarray,
        doc_indices: np.ndarray,
        slots: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        # Scores for this many documents fit in the CPU cache and can be indexed with 16 bits.
        block_size = 0xFFFF // self._n_seeds
        row_offsets = (
            (np.arange(len(scores)) % block_size * self._n_seeds)
            .astype(np.uint16)
            .take(doc_indices)
        )
        sizes = self._sizes.take(slots)
        starts = np.cumsum(sizes).searchsorted(
            range(0, sizes.sum(), _POSTINGS_AT_ONCE), "right"
        )
        bounds = np.union1d(
            starts,
            doc_indices.searchsorted(range(0, len(scores) + block_size, block_size)),
        )
        for chunk in itertools.starmap(slice, itertools.pairwise(bounds)):
            flat_indices = row_offsets[chunk].repeat(sizes[chunk])
            flat_indices += self._seeds(slots[chunk], len(flat_indices))
            flat_scores = scores[
                doc_indices[chunk.start] // block_size * block_size :
            ].ravel()
            np.add.at(flat_scores, flat_indices, weights[chunk].repeat(sizes[chunk]))

    def _seeds(self, slots: np.ndarray, n_postings: int) -> np.ndarray:
        """Return the concatenated posting lists for `slots`, `n_postings` seed indices in total."""
        return np.frombuffer(
            self._postings.take(slots).buffers()[2], np.uint16, n_postings
        )


class _DocumentRef(NamedTuple):
    """A reference to a document, where `number` is its position in id order."""

    number: int
    doc_tokens: int
    n_bytes: int


class _UnplacedTexts:
    """Tracks the documents not yet placed, along with their count and total tokens and bytes."""

    def __init__(self, doc_metadata: DataFrame):
        self._listing = doc_metadata.select(*_DocumentRef._fields)
        totals = doc_metadata.agg(
            count("*"), F.sum("doc_tokens"), F.sum("n_bytes")
        ).first()
        self.n_texts, self.n_tokens, self.n_bytes = (total or 0 for total in totals)
        self.flags = np.ones(self.n_texts, bool)

    def __iter__(self) -> Iterator[_DocumentRef]:
        """Yield unplaced documents in `number` order, skipping any placed during iteration."""
        for start in range(0, len(self.flags), _TEXTS_AT_ONCE):
            end = start + _TEXTS_AT_ONCE
            if self.flags[start:end].any():
                rows = self._listing.filter(
                    col("number").between(start, end - 1)
                ).collect()
                yield from (
                    _DocumentRef(*row) for row in sorted(rows) if self.flags[row.number]
                )

    def remove(self, text: _DocumentRef) -> None:
        """Mark a document as placed and update the totals."""
        self.flags[text.number] = False
        self.n_texts -= 1
        self.n_tokens -= text.doc_tokens
        self.n_bytes -= text.n_bytes


class _BM25Search:
    """Exact, sharded BM25 search over the encoded documents that are still unplaced."""

    def __init__(
        self,
        encoded: DataFrame,
        doc_numbers: DataFrame,
        n_shards: int,
        unplaced: _UnplacedTexts,
        corpus_stats: PortableBroadcast,
    ):
        self._spark = encoded.sparkSession
        self._unused = unplaced
        self._corpus = corpus_stats
        n_cores = self._spark.sparkContext.defaultParallelism
        n_shards = min(
            n_shards, n_cores * (unplaced.n_bytes // (n_cores * _MAX_SHARD_BYTES) + 1)
        )
        # Match shuffle partitions to the shard count so the join and sharding share one shuffle.
        settings = {SHUFFLE_PARTITIONS_KEY: str(n_shards), SHUFFLE_CLEANUP_KEY: "true"}
        with session_settings(self._spark, _SMALL_BATCH_CONF | settings):
            encoded, doc_numbers = (
                df.repartition(n_shards, "row") for df in (encoded, doc_numbers)
            )
            # Documents with the same most frequent term (e.g. in one language) share dense rows.
            sort_keys = desc("commonest"), desc("n_words")
            shards = encoded.join(doc_numbers, "row").sortWithinPartitions(*sort_keys)
            self._shards = materialize(
                shards.select(*_DocumentRef._fields, "terms", "counts", "n_words")
            )
        self._n_shards = len(self._shards.inputFiles())
        self._n_bytes = unplaced.n_bytes
        self._max_seeds = _SEEDS_AT_ONCE

    def neighbours(
        self, runs: list[_SequenceRun]
    ) -> list[tuple[_SequenceRun, _DocumentRef]]:
        """Return the top unplaced documents for each run's open sequence, by run and then by rank.

        The first run gets at least one document. Each seed must have been either unplaced or a seed
        in the previous call.
        """
        unplaced = self._unused
        seeds = [run.open[0][0] for run in runs]
        within_budget = (
            np.cumsum([seed.n_bytes for seed in seeds]) <= _SEED_BYTES_AT_ONCE
        )
        runs = runs[: max(min(within_budget.sum(), self._max_seeds), _USUAL_RUNS)]
        capacities = [(run.room, run.bytes_left) for run in runs]
        # Seeds may compete for the same documents, so each fetches more than would fill all windows.
        mean_length = unplaced.n_tokens / unplaced.n_texts
        n_candidates = 4 * int(sum(run.room for run in runs) / mean_length + len(runs))
        depth = (
            min(n_candidates, _CANDIDATES_AT_ONCE // len(runs)) // self._n_shards + 1
        )
        live_bytes = unplaced.n_bytes + sum(seed.n_bytes for seed in seeds)
        seed_numbers = [seed.number for seed in seeds]
        with session_settings(self._spark, _SHARD_READ_CONF):
            if 2 * live_bytes <= self._n_bytes:
                self._drop_used(seed_numbers)
                self._n_bytes = live_bytes
            selected = self._ask(seed_numbers[: len(runs)], capacities, depth)
        # If most windows stay unfilled (e.g. with duplicate documents), the next pass queries fewer
        # seeds and fetches more candidates for each.
        added_tokens = np.bincount(
            [row.seed for row in selected], [row.doc_tokens for row in selected]
        )
        self._max_seeds = 2 * sum(
            tokens >= run.room for tokens, run in zip(added_tokens, runs)
        )
        return [
            (runs[seed], _DocumentRef(*doc_fields)) for seed, *doc_fields in selected
        ]

    def close(self) -> None:
        """Delete the shards materialized by this search."""
        release(self._shards)

    def _drop_used(self, seed_numbers: list[int]) -> None:
        keep_mask = self._unused.flags.copy()
        keep_mask[seed_numbers] = True
        keep_bitmap = PortableBroadcast(self._spark, np.packbits(keep_mask))

        def filter_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _filter_by_bitmap(batches, keep_bitmap.value)

        shards = materialize(self._shards.mapInArrow(filter_shard, self._shards.schema))
        keep_bitmap.release()
        release(self._shards)
        self._shards = shards

    def _ask(
        self, seed_numbers: list[int], capacities: list[tuple[int, int]], depth: int
    ) -> list:
        """Return (seed index, document) rows selected from each shard's top `depth` per seed."""
        seed_docs = self._shards.filter(
            f"number IN ({', '.join(map(str, seed_numbers))})"
        )
        terms = dict(seed_docs.select("number", "terms").collect())
        corpus_stats = self._corpus
        queries = pa.array([terms[number] for number in seed_numbers], pa.binary())
        query_broadcast = PortableBroadcast(
            self._spark, (queries, np.packbits(self._unused.flags), {})
        )

        def search_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, unplaced_bitmap, cache = query_broadcast.value
            # Cache the index so each worker builds it once for all the shards it searches.
            index = cache["index"] = cache.get("index") or _InvertedIndex(
                queries, corpus_stats.value
            )
            top_k, docs = _TopK(len(queries), depth), []
            for batch in _slice_for_scoring(
                _filter_by_bitmap(batches, unplaced_bitmap), len(queries)
            ):
                top_k.add(index.scores(batch), batch["number"].to_numpy())
                docs.append(
                    np.column_stack(
                        [batch[name].to_numpy() for name in _DocumentRef._fields]
                    )
                )
            if docs:
                keys, docs = top_k.keys(), np.vstack(docs)
                candidates = docs[
                    np.isin(docs[:, 0], ~keys & _LOW_32_MASK, kind="table")
                ]
                columns = [
                    [keys.tobytes()],
                    [candidates.tobytes()],
                    [len(docs) > depth],
                ]
                yield pa.record_batch(columns, ["keys", "texts", "has_more"])

        def merge_results(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_results = [row for batch in batches for row in batch.to_pylist()]
            selected = np.array(list(_select_texts(shard_results, capacities)))
            yield pa.record_batch(list(selected.T), ["seed", *_DocumentRef._fields])

        # The results of a pass hold about `_CANDIDATES_AT_ONCE` keys, regardless of corpus size.
        shard_results = self._shards.mapInArrow(
            search_shard, "keys binary, texts binary, has_more boolean"
        )
        schema = "seed long, number long, doc_tokens long, n_bytes long"
        selected = (
            shard_results.repartition(1).mapInArrow(merge_results, schema).collect()
        )
        query_broadcast.release()
        return selected


class _TopK:
    """Tracks each seed's top `depth` sort keys: the score, then the bit-inverted document number."""

    def __init__(self, n_seeds: int, depth: int):
        self._floors = np.zeros(n_seeds, np.int32)
        self._depth = depth
        self._seeds, self._keys = [], []

    def add(self, scores: np.ndarray, doc_numbers: np.ndarray) -> None:
        """Add candidate documents, each with one row of `scores`."""
        scores = scores.astype(np.float32).view(np.int32)
        flat_indices = np.flatnonzero(scores >= self._floors)
        doc_indices = flat_indices // len(self._floors)
        self._seeds.append(
            (flat_indices - doc_indices * len(self._floors)).astype(np.uint16)
        )
        self._keys.append(
            scores.take(flat_indices).astype(np.int64) << 32
            | (~doc_numbers & _LOW_32_MASK)[doc_indices]
        )
        if sum(map(len, self._keys)) >= 2 * self._depth * len(self._floors):
            self._floors = (self.keys().min(axis=1) >> 32).astype(np.int32)

    def keys(self) -> np.ndarray:
        """Return one unsorted row of top keys per seed, discarding all other keys."""
        seeds = np.concatenate(self._seeds)
        keys = np.concatenate(self._keys)
        # Free the buffered chunks before the sort allocates more copies.
        self._seeds, self._keys = [], []
        keys = keys.take(np.argsort(seeds, kind="stable"))
        counts = np.bincount(seeds)
        depth = min(self._depth, counts.min())
        rows = np.split(keys, np.cumsum(counts)[:-1])
        top_keys = np.array([np.partition(row, -depth)[-depth:].copy() for row in rows])
        self._seeds = [np.arange(len(top_keys), dtype=np.uint16).repeat(depth)]
        self._keys = [top_keys.ravel()]
        return top_keys


class _LayoutWriter:
    """A buffered writer that records each piece's placement in a shared scratch table."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "layout")
        self._held = array("q")

    def add(self, *piece: int) -> None:
        """Append a row of `_LAYOUT_COLUMNS`."""
        if len(self._held) >= _PIECES_AT_ONCE * len(piece):
            self._write()
        self._held.extend(piece)

    def finish(self) -> DataFrame:
        """Flush the buffer and return the complete layout."""
        self._write()
        return self._spark.read.parquet(self._path)

    def _write(self) -> None:
        columns = np.array(self._held, np.int64).reshape(-1, len(_LAYOUT_COLUMNS)).T
        df = self._spark.createDataFrame(pa.table(list(columns), _LAYOUT_COLUMNS))
        df.coalesce(1).write.mode("append").parquet(self._path)
        self._held = array("q")


class _SequenceRun:
    """A run of consecutive sequences. `open` holds the current one's (text, start, length) pieces."""

    def __init__(
        self,
        layout_writer: _LayoutWriter,
        run_ids: Iterator[int],
        window: int,
        max_bytes: int,
    ):
        self._layout = layout_writer
        self._numbers = run_ids
        self._window, self._max_bytes = window, max_bytes
        self.open, self.room = [], window
        self._begin()

    def add(self, text: _DocumentRef, start: int, length: int) -> None:
        """Append a range of a document's tokens, splitting it across sequences as needed."""
        end = start + length
        while start < end:
            piece_length = min(self.room, end - start)
            self.open.append((text, start, piece_length))
            start, self.room = start + piece_length, self.room - piece_length
            if not self.room:
                self.end_sequence()
        self.bytes_left -= text.n_bytes * length // text.doc_tokens
        if self.bytes_left <= 0:
            self.end_sequence()
            self._begin()

    def end_sequence(self) -> None:
        """Write the open pieces with their sequence id and offsets, then start a new sequence."""
        offset = 0
        for doc, start, length in self.open:
            self._layout.add(doc.number, start, length, self._sequence, offset)
            offset += length
        self.open, self.room, self._sequence = [], self._window, self._sequence + 1

    def _begin(self) -> None:
        self._sequence, self.bytes_left = (
            next(self._numbers) << _SEQUENCE_BITS,
            self._max_bytes,
        )


def _fill_windows(
    search: _BM25Search,
    unplaced: _UnplacedTexts,
    layout_writer: _LayoutWriter,
    window: int,
    run_bytes: int,
) -> DataFrame:
    """Place all documents into sequences and return the complete layout."""
    run_ids = itertools.count()
    seed_iter = iter(unplaced)
    n_windows = unplaced.n_tokens // window
    max_runs = np.clip(n_windows // _MANY_WINDOWS, _USUAL_RUNS, _SEEDS_AT_ONCE)
    n_runs = np.clip(n_windows // _WINDOWS_PER_RUN, 1, max_runs)
    runs = [
        _SequenceRun(layout_writer, run_ids, window, run_bytes) for _ in range(n_runs)
    ]

    def place_document(run: _SequenceRun, text: _DocumentRef) -> None:
        unplaced.remove(text)
        run.add(text, 0, text.doc_tokens)

    while True:
        for run in runs:
            while not run.open and (seed := next(seed_iter, None)) is not None:
                place_document(run, seed)
        if not unplaced.n_texts:
            break
        for run, doc in search.neighbours(runs):
            place_document(run, doc)

    # No documents remain, so merge the partially filled windows into the first run.
    for run in runs[1:]:
        for piece in run.open:
            runs[0].add(*piece)
    runs[0].end_sequence()
    return layout_writer.finish()


def _select_texts(
    shard_results: list[dict], capacities: list[tuple[int, int]]
) -> Iterator[tuple[int, ...]]:
    """Greedily assign each seed its top available documents until its token or byte budget is spent."""
    shard_keys = [
        np.frombuffer(result["keys"], np.int64).reshape(len(capacities), -1)
        for result in shard_results
    ]
    # The ranking is uncertain below a truncated shard's lowest key: an omitted document may be next.
    thresholds = np.zeros(len(capacities), np.int64)
    for result, keys in zip(shard_results, shard_keys, strict=True):
        if result["has_more"]:
            thresholds = np.maximum(thresholds, keys.min(axis=1))
    docs = np.frombuffer(
        b"".join(result["texts"] for result in shard_results), np.int64
    )
    docs = docs.reshape(-1, len(_DocumentRef._fields))
    doc_numbers, token_counts, byte_sizes = docs[np.argsort(docs[:, 0])].T.copy()
    is_available = np.ones(doc_numbers[-1] + 1, bool)
    for seed, (keys, (tokens_left, bytes_left)) in enumerate(
        zip(np.hstack(shard_keys), capacities, strict=True)
    ):
        ranked = ~np.sort(keys[keys >= thresholds[seed]])[::-1] & _LOW_32_MASK
        for number in ranked[is_available[ranked]]:
            is_available[number], idx = False, doc_numbers.searchsorted(number)
            yield seed, number, token_counts[idx], byte_sizes[idx]
            tokens_left = tokens_left - int(token_counts[idx])
            bytes_left = bytes_left - int(byte_sizes[idx])
            if tokens_left <= 0 or bytes_left <= 0:
                break


def _filter_by_bitmap(
    batches: Iterable[pa.RecordBatch], bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Filter each batch to the documents whose `number` is set in the packed `bitmap`."""
    for batch in batches:
        doc_numbers = batch["number"].to_numpy()
        yield batch.filter(bitmap[doc_numbers >> 3] & (128 >> (doc_numbers & 7)) > 0)


def _slice_for_scoring(
    batches: Iterable[pa.RecordBatch], n_seeds: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by both term and row count, since even an empty document has a score per seed."""
    max_rows = min(_SCORED_AT_ONCE, _SCORES_AT_ONCE // n_seeds)
    for batch in slice_batches(batches, "terms", 4 * _TERMS_AT_ONCE):
        for rows in np.array_split(
            np.arange(len(batch)), (len(batch) - 1) // max_rows + 1
        ):
            yield batch.slice(rows[0], len(rows))


def _number_texts(encoded: DataFrame) -> DataFrame:
    """Return each document's `row`, sizes and consecutive zero-based `number` in id order."""
    ordered = encoded.orderBy(asc_nulls_last("doc_id"), "variant", "row")
    monotonic_id = monotonically_increasing_id().alias("place")
    indexed = _materialize_compressed(
        ordered.select("row", "doc_tokens", "n_bytes").select("*", monotonic_id)
    )
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    partition_counts = dict(indexed.groupBy(partition_id).count().collect())
    preceding_counts = [
        partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))
    ]
    offset = lit(list(itertools.accumulate(preceding_counts, initial=0)))[partition_id]
    return indexed.withColumn("number", offset + col("place") % (1 << _ROW_BITS)).drop(
        "place"
    )


def _compute_corpus_stats(texts: DataFrame) -> _CorpusStats:
    bounds = np.cumsum([3, _TERM_BUCKETS])

    def compute_partition_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(bounds[-1], np.int64)
        totals, doc_freqs = np.split(counters, bounds[:-1])
        for batch in slice_batches(batches):
            hashed_terms = _HashedTerms(batch["text"])
            totals += [
                len(batch),
                hashed_terms.lengths.sum(),
                _effective_byte_sizes(batch["text"]).sum(),
            ]
            doc_freqs += np.bincount(hashed_terms.counts()[1], minlength=_TERM_BUCKETS)
        nonzero = np.flatnonzero(counters)
        yield pa.record_batch({"cell": nonzero, "value": counters[nonzero]})

    partial_sums = texts.select("text").mapInArrow(
        compute_partition_stats, "cell long, value long"
    )
    with session_settings(texts.sparkSession, _SMALL_BATCH_CONF):
        sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    counters = np.zeros(bounds[-1], np.int64)
    counters[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    totals, doc_freqs = np.split(counters, bounds[:-1])
    return _CorpusStats(*totals.tolist(), doc_freqs)


def _encode_batch(
    batch: pa.RecordBatch, encoder: Encoder, separator_id: int
) -> pa.RecordBatch:
    ids, lengths = encoder.encode(batch["text"])
    hashed_terms = _HashedTerms(batch["text"])
    doc_indices, terms, counts = hashed_terms.counts()
    n_terms = np.bincount(doc_indices, minlength=len(batch))
    is_overflow = counts >= _MAX_PACKED_COUNT
    top_terms = np.zeros(len(batch), np.int64)
    np.maximum.at(top_terms, doc_indices, counts << _TERM_BITS | terms)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "variant": hash_strings(batch["text"]).view(np.int64),
            "n_bytes": _effective_byte_sizes(batch["text"]),
            "doc_tokens": lengths.astype(np.int64) + 1,
            "ids": _pack_uint32_rows(
                np.insert(ids, np.cumsum(lengths), separator_id), lengths + 1
            ),
            "terms": _pack_uint32_rows(
                np.minimum(counts, _MAX_PACKED_COUNT) << _TERM_BITS | terms, n_terms
            ),
            "counts": _pack_uint32_rows(
                counts[is_overflow],
                np.bincount(doc_indices[is_overflow], minlength=len(batch)),
            ),
            "n_words": hashed_terms.lengths,
            "commonest": top_terms & _TERM_BUCKETS - 1,
        }
    )


def _materialize_compressed(rows: DataFrame) -> DataFrame:
    with session_settings(rows.sparkSession, _SMALL_BATCH_CONF | _COMPACT_STORAGE_CONF):
        return materialize(rows)


def _effective_byte_sizes(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.binary_length(texts).to_numpy(), _MIN_DOCUMENT_BYTES).astype(
        np.int32
    )


def _pack_uint32_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into rows of the given `lengths`, serialized as little-endian uint32."""
    rows = np.split(values.astype("<u4"), np.cumsum(lengths)[:-1])
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpack_terms(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each packed term's row index, bucket and count (capped at `_MAX_PACKED_COUNT`)."""
    row_indices = np.repeat(
        np.arange(len(rows)), pc.binary_length(rows).to_numpy() // 4
    )
    terms = _numbers(rows)
    return (
        row_indices,
        (terms & _TERM_BUCKETS - 1).astype(np.int64),
        (terms >> _TERM_BITS).astype(float),
    )


def _numbers(rows: pa.Array, dtype: type | str = "<u4") -> np.ndarray:
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    return np.frombuffer(data[bounds[0] : bounds[-1]], dtype)
