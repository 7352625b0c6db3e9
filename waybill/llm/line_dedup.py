"""Remove boilerplate lines, tracking line counts across batches in levelled sorted runs.

A run is a Parquet table of line hashes and their document frequencies, bucketed and sorted by
hash. All runs use the same bucketing, so sort-merge joins against them shuffle only the incoming
batch. A stored hash is reshuffled only when its run is compacted into the next level.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    isnotnull,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from waybill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    key_columns,
    encode_utf8,
    join_results,
)
from waybill.llm.tasks import slice_batches
from waybill.session import (
    materialize,
    new_scratch_path,
    release,
    session_settings,
    get_shuffle_partitions,
)
from waybill.sources.files import Folder

_RUN_NAME_PATTERN = re.compile(r"level(\d+)-batches(\d+)-(\d+)")
# Spark 4.1 treats a union of bucketed scans as bucketed, but does not align their buckets.
_UNION_SHUFFLE_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def remove_common_lines(
    documents: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 5
) -> DataFrame:
    """Add `lines`, a struct of `n_lines`, `n_dropped` and the `kept` lines joined by line feeds.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least `min_chars` code points and occurs in at least
    `min_documents` documents, every occurrence is removed. The whole corpus is added to a new index
    in `batches` batches before cleaning starts, so the result does not depend on the batch count.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    Rows with the same id and text count as one document. Invalid UTF-8 is replaced with U+FFFD.
    Empty input returns an empty result.
    """
    spark = documents.sparkSession
    lines = materialize(_hash_lines(documents, min_chars))
    batch_col = pmod(xxhash64(*KEY), lit(batches))
    with IncrementalLineIndex(
        spark, new_scratch_path(spark, "line-runs"), min_documents, min_chars
    ) as index:
        for batch_id in range(batches):
            index.add_lines(lines.filter(batch_col == batch_id), batch_id)
        cleaned = index.clean_lines(documents, lines)
    release(lines)
    return cleaned


@dataclass(frozen=True)
class Run:
    """A sorted run of line counts for batches `first` through `last`, compacted `level` times."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"level{self.level}-batches{self.first}-{self.last}"

    def replaces(self, other: Run) -> bool:
        """Return whether `other` was compacted into this run."""
        return self.level > other.level and self.first <= other.first <= self.last


class IncrementalLineIndex:
    """An incremental index of line counts, persisted under `path` across sessions.

    Each batch adds a run at level 0, and `fan_in` runs at one level are compacted into one at the
    next, so the number of runs to join grows logarithmically with the number of batches. A run is
    committed by an atomic rename and supersedes its inputs, so a failure at any point neither loses
    nor duplicates counts. Only one writer at a time is supported. Use it as a context manager, which
    on exit drops the catalog tables that expose the bucketing to Spark.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        min_chars: int = 1,
        fan_in: int = 4,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._min_documents = min_documents
        self._min_chars = min_chars
        self._fan_in = fan_in
        self._written: set[Run] = set()
        self._tables: dict[str, str] = {}
        rule = f"documents{min_documents}-chars{min_chars}"
        layout_dir = Folder(spark, self._folder.child("layout"))
        stored_layout = layout_dir.remember(
            lambda: f"{rule}-buckets{get_shuffle_partitions(spark)}"
        )
        stored_rule, _, n_buckets = stored_layout.partition("-buckets")
        if stored_rule != rule:
            raise ValueError(
                f"The runs under {path} were counted for {stored_rule}, not {rule}"
            )
        self._buckets = int(n_buckets)

    def __enter__(self) -> IncrementalLineIndex:
        return self

    def __exit__(self, *_) -> None:
        for name in list(self._tables):
            self._forget(name)

    def ingest(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch and clean it like `remove_common_lines`, using all batches seen so far.

        Batch ids must increase. A replayed batch is cleaned again but not recounted.
        """
        lines = materialize(_hash_lines(documents, self._min_chars))
        self.add_lines(lines, batch_id)
        cleaned = self.clean_lines(documents, lines)
        release(lines)
        return cleaned

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        matches = filter(None, map(_RUN_NAME_PATTERN.fullmatch, self._folder.names()))
        all_runs = [Run(*map(int, match.groups())) for match in matches]
        active_runs = [
            run
            for run in all_runs
            if not any(other.replaces(run) for other in all_runs)
        ]
        return sorted(active_runs, key=lambda run: run.first)

    def add_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Write a run for a batch's hashed lines, then compact any full levels."""
        if batch_id < 0:
            raise ValueError("Batch numbers start at 0")
        if all(run.last < batch_id for run in self.runs()):
            hash_doc_pairs = (
                lines.filter(isnotnull("hash")).select("hash", *KEY).distinct()
            )
            counts = materialize(
                hash_doc_pairs.groupBy("hash").agg(count("*").alias("documents"))
            )
            self._write(Run(0, batch_id, batch_id), self.without_common(counts))
            release(counts)
        while runs_to_compact := self._full_level():
            self._compact(runs_to_compact)

    def without_common(self, counts: DataFrame) -> DataFrame:
        """Drop from a batch's `counts` the hashes that already reach `min_documents` in any run."""
        counts = counts.repartition(self._buckets, "hash")
        for run in self.runs():
            common_hashes = self._read(run).filter(
                col("documents") >= self._min_documents
            )
            counts = counts.join(common_hashes.hint("merge"), "hash", "left_anti")
        return counts

    def clean_lines(self, documents: DataFrame, lines: DataFrame) -> DataFrame:
        """Rebuild `documents` from their hashed `lines`, dropping lines common in the index."""
        # Materialize without bucketing so adaptive query execution can split a skewed join key.
        common_hashes = materialize(self._common_among(lines))
        retained_lines = materialize(
            lines.join(common_hashes.hint("merge"), "hash", "left_anti")
            .groupBy(*KEY)
            .agg(sort_array(flatten(collect_set("numbers"))).alias("lines"))
        )
        release(common_hashes)

        @arrow_udf("n_lines long, n_dropped long, kept string")
        def rebuild(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
            return _rebuild_texts(texts, line_numbers)

        return join_results(documents, retained_lines).withColumn(
            "lines", rebuild(encode_utf8(), "lines")
        )

    def _full_level(self) -> list[Run]:
        runs = self.runs()
        levels = (
            [run for run in runs if run.level == current.level]
            for current in reversed(runs)
        )
        return next((level for level in levels if len(level) >= self._fan_in), [])

    def _common_among(self, lines: DataFrame) -> DataFrame:
        hashes = lines.select("hash").distinct().repartition(self._buckets, "hash")
        totals = hashes.withColumn("total", lit(0))
        for run in self.runs():
            total = (col("total") + coalesce("documents", lit(0))).alias("total")
            joined = totals.join(self._read(run).hint("merge"), "hash", "left")
            totals = joined.select("hash", total)
        return totals.filter(col("total") >= self._min_documents).select("hash")

    def _compact(self, runs: Sequence[Run]) -> None:
        unioned = reduce(DataFrame.union, map(self._read, runs))
        counts = unioned.groupBy("hash").agg(F.sum("documents").alias("documents"))
        compacted_run = Run(runs[0].level + 1, runs[0].first, runs[-1].last)
        with session_settings(self._spark, _UNION_SHUFFLE_CONF):
            self._write(compacted_run, counts.repartition(self._buckets, "hash"))
        for run in self._written.intersection(runs):
            self._forget(run.name)
            self._folder.remove(run.name)

    def _read(self, run: Run) -> DataFrame:
        return self._spark.table(self._table(run.name))

    def _write(self, run: Run, counts: DataFrame) -> None:
        staging_dir = f"draft-{uuid.uuid4().hex}"
        self._folder.make(staging_dir)
        counts.write.insertInto(self._table(staging_dir))
        self._forget(staging_dir)
        self._folder.rename(staging_dir, run.name)
        self._written.add(run)

    def _table(self, name: str) -> str:
        """Register a subdirectory as an external bucketed table if needed; return the table name."""
        if name not in self._tables:
            self._tables[name] = f"line_run_{uuid.uuid4().hex}"
            location = (
                self._folder.child(name).replace("\\", "\\\\").replace("'", "\\'")
            )
            self._spark.sql(
                f"CREATE TABLE {self._tables[name]} (hash BINARY, documents BIGINT) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
        return self._tables[name]

    def _forget(self, name: str) -> None:
        self._spark.sql(f"DROP TABLE {self._tables.pop(name)}")


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit `hash` (null if too short) and line `numbers` per document and line key."""

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            row_indices, hashes, line_numbers = [], [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                lines_by_hash = _group_lines_by_hash(text, min_chars)
                row_indices += [row_index] * len(lines_by_hash)
                hashes += lines_by_hash
                line_numbers += lines_by_hash.values()
            result = batch.select(KEY).take(row_indices)
            result = result.append_column("hash", pa.array(hashes, pa.binary()))
            yield result.append_column(
                "numbers", pa.array(line_numbers, pa.list_(pa.int32()))
            )

    texts = documents.select(*key_columns(), encode_utf8().alias("text"))
    return texts.mapInArrow(
        hash_partition, f"{KEY_SCHEMA}, hash binary, numbers array<int>"
    )


def _group_lines_by_hash(text: bytes, min_chars: int) -> dict[bytes | None, list[int]]:
    lines_by_hash = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        is_long_enough = (
            len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
        )
        lines_by_hash.setdefault(
            xxhash.xxh3_128_digest(key) if is_long_enough else None, []
        ).append(line_number)
    return lines_by_hash


def _rebuild_texts(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
    results = []
    for text, retained_numbers in zip(texts, line_numbers.to_pylist(), strict=True):
        lines = text.as_py().split(b"\n")
        retained_lines = [lines[line_number] for line_number in retained_numbers or ()]
        cleaned_text = b"\n".join(retained_lines).decode(errors="replace")
        results.append((len(lines), len(lines) - len(retained_lines), cleaned_text))
    fields = {"n_lines": pa.int64(), "n_dropped": pa.int64(), "kept": pa.string()}
    return pa.array(results, pa.struct(fields))
