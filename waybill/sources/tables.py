"""Parquet result tables with atomic, idempotent writes.

Spark's `overwrite` mode deletes before it writes, and its `append` mode duplicates a retried batch.
Each write is therefore staged in a hidden directory, then renamed to `<version>-<part>-<batch>`.
Replacing starts a new version, appending adds a part to the current one, and a batch already
committed to that version is skipped. Readers scan the parts of the latest version.

Append-only streams bypass this commit protocol. Spark's built-in Parquet sink writes their rows to
`_streamed`, partitioned by the table version they append to.

Like a streaming checkpoint, a table requires storage with atomic renames and one writer at a time.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from waybill.operators.joins import join_null_safe
from waybill.schema import LONG, RESULT_TABLE_SCHEMAS, columns
from waybill.session import new_scratch_path, create_empty_df, session_settings
from waybill.sources.files import Folder

# At this many parts, an upsert compacts the newer ones into one to bound read amplification.
MAX_UPSERT_PARTS = 16
# A part qualifies for compaction if it is at most this many times the total size of later parts.
_COMPACTION_RATIO = 2

_COMMIT_NAME = re.compile(r"(\d+)-(\d+)(?:from(\d+))?-([\w.-]+)")
_VERSION_COLUMN = "table_version"
# Spark sorts the rows of a partitioned write unless it allows more open writers than it needs.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class Commit(NamedTuple):
    """A committed write covering parts `first_part` through `part`."""

    version: int
    part: int
    first_part: int
    batch: str

    @property
    def name(self) -> str:
        compaction_suffix = (
            f"from{self.first_part}" if self.first_part < self.part else ""
        )
        return f"{self.version:09d}-{self.part:09d}{compaction_suffix}-{self.batch}"

    def holds_only(self, batch: str | None) -> bool:
        """Return whether this commit contains only `batch`, with no compacted earlier parts."""
        return self.batch == batch and self.first_part == self.part

    def hides(self, other: Commit) -> bool:
        """Return whether this commit supersedes `other` through compaction or a newer version."""
        is_compacted = (
            self.version == other.version and self.first_part <= other.part < self.part
        )
        return is_compacted or self.version > other.version


class StagedWrite(NamedTuple):
    """Rows staged in a hidden `folder` of their table, ready to be committed by a rename."""

    folder: str


class _Snapshot:
    """The current version's active `parts` and the names of the `batches` they contain."""

    def __init__(self, commits: Sequence[Commit]):
        self.number = 0
        self.parts = []
        self.batches = set()
        for commit in commits:
            self.add(commit)

    def add(self, commit: Commit) -> list[Commit]:
        """Apply the next commit and return the parts it supersedes."""
        if commit.version > self.number:
            self.number, self.batches = commit.version, set()
        superseded = []
        while self.parts and commit.hides(self.parts[-1]):
            superseded.append(self.parts.pop())
        self.parts.append(commit)
        self.batches.add(commit.batch)
        return superseded


class Table:
    """A versioned Parquet table with an explicit schema.

    If `key` is set, rows in a later part replace all earlier rows with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._folder = Folder(spark, path)
        self._streamed = Folder(spark, self._folder.child("_streamed"))
        self._held: _Snapshot | None = None
        self._written: set[Commit] = set()
        self._hidden_at: dict[Commit, float] = {}

    def commits(self) -> list[Commit]:
        """List commits, oldest first. Raise `OSError` for any other non-hidden entry."""
        commits = []
        for name in self._folder.names():
            match = _COMMIT_NAME.fullmatch(name)
            if not match:
                raise OSError(
                    f"{self._folder.path} is not a result table: it holds {name!r}"
                )
            version, part, first_part, batch = match.groups()
            commits.append(
                Commit(int(version), int(part), int(first_part or part), batch)
            )
        return commits

    def hold(self) -> None:
        """Cache the snapshot to avoid relisting. This instance must then be the only writer."""
        self._held = _Snapshot(self.commits())

    def exists(self) -> bool:
        """Return whether the table has any commits or streamed files."""
        return bool(self._current().parts or self.read().inputFiles())

    def has_batch(self, batch: str) -> bool:
        """Return whether `batch` has been committed to the current version."""
        return batch in self._current().batches

    def version(self) -> int:
        """Return the current version number, which only `replace` increments."""
        return self._current().number

    def edition(self) -> str:
        """Return an ID that changes when consumers must reprocess the table, as after a rebuild."""
        return f"{self.version()}.{len(self._streamed.names())}"

    def read(
        self, where: Column | None = None, skip_batch: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, isolated from later writes. A missing table reads as empty.

        `where` is an optional predicate on key columns that is pushed down to every part. Rows
        written by `skip_batch` are excluded unless they have been compacted with other parts.
        """
        snapshot = self._current()
        parts = [
            commit.name
            for commit in snapshot.parts
            if not commit.holds_only(skip_batch)
        ]
        if self._key or self._partition_by:
            scans = [self._scan(part) for part in parts]
        else:
            scans = [self._scan(*parts)] if parts else []
            scans += self._streamed_rows(self.spark.read, snapshot.number)
        if not scans:
            return create_empty_df(self.spark, self.schema)
        return self._combined(
            [scan if where is None else scan.filter(where) for scan in scans]
        )

    def read_stream(self, only_streamed: bool = False, **options: str) -> DataFrame:
        """Stream the current version's existing rows and subsequent appends.

        Upserted tables cannot be streamed, because compacted rows would be read as new rows.
        """
        version = self.version()
        reader = self.spark.readStream.options(**options)
        sources = self._streamed_rows(reader, version)
        if not only_streamed:
            parts_glob = self._folder.child(f"{version:09d}-*")
            sources.append(reader.schema(self.schema).parquet(parts_glob))
        return reduce(DataFrame.union, sources)

    def write_stream(self, df: DataFrame, sink_id: str) -> DataStreamWriter:
        """Return an exactly-once append writer. Each checkpoint needs its own `sink_id`."""
        versioned_df = df.select(
            *self.schema.names, lit(self.version()).alias(_VERSION_COLUMN)
        )
        writer = versioned_df.writeStream.format("parquet").partitionBy(_VERSION_COLUMN)
        return writer.option("path", self._streamed.child(sink_id))

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append `rows`, unless `batch` is already committed."""
        snapshot = self._current()
        part = snapshot.parts[-1].part + 1 if snapshot.parts else 0
        self._commit(
            rows,
            snapshot,
            Commit(snapshot.number, part, part, batch or uuid.uuid4().hex),
        )

    def replace(
        self,
        rows: DataFrame | StagedWrite,
        batch: str | None = None,
        store_empty: bool = False,
    ) -> None:
        """Overwrite the table with `rows`. Empty input is a no-op unless `store_empty` is set."""
        snapshot = self._current()
        version = snapshot.number + bool(snapshot.parts or self._streamed.names())
        self._commit(
            rows,
            snapshot,
            Commit(version, 0, 0, batch or uuid.uuid4().hex),
            store_empty,
        )

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Upsert `rows` by key, or append them if the table has no key.

        Only the changes are written, with periodic compaction of the preceding small parts. A
        large part is rewritten once later changes reach half its size.
        """
        snapshot = self._current()
        if len(snapshot.parts) < MAX_UPSERT_PARTS:
            self.append(rows, batch)
            return
        sizes = [self._folder.size(commit.name) for commit in snapshot.parts]
        eligible = [
            i
            for i, size in enumerate(sizes)
            if size <= _COMPACTION_RATIO * sum(sizes[i + 1 :])
        ]
        to_compact = snapshot.parts[min([*eligible, len(sizes) - 2]) :]
        first_part = to_compact[0].first_part
        last_part = to_compact[-1].part
        commit = Commit(
            snapshot.number, last_part + 1, first_part, batch or uuid.uuid4().hex
        )
        parts = [
            *(self._scan(part.name) for part in to_compact),
            rows.select(self.schema.names),
        ]
        self._commit(self._combined(parts), snapshot, commit)

    @contextmanager
    def split(
        self, rows: DataFrame, predicate: Column
    ) -> Iterator[tuple[DataFrame, StagedWrite]]:
        """Write `rows` once, then yield those matching `predicate` and a staged write of the rest.

        Both are valid only inside the `with` block. The table is unchanged until the staged write
        is passed to `replace`; columns outside its schema then remain in the files, unread.
        """
        staging_dir = _new_staging_path()
        matched_dir = f"{staging_dir}/leaves=true"
        unmatched_dir = f"{staging_dir}/leaves=false"
        flagged_df = rows.withColumn("leaves", coalesce(predicate, lit(False)))
        writer = flagged_df.write.partitionBy("leaves", *self._partition_by)
        try:
            with session_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
                writer.parquet(self._folder.child(staging_dir))
            # Spark does not create a directory for an empty partition.
            self._folder.make(matched_dir)
            self._folder.make(unmatched_dir)
            reader = self.spark.read.schema(rows.schema)
            yield reader.parquet(self._folder.child(matched_dir)), StagedWrite(
                unmatched_dir
            )
        finally:
            self._folder.remove(staging_dir)

    def expire_versions(self, grace_seconds: float) -> None:
        """Delete parts that this instance wrote and then superseded at least `grace_seconds` ago.

        The grace period lets in-flight reads finish. Parts from earlier runs are never deleted.
        """
        cutoff = time.monotonic() - grace_seconds
        for commit in [
            commit for commit, ts in self._hidden_at.items() if ts <= cutoff
        ]:
            self._folder.remove(commit.name)
            self._written.remove(commit)
            del self._hidden_at[commit]

    def _current(self) -> _Snapshot:
        return self._held or _Snapshot(self.commits())

    def _scan(self, *subdirs: str) -> DataFrame:
        paths = map(self._folder.child, subdirs)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def _streamed_rows(
        self, reader: DataFrameReader | DataStreamReader, version: int
    ) -> list[DataFrame]:
        versioned_schema = StructType(
            [*self.schema, *columns(**{_VERSION_COLUMN: LONG})]
        )
        return [
            reader.schema(versioned_schema)
            .parquet(self._streamed.child(sink_id))
            .filter(col(_VERSION_COLUMN) == version)
            .select(self.schema.names)
            for sink_id in self._streamed.names()
        ]

    def _combined(self, parts: list[DataFrame]) -> DataFrame:
        """Merge parts. Only the deltas are aggregated by key; the large base is anti-joined."""
        base_df, *deltas = parts
        if not (self._key and deltas):
            return reduce(DataFrame.union, parts)
        indexed_deltas = [
            part.withColumn("_part", lit(i)) for i, part in enumerate(deltas)
        ]
        changes_df = reduce(DataFrame.union, indexed_deltas)
        latest_df = changes_df.groupBy(self._key).agg(F.max("_part").alias("_part"))
        unchanged_df = join_null_safe(
            base_df, latest_df.drop("_part"), self._key, "left_anti"
        )
        if len(deltas) > 1:
            changes_df = join_null_safe(
                changes_df, latest_df, [*self._key, "_part"], "left_semi"
            )
        return unchanged_df.union(changes_df.drop("_part"))

    def _commit(
        self,
        rows: DataFrame | StagedWrite,
        snapshot: _Snapshot,
        commit: Commit,
        store_empty: bool = False,
    ) -> None:
        if commit.batch in snapshot.batches:
            return
        if not _COMMIT_NAME.fullmatch(commit.name):
            raise ValueError(
                f"Batch name {commit.batch!r} may hold only letters, digits and _.-"
            )

        staging_dir = (
            rows.folder if isinstance(rows, StagedWrite) else _new_staging_path()
        )
        try:
            if not isinstance(rows, StagedWrite):
                writer = rows.select(self.schema.names).write.partitionBy(
                    self._partition_by
                )
                writer.parquet(self._folder.child(staging_dir))
            # `take` stops at the first non-empty file, whereas `isEmpty` opens every file.
            if store_empty or self._scan(staging_dir).select().take(1):
                self._folder.rename(staging_dir, commit.name)
                self._written.add(commit)
                for superseded in self._written.intersection(snapshot.add(commit)):
                    self._hidden_at[superseded] = time.monotonic()
        finally:
            self._folder.remove(staging_dir)


class Target:
    """The output directory for a job's tables and streaming checkpoints.

    Defaults to a new scratch directory on the session's shared storage.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_scratch_path(spark, "target")).rstrip("/")

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Return a table in this target. `schema` is optional for the seven result tables."""
        schema = schema or RESULT_TABLE_SCHEMAS[name]
        return Table(self.spark, f"{self.path}/{name}", schema, key, partition_by)

    def progress(self, name: str) -> str:
        """Return the checkpoint location of the named streaming query."""
        return f"{self.path}/progress/{name}"


def _new_staging_path() -> str:
    return f"_drafts/{uuid.uuid4().hex}"
