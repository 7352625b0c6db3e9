"""Message topic sources. Each produces rows of `msg_offset`, `arrived_at` and `value`.

Kafka adds `msg_partition`, because its offsets are per partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
)

from waybill.operators.copies import with_duplicate_index
from waybill.schema import MESSAGE_SCHEMA
from waybill.session import get_batch_limit_options
from waybill.sources.files import Folder
from waybill.sources.tables import Table, Target

DEFAULT_BROKERS = "localhost:9092"
DEFAULT_TOPIC = "shipment-events"

StartingOffsets = Literal["earliest", "latest"]

# Kafka header holding a message ID that stays the same when a batch is republished.
MESSAGE_ID_HEADER = "waybill-message"


class Topic(Protocol):
    """Publish/subscribe interface used by the jobs."""

    def subscribe(
        self, target: Target, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Return the message stream. `starting_offsets` applies only to a target's first run."""

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish the `value` of each row as one unkeyed message."""


class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector.

    Kafka delivery is at-least-once, so messages published with a batch ID carry a message ID.
    Subscribers keep these IDs in checkpointed state and deduplicate on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str = DEFAULT_BROKERS,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def subscribe(
        self, target: Target, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Return the message stream, split across all cores even for a single-partition topic."""
        options = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }
        records = self.spark.readStream.load(format="kafka", **options)
        id_headers = F.filter(
            "headers", lambda header: header["key"] == MESSAGE_ID_HEADER
        )
        messages = records.select(
            col("offset").alias("msg_offset"),
            col("timestamp").alias("arrived_at"),
            "value",
            col("partition").alias("msg_partition"),
            get(id_headers, 0)["value"].alias("identity"),
        )
        deduplicated = messages.filter(isnotnull("identity")).dropDuplicates(
            ["identity"]
        )
        return messages.filter(isnull("identity")).union(deduplicated).drop("identity")

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Publish the `value` of each row from the executors."""
        values = messages.select(col("value").cast("binary"))
        records = _with_message_id_header(values, batch_id) if batch_id else values
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self.options
        )


def _with_message_id_header(values: DataFrame, batch_id: str) -> DataFrame:
    """Add `headers` with a message ID built from the batch ID, value hash and duplicate index."""
    message_id = concat_ws("/", lit(batch_id), md5("value"), "copy").cast("binary")
    header = struct(lit(MESSAGE_ID_HEADER).alias("key"), message_id.alias("value"))
    return with_duplicate_index(values).select("value", array(header).alias("headers"))


class MessageDump:
    """Messages exported from a topic, as a single Parquet file or a directory of them."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._name = name

    def read(self) -> DataFrame:
        """Read all messages."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self._folder.child(self._name)
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Read the messages in place as a stream."""
        # The file source requires a directory or a glob, so match a single file with a glob.
        glob_path = self._folder.child("{" + self._name + "}")
        return self.spark.readStream.load(
            glob_path, "parquet", MESSAGE_SCHEMA, **options
        )


class FolderTopic:
    """A file-backed topic for deployments without a broker. Publishing is idempotent per batch ID.

    A `backlog` is read in place as the topic's first messages. `options` are passed to Spark's
    file source, for example `maxBytesPerTrigger`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        backlog: MessageDump | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._table = Table(spark, path, MESSAGE_SCHEMA)
        self._backlog = backlog
        explicit_limits = {"maxFilesPerTrigger", "maxBytesPerTrigger"} & set(
            options or {}
        )
        self._options = {
            **({} if explicit_limits else get_batch_limit_options(spark)),
            **(options or {}),
        }

    @classmethod
    def inside(cls, target: Target, backlog: MessageDump | None = None) -> FolderTopic:
        """Return the topic stored alongside the target's tables."""
        return cls(target.spark, f"{target.path}/topic", backlog)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        messages = self._table.read()
        return self._backlog.read().union(messages) if self._backlog else messages

    def subscribe(
        self, target: Target, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Return the message stream.

        The starting offset is persisted in the target, so a restart does not skip messages that
        arrived while the job was down.
        """

        def resolve_start_offset() -> str:
            skip_existing = starting_offsets == "latest" and not self.read().isEmpty()
            return str(self._next_offset()) if skip_existing else "earliest"

        start_offset = Folder(self.spark, target.progress("first_offset")).remember(
            resolve_start_offset
        )
        messages = self._table.read_stream(**self._options)
        if self._backlog:
            messages = self._backlog.read_stream(**self._options).union(messages)
        if start_offset == "earliest":
            return messages
        return messages.filter(col("msg_offset") >= int(start_offset))

    def publish(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Append each row's `value` at a new offset. Offsets increase but are not consecutive."""
        offset = monotonically_increasing_id() + self._next_offset()
        records = messages.select(
            offset.alias("msg_offset"),
            current_timestamp().alias("arrived_at"),
            col("value").cast("binary"),
        )
        self._table.append(records, batch_id)

    def replay(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Append saved messages, preserving their offsets and arrival times."""
        self._table.append(messages, batch_id)

    def _next_offset(self) -> int:
        max_offset = self.read().agg(F.max("msg_offset")).first()[0]
        return 0 if max_offset is None else max_offset + 1
