from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.builders import make_df, make_message_rows, write_data_folder
from tests.compare import collect_sorted_rows
from waybill import schema
from waybill.sources import datasets
from waybill.sources.ordering import stream_in_order
from waybill.sources.topics import FolderTopic, KafkaTopic
from waybill.streaming.runtime import start, await_queries
from waybill.streaming.sinks import start_append_query

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


@pytest.fixture
def values(spark):
    return lambda *payloads: make_df(
        spark, [(payload,) for payload in payloads], "value string"
    )


def consume(topic, target, start="earliest") -> list[bytes]:
    consumed_df = start_append_query(
        topic.subscribe(target, start), target, "seen"
    ).drained()
    return [row.value for row in consumed_df.orderBy("msg_offset").collect()]


def test_published_messages_follow_backlog_in_order(spark, target, values, tmp_path):
    backlog_rows = make_message_rows([b"old"], first_offset=10**10)
    data_dir = write_data_folder(tmp_path / "data", shipment_messages=backlog_rows)
    topic = FolderTopic.inside(target, backlog=datasets.message_dump(spark, data_dir))
    topic.publish(values("a", "b"), "monday")
    topic.publish(values("a", "b"), "monday")
    topic.publish(values("c"))
    assert consume(topic, target) == [b"old", b"a", b"b", b"c"]
    assert len(set(collect_sorted_rows(topic.read().select("msg_offset")))) == 4


def test_start_from_latest_skips_backlog_and_resumes_after_downtime(target, values):
    topic = FolderTopic.inside(target)
    topic.publish(values("before"))
    assert consume(topic, target, "latest") == []
    topic.publish(values("while down"))
    assert consume(topic, target, "latest") == [b"while down"]


def test_saved_messages_stream_in_bounded_batches_in_offset_order(spark, target):
    def collect_batches(count):
        rows = random.Random(0).sample(make_message_rows([b""] * count), count)
        stream = stream_in_order(
            make_df(spark, rows, schema.MESSAGE_SCHEMA), target, 2, rows_per_core
        )
        batches = []

        def record_offsets(batch_df, _):
            batches.append(sorted(row.msg_offset for row in batch_df.collect()))

        await_queries([start(stream, record_offsets, target, "ordered")])
        return batches

    rows_per_core = 10
    cores = spark.sparkContext.defaultParallelism
    batches = collect_batches(30 * cores) + collect_batches(35 * cores)
    assert [offset for batch in batches for offset in batch] == list(range(35 * cores))
    assert max(map(len, batches)) <= rows_per_core * cores


def test_kafka_subscribe_sets_source_options_and_renames_columns(
    spark, target, monkeypatch
):
    captured_options = {}

    def fake_load(reader, **options):
        captured_options.update(options)
        return make_df(spark, [], KAFKA_RECORD_SCHEMA)

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    topic = KafkaTopic(spark, options={"maxOffsetsPerTrigger": "1000"})
    assert topic.subscribe(target, "latest").columns == [
        *schema.MESSAGE_SCHEMA.names,
        "msg_partition",
    ]
    assert captured_options.items() >= {
        ("format", "kafka"),
        ("kafka.bootstrap.servers", "localhost:9092"),
        ("subscribe", "shipment-events"),
        ("startingOffsets", "latest"),
        ("includeHeaders", "true"),
        ("maxOffsetsPerTrigger", "1000"),
    }


def test_kafka_messages_are_published_without_key(spark, values, monkeypatch):
    captured_write = {}

    def fake_save(writer, **options):
        captured_write.update(options, columns=writer._df.dtypes)

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    KafkaTopic(spark, name="replay").publish(
        values("a").selectExpr("value", "value AS key")
    )
    assert (captured_write["format"], captured_write["topic"]) == ("kafka", "replay")
    assert captured_write["columns"] == [("value", "binary")]


def test_republished_kafka_batch_is_deduplicated(
    spark, target, values, tmp_path, monkeypatch
):
    # Mock the broker with a Parquet directory read using the Kafka record schema.
    records_dir = str(tmp_path / "records")
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **_: writer.parquet(records_dir, "append"),
    )
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda reader, **_: reader.schema(KAFKA_RECORD_SCHEMA).parquet(records_dir),
    )
    topic = KafkaTopic(spark)
    topic.publish(values("a", "a", "b"), "monday")
    assert sorted(consume(topic, target)) == [b"a", b"a", b"b"]
    topic.publish(values("b", "a", "a"), "monday")
    topic.publish(values("b"), "tuesday")
    topic.publish(values("c", "c"))
    assert sorted(consume(topic, target)) == [b"a", b"a", b"b", b"b", b"c", b"c"]
