from __future__ import annotations

from tests.builders import make_event, make_df, make_message_rows
from waybill import schema
from waybill.cli import main
from waybill.plans.catalog import all_queries
from waybill.sources import datasets
from waybill.sources.topics import FolderTopic


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(all_queries())


def test_end_to_end_from_bookings_to_dashboard(spark, small_data, tmp_path, capsys):
    bookings_args = ["--bookings", f"{small_data}/shipment_bookings.parquet"]
    topic_args = ["--topic-folder", str(tmp_path / "topic")]
    target_args = ["--target", str(tmp_path / "target")]
    main(["publish", *bookings_args, *topic_args], spark)
    main(["live", "--drain", *topic_args, *target_args], spark)
    main(["daily", *bookings_args, *topic_args, *target_args], spark)
    main(["audit", *target_args], spark)
    assert "windowed_metrics" in capsys.readouterr().out

    main(["dashboard", *target_args, "--output", str(tmp_path / "panels")], spark)
    kpi_df = spark.read.parquet(str(tmp_path / "panels")).filter(
        "label = 'total_shipments'"
    )
    assert kpi_df.first().amount == 2 * datasets.bookings(spark, small_data).count()


def test_stream_writes_to_table_with_same_name(spark, target, capsys):
    topic = FolderTopic.inside(target)
    topic.publish(
        make_df(
            spark,
            make_message_rows([make_event(), make_event()]),
            schema.MESSAGE_SCHEMA,
        )
    )
    path_args = ["--topic-folder", f"{target.path}/topic", "--target", target.path]
    main(
        ["stream", "unique_events", *path_args, "--option", "maxFilesPerTrigger", "1"],
        spark,
    )
    assert capsys.readouterr().out.count("SH-1") == 1
    assert target.table("unique_events", schema.EVENT_SCHEMA).read().count() == 1
