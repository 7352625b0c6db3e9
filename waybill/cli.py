"""Command-line interface for the jobs, run with `python -m waybill` or `spark-submit`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill import schema
from waybill.jobs import daily, delivery, results
from waybill.operators.metrics import DEFAULT_WINDOW
from waybill.operators.reports import dashboard_panels
from waybill.plans.catalog import all_queries
from waybill.session import build_session
from waybill.sources.database import Database
from waybill.sources.mirror import MirroredTarget
from waybill.sources.tables import Target
from waybill.sources.topics import (
    DEFAULT_BROKERS,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from waybill.streaming import ingest, live, totals, tracking

# Streaming jobs whose only input is a topic, keyed by output table name.
STREAMS = {
    "unique_events": ingest.start_deduplication,
    "late_events": ingest.start_late_events,
    "shipment_state": tracking.start_shipment_state,
    "current_status": tracking.start_current_status,
    "overdue_shipments": tracking.start_overdue_alerts,
    "deliveries": tracking.start_delivery_matching,
    "vehicle_activity": tracking.start_vehicle_activity,
    "sliding_metrics": totals.start_sliding_metrics,
    "hourly_distinct": totals.start_hourly_distinct,
}

_KEY_VALUE_ARG_OPTIONS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = args.run(
        spark or build_session(args.master, {"spark.log.level": args.log_level}), args
    )
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)


def _cmd_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream a topic into the event log and the six summary tables."""
    target = _get_target(spark, args)
    starting_offsets = args.start or ("earliest" if args.drain else "latest")
    messages = _get_topic(spark, args).subscribe(target, starting_offsets)
    settings = live.LiveSettings(window=args.window, lateness=args.lateness)
    if args.drain:
        live.run_available_now(messages, target, settings)
    else:
        live.run_live(messages, target, args.timeout, settings)
    return results.audit_results(target)


def _cmd_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream a topic into one additional table, starting from the earliest offset."""
    target = Target(spark, args.target)
    messages = _get_topic(spark, args).subscribe(target)
    return STREAMS[args.table](messages, target, every=args.every).drained()


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Price bookings and publish them to a topic."""
    daily.publish_bookings(_read_bookings(spark, args), _get_topic(spark, args))


def _cmd_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish bookings, process the topic until it is drained, and verify the tables."""
    target = _get_target(spark, args)
    return daily.run_daily(
        _read_bookings(spark, args), _get_topic(spark, args), target, args.run_id
    )


def _cmd_rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the seven result tables from an event log, by default the target's own."""
    target = _get_target(spark, args)
    event_log = (
        _read_events(spark, args) if args.events else target.table("shipments").read()
    )
    results.rebuild_results(event_log, target)
    return results.audit_results(target)


def _cmd_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which result tables exist and summarize their contents."""
    return results.audit_results(_get_store(spark, args))


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute every panel of the operations dashboard from the stored tables."""
    panels = dashboard_panels(results.read_results(_get_store(spark, args)))
    return panels.orderBy("panel", "position")


def _cmd_deliver(spark: SparkSession, args: Namespace) -> None:
    """Load one batch of events and the running totals into a SQL database."""
    database = _get_database(spark, args.url, args)
    target = Target(spark, args.target)
    delivery.deliver_load(_read_events(spark, args), args.load, database, target)


def _cmd_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data directory."""
    return all_queries()[args.name](spark, args.data)


def _get_target(spark: SparkSession, args: Namespace) -> Target:
    if args.mirror:
        return MirroredTarget(
            spark, args.target, _get_database(spark, args.mirror, args)
        )
    return Target(spark, args.target)


def _get_store(spark: SparkSession, args: Namespace) -> Target | Database:
    return (
        _get_database(spark, args.url, args) if args.url else Target(spark, args.target)
    )


def _get_database(spark: SparkSession, url: str, args: Namespace) -> Database:
    return Database(spark, url, dict(args.jdbc_property), args.connections)


def _get_topic(spark: SparkSession, args: Namespace) -> Topic:
    options = dict(args.option)
    if args.topic_folder:
        return FolderTopic(spark, args.topic_folder, options=options)
    return KafkaTopic(spark, args.brokers, args.topic, options)


def _read_bookings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schema.BOOKING_SCHEMA).parquet(args.bookings)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schema.EVENT_SCHEMA).parquet(args.events)


def _build_parser() -> ArgumentParser:
    common, topic, target, jdbc, bookings = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    jdbc.add_argument(
        "--connections", type=int, default=4, help="to the database at a time"
    )
    jdbc.add_argument(
        "--jdbc-property",
        **_KEY_VALUE_ARG_OPTIONS,
        help="such as the JDBC driver class",
    )
    mirror, store = (ArgumentParser(add_help=False, parents=[jdbc]) for _ in range(2))
    store_group = store.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--target", help="folder that holds the result tables")
    store_group.add_argument("--url", help="JDBC URL of a database that holds them")
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    common.add_argument("--log-level", default="ERROR", help="for Spark's own log")
    common.add_argument("--output", help="write the result to this new Parquet folder")
    common.add_argument(
        "--show", type=int, default=500, help="rows to print without --output"
    )
    topic.add_argument(
        "--brokers", default=DEFAULT_BROKERS, help="Kafka bootstrap servers"
    )
    topic.add_argument("--topic", default=DEFAULT_TOPIC, help="Kafka topic")
    topic.add_argument(
        "--topic-folder", help="use a topic kept in this folder instead of Kafka"
    )
    topic.add_argument(
        "--option",
        **_KEY_VALUE_ARG_OPTIONS,
        help="for Spark's Kafka or file source, such as maxOffsetsPerTrigger",
    )
    target.add_argument(
        "--target", required=True, help="folder for result tables and progress"
    )
    mirror.add_argument(
        "--mirror", help="JDBC URL of a database to keep the tables in as well"
    )
    bookings.add_argument("--bookings", required=True, help="Parquet table of bookings")

    parser = ArgumentParser(prog="waybill", description="Shipment event analytics.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[*parents, common], help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    live_parser = add_command("live", _cmd_live, topic, target, mirror)
    live_parser.add_argument(
        "--start", choices=["earliest", "latest"], help="for a first run only"
    )
    live_parser.add_argument(
        "--window", default=DEFAULT_WINDOW, help="length of event-time windows"
    )
    live_parser.add_argument(
        "--lateness", help="close windows this long after their end"
    )
    stop_group = live_parser.add_mutually_exclusive_group()
    stop_group.add_argument(
        "--timeout", type=float, help="stop after this many seconds"
    )
    stop_group.add_argument(
        "--drain", action="store_true", help="stop when the topic is drained"
    )

    stream_parser = add_command("stream", _cmd_stream, topic, target)
    stream_parser.add_argument("table", choices=list(STREAMS))
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "10 seconds"'
    )

    add_command("publish", _cmd_publish, bookings, topic)
    today = datetime.now(UTC).date().isoformat()
    daily_parser = add_command("daily", _cmd_daily, bookings, topic, target, mirror)
    daily_parser.add_argument(
        "--run-id", default=today, help="names the bookings; default: today"
    )
    rebuild_parser = add_command("rebuild", _cmd_rebuild, target, mirror)
    rebuild_parser.add_argument("--events", help="Parquet table of events")
    add_command("audit", _cmd_audit, store)
    add_command("dashboard", _cmd_dashboard, store)

    deliver_parser = add_command("deliver", _cmd_deliver, target, jdbc)
    deliver_parser.add_argument(
        "--events", required=True, help="Parquet table of events"
    )
    deliver_parser.add_argument("--url", required=True, help="JDBC URL of the database")
    deliver_parser.add_argument(
        "--load", required=True, help="names the load, so it is taken only once"
    )

    query_parser = add_command("query", _cmd_query)
    query_parser.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="see `list`"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
