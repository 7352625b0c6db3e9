"""Daily job: publish the day's bookings, process the topic and verify the tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from waybill.jobs.results import audit_results
from waybill.operators.events import build_creation_events, encode_events
from waybill.session import materialize
from waybill.sources.tables import Target
from waybill.sources.topics import Topic
from waybill.streaming.live import run_available_now

RETRY_DELAY_SECONDS = 15

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


class VerificationError(RuntimeError):
    """Raised when the result tables are inconsistent with each other."""


def publish_bookings(
    bookings: DataFrame, topic: Topic, batch: str | None = None
) -> None:
    """Price each booking and publish it to the topic as a creation event."""
    topic.publish(encode_events(build_creation_events(bookings)), batch)


def verify_results(target: Target) -> DataFrame:
    """Return the audit report, or raise if event counts do not reconcile across the tables."""
    report = materialize(audit_results(target))
    counts = dict(report.select("table_name", "count_total").collect())
    checks = {
        "status_metrics does not add up to shipments": (
            counts["status_metrics"] == counts["shipments"]
        ),
        "city_metrics does not add up to kpis": counts["city_metrics"]
        == counts["kpis"],
        "kpis exceeds shipments": counts["kpis"] <= counts["shipments"],
        "high_priority_metrics exceeds kpis": counts["high_priority_metrics"]
        <= counts["kpis"],
        "windowed_metrics exceeds kpis": counts["windowed_metrics"] <= counts["kpis"],
        "vehicle_metrics does not fit shipments": (
            min(1, counts["shipments"])
            <= counts["vehicle_metrics"]
            <= counts["shipments"]
        ),
    }
    if failures := [message for message, passed in checks.items() if not passed]:
        raise VerificationError(f"{'; '.join(failures)}: {counts}")
    return report


def run_daily(
    bookings: DataFrame,
    topic: Topic,
    target: Target,
    run_id: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run the publish, process and verify steps in order, and return the audit report.

    A failed step is retried once, and a second failure aborts the run. Publishing is idempotent
    per `run_id`, and processing resumes from its checkpoint.
    """
    _run_with_retry(
        "publish",
        lambda: publish_bookings(bookings, topic, f"bookings-{run_id}"),
        retry_delay,
    )
    _run_with_retry(
        "process",
        lambda: run_available_now(topic.subscribe(target), target),
        retry_delay,
    )
    report = _run_with_retry("verify", lambda: verify_results(target), retry_delay)
    logger.info(
        "Run %s succeeded: the tables in %s are current and verified",
        run_id,
        target.path,
    )
    return report


def _run_with_retry(
    step_name: str, action: Callable[[], Result], retry_delay: float
) -> Result:
    try:
        return action()
    except Exception:
        logger.exception(
            "Step %s failed; trying once more in %s seconds", step_name, retry_delay
        )
    time.sleep(retry_delay)
    return action()
