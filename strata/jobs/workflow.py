"""End-to-end pipeline entry point. Tasks exchange data through tables and are safe to rerun."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from strata.functions.times import now
from strata.jobs import (
    api_landing,
    bronze,
    file_landing,
    gold,
    monitoring,
    quality,
    silver,
)
from strata.jobs.failures import make_notifier
from strata.jobs.topic_landing import land_topic, land_topics, open_topic
from strata.session import run_concurrently
from strata.settings import Settings
from strata.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """Published tables and health of a pipeline run. The run failed if `failures` is non-empty."""

    published: dict[str, DataFrame]
    health: monitoring.HealthReport
    failures: list[str]


def land_all(
    warehouse: Warehouse, settings: Settings, clock: Callable[[], datetime]
) -> list[str]:
    """Ingest every configured feed and return an error message per failed source."""
    if settings.broker or settings.recorded_topic:
        land_topic(warehouse, open_topic(warehouse.spark, settings), clock=clock)
    failures = land_topics(warehouse, settings.topics, settings.broker, clock=clock)
    failures += file_landing.land_sources(warehouse, settings.file_sources, clock)
    if settings.endpoints:
        failures += api_landing.poll_and_land(
            warehouse, settings.endpoints, clock()
        ).failures()
    return failures


def run_all(
    warehouse: Warehouse, settings: Settings, clock: Callable[[], datetime] = now
) -> RunReport:
    """Create tables, load Bronze, Silver and Gold, then run quality checks and monitoring.

    A failed check, endpoint or file source marks the run as failed but does not stop any task.
    """
    bronze.create_tables(warehouse)
    ingestion_failures = land_all(warehouse, settings, clock)
    run_concurrently(
        warehouse.spark,
        lambda: silver.refine(warehouse, clock(), settings.silver_feeds),
        lambda: bronze.log_metrics(warehouse, clock()),
    )
    report = publish_and_check(warehouse, settings, clock)
    return replace(report, failures=ingestion_failures + report.failures)


def publish_and_check(
    warehouse: Warehouse, settings: Settings, clock: Callable[[], datetime] = now
) -> RunReport:
    """Publish Gold, then run checks and monitoring. Follows a batch or streaming Silver load."""
    notify = make_notifier(settings.alert_webhook)
    published = gold.publish(warehouse, clock())
    quality_report, health_report = run_concurrently(
        warehouse.spark,
        lambda: quality.run_checks(warehouse, settings.checks, clock(), notify),
        lambda: monitoring.monitor(warehouse, settings, clock(), notify),
    )
    return RunReport(published, health_report, quality_report.failures)
