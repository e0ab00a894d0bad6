"""Queries for data quality checks, freshness SLAs and processing lag."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.functions.times import utc
from strata.jobs import monitoring
from strata.jobs.failures import raise_or_log_failures
from strata.jobs.gold import with_computed_time
from strata.jobs.marks import read_watermarks
from strata.jobs.quality import run_checks
from strata.operators.checks import Check
from strata.plans import gold, health, quality
from strata.plans.orders import current_orders
from strata.queries.snapshot import RUN_TIME, Snapshot
from strata.session import create_small_df
from strata.settings import load_settings
from strata.sources.catalog import FEEDS

log = logging.getLogger(__name__)

_GATE_TIME = utc(2025, 1, 1, 0, 30)


def _daily_as_published(snapshot: Snapshot, published_at: datetime) -> DataFrame:
    return with_computed_time(
        gold.daily(current_orders(snapshot.history())), published_at
    )


def quality_gate(
    spark: SparkSession,
    folder: str,
    *,
    run_time: datetime = _GATE_TIME,
    gold_age_minutes: int = 30,
    strict: bool = False,
) -> DataFrame:
    """Run the standard checks on current Silver and daily Gold, and store the results.

    A failed check is logged as a run failure. With `strict`, it raises after results are stored.
    """
    snapshot = Snapshot(spark, folder)
    daily_df = _daily_as_published(
        snapshot, run_time - timedelta(minutes=gold_age_minutes)
    )
    warehouse = snapshot.warehouse("silver_orders", gold_daily=daily_df)
    report = run_checks(warehouse, load_settings().checks, run_time)
    raise_or_log_failures(report.failures, strict)
    return report.results.drop("rule_id", "checked_at")


def quality_rule_runner(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Evaluate the checks declared in the `quality_rules` table, and store the results."""
    snapshot = Snapshot(spark, folder)
    checks = [
        Check(**rule.asDict()) for rule in snapshot.table("quality_rules").collect()
    ]
    read_table = snapshot.reader("silver_orders", *FEEDS, "api_responses")
    report = run_checks(snapshot.warehouse(), checks, run_time, read=read_table)
    return report.results.drop("message", "checked_at")


def monitoring_run(
    spark: SparkSession,
    folder: str,
    *,
    run_time: datetime = RUN_TIME,
    gold_age_minutes: int = 60,
) -> DataFrame:
    """Measure each layer's freshness and Silver's lag, then store the metrics and log a report."""
    snapshot = Snapshot(spark, folder)
    daily_df = _daily_as_published(
        snapshot, run_time - timedelta(minutes=gold_age_minutes)
    )
    table_names = ("bronze_kafka", "silver_orders", "silver_marks")
    warehouse = snapshot.warehouse(*table_names, gold_daily=daily_df)
    report = monitoring.monitor(warehouse, load_settings(), run_time)
    log.info("%s", report)
    return report.stored.drop("row_count")


def sla_freshness_report(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Evaluate each freshness SLA in the `sla_rules` table as FRESH, STALE, EMPTY or ERROR."""
    snapshot = Snapshot(spark, folder)
    limits = [
        health.FreshnessLimit(*rule) for rule in snapshot.table("sla_rules").collect()
    ]
    read_table = snapshot.reader("silver_orders", *FEEDS)
    records = monitoring.check_freshness(spark, read_table, limits, run_time)
    return create_small_df(spark, records, monitoring.FRESHNESS_SCHEMA)


def processing_lag_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver's processing lag for each Bronze feed, in minutes and unprocessed rows."""
    snapshot = Snapshot(spark, folder)
    watermarks = read_watermarks(snapshot.table("silver_marks"), FEEDS)
    return health.processing_lag(
        snapshot.feeds(), watermarks, load_settings().max_lag_minutes
    )


def check_nulls_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the not-null check per feed and day to show when a producer began omitting a field."""
    return quality.nulls_by_day(Snapshot(spark, folder).feeds())


def check_values_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Check the amount range and accepted status values per feed and day."""
    return quality.values_by_day(Snapshot(spark, folder).feeds())


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate order IDs among the current Silver rows."""
    return quality.repeated_order_ids(Snapshot(spark, folder).history())


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity: API and file feed IDs must exist in the Kafka feed or Silver."""
    snapshot = Snapshot(spark, folder)
    feeds_to_check = snapshot.feeds()
    reference_dfs = [feeds_to_check.pop("bronze_kafka"), snapshot.history()]
    return quality.orphans(feeds_to_check, reference_dfs)
