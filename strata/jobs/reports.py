"""Registry of named, read-only reports over the tables of a live warehouse."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from strata.plans import (
    customers,
    feeds,
    orders,
    polls,
    quality,
    rejects,
    revenue,
    sketches,
    versions,
)
from strata.sources.catalog import FEEDS
from strata.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _make_table_report(plan: Callable[..., DataFrame], *table_names: str) -> Report:
    return lambda warehouse: plan(*map(warehouse.read, table_names))


def _make_feed_report(plan: Callable[[dict[str, DataFrame]], DataFrame]) -> Report:
    return lambda warehouse: plan({name: warehouse.read(name) for name in FEEDS})


def _report_orphans(warehouse: Warehouse) -> DataFrame:
    feeds_to_check = {
        name: warehouse.read(name) for name in ("bronze_api", "bronze_files")
    }
    return quality.orphans(
        feeds_to_check, map(warehouse.read, ("bronze_kafka", "silver_orders"))
    )


REPORTS: dict[str, Report] = {
    # Source systems and feeds
    "api-outages": _make_table_report(polls.outages, "api_polls"),
    "offset-gaps": _make_table_report(feeds.offset_findings, "bronze_kafka"),
    "stale-periods": _make_table_report(
        partial(feeds.stale_periods, limit=timedelta(minutes=15)), "bronze_kafka"
    ),
    "volume-anomalies": _make_table_report(feeds.volume_anomalies, "bronze_kafka"),
    "out-of-order": _make_table_report(feeds.overwritten_by_late_rows, "bronze_kafka"),
    "ingestion-delay": _make_table_report(sketches.ingestion_delay, "bronze_kafka"),
    "hot-keys": _make_table_report(sketches.flooding_ids, "bronze_kafka"),
    "feed-overlap": _make_feed_report(sketches.feed_overlap),
    "feed-reconciliation": _make_feed_report(feeds.reconcile_feeds),
    # Data quality
    "rejects": _make_feed_report(rejects.summary),
    "recovery": _make_table_report(rejects.recovery, "bronze_kafka"),
    "nulls-by-day": _make_feed_report(quality.nulls_by_day),
    "values-by-day": _make_feed_report(quality.values_by_day),
    "orphans": _report_orphans,
    "repeated-ids": _make_table_report(quality.repeated_order_ids, "silver_orders"),
    # Order version history
    "history-audit": _make_table_report(orders.VERSIONS.audit, "silver_orders"),
    "restore-points": _make_table_report(versions.restore_points, "silver_orders"),
    "change-feed": _make_table_report(orders.VERSIONS.change_feed, "silver_orders"),
    "status-transitions": _make_table_report(
        versions.status_transitions, "silver_orders"
    ),
    "status-snapshots": _make_table_report(
        versions.midnight_snapshots, "silver_orders"
    ),
    "known-when-landed": _make_table_report(
        versions.known_when_landed, "bronze_files", "silver_orders"
    ),
    # Revenue and customers
    "revenue-cube": _make_table_report(revenue.cube, "silver_orders"),
    "rolling-revenue": _make_table_report(revenue.rolling, "silver_orders"),
    "hourly-trend": _make_table_report(revenue.dense_hours, "silver_orders"),
    "order-values": _make_table_report(
        sketches.order_value_percentiles, "silver_orders"
    ),
    "top-customers": _make_table_report(
        partial(customers.monthly_top, places=10), "silver_orders"
    ),
    "concentration": _make_table_report(customers.concentration, "silver_orders"),
    "active-customers": _make_table_report(customers.daily_activity, "silver_orders"),
    "cohorts": _make_table_report(customers.cohort_retention, "silver_orders"),
    "linked-accounts": _make_table_report(customers.linked_accounts, "silver_orders"),
}
