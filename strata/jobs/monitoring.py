"""Monitor and record the freshness of every layer and Silver's processing lag."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.jobs.failures import JOB_ERRORS, Alert, Notify, log_alert, summarize_error
from strata.jobs.inspection import ReadTable, evaluate_table_rules
from strata.jobs.marks import read_watermarks
from strata.plans import health
from strata.plans.health import FreshnessLimit
from strata.session import map_concurrently, run_concurrently, create_small_df
from strata.settings import Settings
from strata.sources.warehouse import Warehouse, batch_name

log = logging.getLogger(__name__)

FRESHNESS_SCHEMA = (
    "sla_id bigint, table_name string, row_count bigint, newest timestamp, age_minutes double, "
    "status string"
)

# Alert severity for each status that triggers a notification.
_SEVERITY_BY_STATUS = {
    "STALE": "CRITICAL",
    "UNPROCESSED": "CRITICAL",
    "WARN": "WARNING",
}
_HEALTHY_STATUSES = ("FRESH", "OK")


@dataclass(frozen=True)
class Metric:
    """A freshness or lag measurement for one table, in minutes."""

    metric_name: str
    table_name: str
    status: str
    metric_value: float | None = None
    row_count: int | None = None

    @property
    def severity(self) -> str | None:
        """The alert severity, or None if the status does not trigger a notification."""
        return _SEVERITY_BY_STATUS.get(self.status)

    def __str__(self) -> str:
        value = "unknown" if self.metric_value is None else f"{self.metric_value:.1f}"
        row_count_suffix = "" if self.row_count is None else f", {self.row_count} rows"
        return f"{self.table_name} is {self.status} ({self.metric_name} {value}{row_count_suffix})"


@dataclass(frozen=True)
class HealthReport:
    """The metrics from one monitoring run, with their persisted rows in `stored`."""

    measured_at: datetime
    metrics: list[Metric]
    stored: DataFrame

    @property
    def alerts(self) -> list[Alert]:
        """Alerts for all unhealthy metrics, including those of empty or unreadable tables."""
        unhealthy = [
            metric for metric in self.metrics if metric.status not in _HEALTHY_STATUSES
        ]
        return [Alert(metric.severity or "INFO", str(metric)) for metric in unhealthy]

    def __str__(self) -> str:
        summary = f"{len(self.alerts)} alert(s)" if self.alerts else "healthy"
        header = f"Warehouse at {self.measured_at:%Y-%m-%d %H:%M %Z}: {summary}"
        return "\n".join([header, *map(str, self.metrics), *map(str, self.alerts)])


def check_freshness(
    spark: SparkSession,
    read_table: ReadTable,
    limits: Iterable[FreshnessLimit],
    now: datetime,
) -> list[dict]:
    """Return one `FRESHNESS_SCHEMA` record per limit, with status ERROR if evaluation fails."""

    def build_error_result(limit: FreshnessLimit, reason: str) -> dict:
        log.warning("freshness limit %s is in error: %s", limit.sla_id, reason)
        return {
            "sla_id": limit.sla_id,
            "table_name": limit.table_name,
            "status": "ERROR",
        }

    def evaluate_freshness(
        df: DataFrame, table_limits: list[FreshnessLimit]
    ) -> DataFrame:
        return health.freshness(df, table_limits, now)

    return evaluate_table_rules(
        spark,
        read_table,
        limits,
        health.obstacle,
        evaluate_freshness,
        build_error_result,
    )


def _freshness_metrics(
    warehouse: Warehouse, settings: Settings, now: datetime
) -> list[Metric]:
    records = check_freshness(
        warehouse.spark, warehouse.read, settings.freshness_limits, now
    )
    fields = ("table_name", "status", "age_minutes", "row_count")
    return [Metric("freshness_minutes", *map(record.get, fields)) for record in records]


def _measure_lag(
    feed: str, df: DataFrame, watermarks: dict[str, datetime], max_lag_minutes: float
) -> Row:
    """Compute a feed's lag, scanning rows before its watermark only if there are no others."""
    if feed in watermarks:
        recent_df = df.where(F.col("ingestion_time") >= watermarks[feed])
        lag = health.processing_lag(
            {feed: recent_df}, watermarks, max_lag_minutes
        ).first()
        if lag.status != "NO_DATA":
            return lag
    return health.processing_lag({feed: df}, watermarks, max_lag_minutes).first()


def _lag_metrics(warehouse: Warehouse, settings: Settings) -> list[Metric]:
    def compute_lag_metric(feed: str) -> Metric:
        try:
            watermarks = read_watermarks(warehouse.table("silver_marks").read(), [feed])
            lag = _measure_lag(
                feed, warehouse.read(feed), watermarks, settings.max_lag_minutes
            )
        except JOB_ERRORS as error:
            log.error("cannot measure the lag of %s: %s", feed, summarize_error(error))
            return Metric("processing_lag_minutes", feed, "ERROR")
        return Metric(
            "processing_lag_minutes", feed, lag.status, lag.lag_minutes, lag.unread_rows
        )

    metrics = map_concurrently(
        warehouse.spark, compute_lag_metric, settings.silver_feeds
    )
    return [metric for metric in metrics if metric.status != "NO_DATA"]


def monitor(
    warehouse: Warehouse,
    settings: Settings,
    run_time: datetime,
    notify: Notify = log_alert,
) -> HealthReport:
    """Measure freshness and lag, append them to `health_metrics`, and alert on SLA breaches."""
    freshness_metrics, lag_metrics = run_concurrently(
        warehouse.spark,
        lambda: _freshness_metrics(warehouse, settings, run_time),
        lambda: _lag_metrics(warehouse, settings),
    )
    metrics = freshness_metrics + lag_metrics
    records = [
        vars(metric) | {"severity": metric.severity, "measured_at": run_time}
        for metric in metrics
    ]
    table = warehouse.table("health_metrics")
    table.append(
        create_small_df(warehouse.spark, records, table.schema()), batch_name(run_time)
    )

    for metric in metrics:
        if metric.severity:
            notify(Alert(metric.severity, str(metric)))
    return HealthReport(run_time, metrics, table.read_batch(batch_name(run_time)))


def metrics_history(warehouse: Warehouse) -> DataFrame:
    """Return all stored health metrics, newest first."""
    metrics_df = warehouse.read("health_metrics")
    return metrics_df.orderBy(F.desc("measured_at"), "metric_name", "table_name")
