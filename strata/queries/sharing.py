"""Queries that read a warehouse's catalog tables and views from a separate Spark session."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import utc
from strata.jobs import bronze, gold, silver, workflow
from strata.jobs.failures import raise_or_log_failures
from strata.operators.history import history_as_of
from strata.operators.union import union_all
from strata.queries.snapshot import CLOSING_TIME, GOLD_TIME, RUN_TIME, Snapshot
from strata.session import scratch_path
from strata.settings import load_settings
from strata.sources.naming import Naming, quote_qualified_name
from strata.sources.warehouse import batch_name

# Grouping expression and timestamp column for each table.
_TABLE_STATS = {
    "bronze_kafka": ("source_system", "ingestion_time"),
    "silver_orders": ("if(is_current, 'current', 'closed')", "valid_from"),
    "quarantine": ("error_message", "quarantine_timestamp"),
    "silver_marks": ("source_table", "last_processed_time"),
    "quality_results": ("check_name", "checked_at"),
    "health_metrics": ("metric_name", "measured_at"),
}

# Select list for each view: row key, order count, revenue, rank and previous hour's order count.
_VIEW_ROWS = {
    "view_daily_orders": "string(full_date), total_orders, total_revenue, NULL, NULL",
    "view_ranked_customers": "user_id, total_orders, total_spent, customer_rank, NULL",
    "view_hourly_trends": (
        """date_format(hour_timestamp, "yyyy-MM-dd'T'HH"), order_count, total_revenue, NULL, """
        "prev_hour_count"
    ),
}
_VIEW_COLUMNS = (
    "row_key",
    "order_count",
    "revenue",
    "customer_rank",
    "prev_hour_count",
)


def _unique_naming() -> Naming:
    """Generate unique database names to avoid collisions with other warehouses."""
    suffix = uuid.uuid4().hex[:12]
    databases = {
        layer: f"{layer}_{suffix}"
        for layer in ("bronze", "silver", "gold", "monitoring")
    }
    return Naming(**databases, tables={"health_metrics": "monitoring_metrics"})


class _SqlReader:
    """A reader that accesses tables only through SQL in a separate Spark session."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._session = spark.newSession()
        self._session.conf.set("spark.sql.session.timeZone", "UTC")

    def answer(self, queries: Sequence[str]) -> DataFrame:
        """Return the union of the query results, materialized so later runs cannot change it."""
        path = scratch_path(self._spark, "answer")
        self._session.sql(" UNION ALL ".join(queries)).write.parquet(path)
        return self._spark.read.parquet(path)


def tables_by_name(
    spark: SparkSession,
    folder: str,
    *,
    run_times: Sequence[datetime] = (utc(2025, 3, 1), RUN_TIME),
    naming: Naming | None = None,
) -> DataFrame:
    """Run all layers at each run time, then count rows in six tables from a separate session."""
    snapshot, naming, reader = (
        Snapshot(spark, folder),
        naming or _unique_naming(),
        _SqlReader(spark),
    )
    warehouse = snapshot.warehouse("silver_orders", "silver_marks", naming=naming)
    pending_df = snapshot.table("bronze_kafka")
    result_dfs = []
    for run_no, run_time in enumerate(run_times, 1):
        bronze.create_tables(warehouse)
        batch_filter = F.col("ingestion_time") < run_time
        bronze_table = warehouse.table("bronze_kafka")
        bronze_table.append(
            pending_df.where(batch_filter), batch_name(run_time), many_days=True
        )
        pending_df = pending_df.where(~batch_filter)
        silver.refine(warehouse, run_time)
        warehouse.store_seeds()
        report = workflow.publish_and_check(
            warehouse, load_settings(), lambda ts=run_time: ts
        )
        raise_or_log_failures(report.failures, strict=False)
        count_queries = [
            f"""SELECT {run_no} AS run_no, '{naming.of(table)[1]}' AS table_name, {group_expr} AS item,
                       count(*) AS row_count, max({timestamp_col}) AS newest
                FROM {quote_qualified_name(naming.of(table))} GROUP BY item"""
            for table, (group_expr, timestamp_col) in _TABLE_STATS.items()
        ]
        result_dfs.append(reader.answer(count_queries))
    return union_all(result_dfs)


def views_follow_tables(
    spark: SparkSession, folder: str, *, naming: Naming | None = None
) -> DataFrame:
    """Publish Gold as of the closing time and year end, and return the view rows after each run.

    The views are created only on the first run, and a separate session queries them by name.
    """
    snapshot, naming, reader = (
        Snapshot(spark, folder),
        naming or _unique_naming(),
        _SqlReader(spark),
    )
    warehouse = snapshot.warehouse(naming=naming)
    history_df = snapshot.history()
    result_dfs = []
    history_by_run_time = {
        CLOSING_TIME: history_as_of(history_df, CLOSING_TIME),
        GOLD_TIME: history_df,
    }
    for run_no, (run_time, versions_df) in enumerate(history_by_run_time.items(), 1):
        gold.publish(warehouse, run_time, versions_df)
        view_queries = [
            f"SELECT {run_no} AS run_no, '{view}' AS view_name, * FROM "
            f"(SELECT {columns} FROM {quote_qualified_name(naming.of(view))}) AS t({', '.join(_VIEW_COLUMNS)})"
            for view, columns in _VIEW_ROWS.items()
        ]
        result_dfs.append(reader.answer(view_queries))
    return union_all(result_dfs)
