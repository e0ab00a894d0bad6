"""Queries that normalize and validate Bronze rows and quarantine the rejected ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import bronze, marks, quarantine
from strata.operators.union import union_all
from strata.plans import orders, rejects
from strata.plans.orders import ARRIVAL_COLUMNS, KEY
from strata.queries.snapshot import RUN_TIME, Snapshot
from strata.sources.catalog import ORDER_COLUMNS
from strata.sources.warehouse import Warehouse


def orders_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Return every Kafka row with normalized IDs and status, and a parsed order date."""
    normalized_df = orders.normalize(Snapshot(spark, folder).table("bronze_kafka"))
    return normalized_df.select(*ARRIVAL_COLUMNS, *ORDER_COLUMNS, "order_date_parsed")


def order_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Split Kafka rows into valid and rejected tables, and return each row's validation result."""
    valid_df, rejected_df = bronze.sort_out(
        Snapshot(spark, folder).warehouse("bronze_kafka")
    )
    combined_df = union_all(
        df.drop(*orders.STATE) for df in (valid_df, orders.with_clean_ids(rejected_df))
    )
    is_valid = combined_df["error_message"].isNull().alias("is_valid")
    return combined_df.select(*ARRIVAL_COLUMNS, *KEY, is_valid, "error_message")


def order_all_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List all rule violations for each rejected row, so producers can fix them all at once."""
    violations_df = orders.violations(Snapshot(spark, folder).table("bronze_kafka"))
    return violations_df.select(*ARRIVAL_COLUMNS, "violations", "violation_count")


def _with_quarantine(spark: SparkSession, folder: str, run_time: datetime) -> Warehouse:
    warehouse = Snapshot(spark, folder).warehouse("bronze_kafka")
    quarantine.store_rejects(
        warehouse, marks.get_unread_batches(warehouse, ["bronze_kafka"]), run_time
    )
    return warehouse


def quarantine_records(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine each rejected Kafka row as JSON with its error, load ID and timestamp."""
    return (
        _with_quarantine(spark, folder, run_time)
        .read("quarantine")
        .drop("source_table")
    )


def quarantine_redrive(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine rejected rows, repair known producer errors and release the now valid rows."""
    warehouse = _with_quarantine(spark, folder, run_time)
    quarantine.redrive(warehouse)
    return warehouse.read("released_orders").drop("source_table", "replayed")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rejected rows by feed and rejection reason."""
    return rejects.summary(Snapshot(spark, folder).feeds())


def quarantine_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each order with rejected rows as recovered, stale or lost."""
    return rejects.recovery(Snapshot(spark, folder).table("bronze_kafka"))
