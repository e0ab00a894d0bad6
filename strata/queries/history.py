"""Queries that build SCD Type 2 order history from Bronze and analyze the Silver history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import utc
from strata.jobs import backfill
from strata.plans import orders, versions
from strata.queries.snapshot import CLOSING_TIME, Snapshot

VERSION_COLUMNS = (*orders.KEY, "valid_from", *orders.STATE, "valid_to", "is_current")

_SECOND_BATCH = utc(2025, 3, 1)
_LAST_QUARTER = utc(2024, 10, 1)


def history_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the full history from the Kafka feed, as if each load had been merged in order."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    backfill.rebuild_history(warehouse, snapshot.table("bronze_kafka"))
    return warehouse.read("order_history").select(*VERSION_COLUMNS, "version_no")


def history_late_arrivals(
    spark: SparkSession, folder: str, *, second_batch: datetime = _SECOND_BATCH
) -> DataFrame:
    """Write the history in event-time order, then merge late-arriving records into it."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    kafka_df = snapshot.table("bronze_kafka")
    in_first_batch = F.col("ingestion_time") < second_batch
    backfill.merge_into_history(
        warehouse, kafka_df.where(in_first_batch), "earlier", orders.event_time()
    )
    backfill.merge_into_history(
        warehouse, kafka_df.where(~in_first_batch), "later", orders.event_time()
    )
    return warehouse.read("order_history").select(*VERSION_COLUMNS)


def history_as_of(
    spark: SparkSession, folder: str, *, moment: datetime = _LAST_QUARTER
) -> DataFrame:
    """Return each order's Silver version as of `moment`, along with its current status."""
    return versions.as_of(Snapshot(spark, folder).history(), moment)


def history_as_of_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each file feed row to the Silver version that was valid at its ingestion time."""
    snapshot = Snapshot(spark, folder)
    return versions.known_when_landed(
        snapshot.table("bronze_files"), snapshot.history()
    )


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find integrity violations such as missing or duplicate current versions, gaps and overlaps."""
    return orders.VERSIONS.audit(Snapshot(spark, folder).history())


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order change with its old and new values."""
    return orders.VERSIONS.change_feed(Snapshot(spark, folder).history())


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize order status transitions and the time spent in the preceding status."""
    return versions.status_transitions(Snapshot(spark, folder).history())


def status_snapshot_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return order counts and amounts per status at each midnight, e.g. the pending backlog."""
    return versions.midnight_snapshots(Snapshot(spark, folder).history())


def revenue_restatement(
    spark: SparkSession, folder: str, *, closing_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Return the dates whose reported revenue has changed since `closing_time`."""
    return versions.restatements(Snapshot(spark, folder).history(), closing_time)
