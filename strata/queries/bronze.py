"""Bronze table metrics, compaction and ingestion quality audits."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.functions.times import now
from strata.jobs import bronze
from strata.operators.union import union_labelled
from strata.plans import feeds
from strata.plans.messages import OFFSET_KEY
from strata.queries.snapshot import Snapshot
from strata.sources.catalog import FEEDS, ORDER_COLUMNS


def bronze_setup_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Create the three Bronze tables and log row and order counts, date range and last load."""
    warehouse = Snapshot(spark, folder).warehouse(*FEEDS)
    bronze.create_tables(warehouse)
    return bronze.log_metrics(warehouse, now())


def bronze_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union the three feeds, preserving each feed's lineage columns."""
    lineage_cols = ("ingestion_time", "ingestion_date", "source_system", "load_id")
    source_cols = (
        "produced_at",
        *OFFSET_KEY,
        "api_source",
        "api_fetched_at",
        "file_path",
        "rescued_data",
    )
    union_df = union_labelled(Snapshot(spark, folder).feeds())
    return union_df.select("table_name", *ORDER_COLUMNS, *lineage_cols, *source_cols)


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the Bronze Kafka table without duplicate messages and return counts per date."""
    return bronze.compact_topic(
        Snapshot(spark, folder).warehouse("bronze_kafka"), date.max
    )


def api_repeat_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate overlapping API polls to one row per distinct record."""
    return bronze.compact_api(Snapshot(spark, folder).warehouse("bronze_api"))


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest state in the three feeds and whether the states match."""
    return feeds.reconcile_feeds(Snapshot(spark, folder).feeds())


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find Kafka offsets that are missing or were ingested more than once."""
    return feeds.offset_findings(Snapshot(spark, folder).table("bronze_kafka"))


def out_of_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders where an older, late-arriving message overwrites a newer state."""
    return feeds.overwritten_by_late_rows(Snapshot(spark, folder).table("bronze_kafka"))


def hourly_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag hourly Kafka volume anomalies against the same hour in the previous four weeks."""
    return feeds.volume_anomalies(Snapshot(spark, folder).table("bronze_kafka"))


def sla_breach_periods(
    spark: SparkSession, folder: str, *, limit_minutes: int = 15
) -> DataFrame:
    """Return each past freshness SLA breach in the Kafka feed and the load that ended it."""
    kafka_df = Snapshot(spark, folder).table("bronze_kafka")
    return feeds.stale_periods(kafka_df, timedelta(minutes=limit_minutes))
