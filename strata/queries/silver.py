"""Queries for Silver load and recovery scenarios, and for run reconciliation."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import now, utc
from strata.jobs import marks, quarantine, silver
from strata.plans import feeds, orders, versions
from strata.plans.orders import KEY, STATE
from strata.queries.snapshot import CLOSING_TIME, RUN_TIME, Snapshot
from strata.session import create_small_df
from strata.sources.catalog import FEEDS

_VERSION_COLUMNS = (
    *KEY,
    "valid_from",
    *STATE,
    "order_timestamp",
    "valid_to",
    "is_current",
)
_RUN_TABLES = ("bronze_kafka", "silver_orders", "silver_marks")
_MONTHLY_RUNS = (utc(2025, 2, 1), utc(2025, 3, 1), RUN_TIME)


def silver_first_load(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial Silver load from all of Bronze, keeping the latest valid row per order."""
    warehouse = Snapshot(spark, folder).warehouse("bronze_kafka")
    silver.refine(warehouse, run_time)
    return warehouse.read("silver_orders").drop("processing_time")


def silver_incremental_run(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge Kafka rows newer than the watermark into Silver, and return the full SCD2 history."""
    warehouse = Snapshot(spark, folder).warehouse(*_RUN_TABLES)
    silver.refine(warehouse, run_time)
    return warehouse.read("silver_orders").select(
        *_VERSION_COLUMNS, "load_id", "order_key"
    )


def silver_all_feeds(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge all three feeds, each from its own watermark, and return the full history."""
    warehouse = Snapshot(spark, folder).warehouse(
        *FEEDS, "silver_orders", "silver_marks"
    )
    silver.refine(warehouse, run_time, FEEDS)
    return warehouse.read("silver_orders").select(*_VERSION_COLUMNS)


def silver_full_reprocess(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reset the Kafka feed's watermark, rerun Silver, and return the versions closed or added."""
    warehouse = Snapshot(spark, folder).warehouse(*_RUN_TABLES)
    silver.reprocess(warehouse, run_time)
    changed_df = versions.changed_by_run(warehouse.read("silver_orders"), run_time)
    return changed_df.select(*_VERSION_COLUMNS, "action")


def silver_restart_after_stop(
    spark: SparkSession,
    folder: str,
    *,
    run_times: Sequence[datetime] = _MONTHLY_RUNS,
    stopped_run: int = 2,
) -> DataFrame:
    """Simulate crash recovery: one run stops before committing its watermark and is restarted."""
    warehouse = Snapshot(spark, folder).warehouse(*_RUN_TABLES)
    for run_no, run_time in enumerate(run_times, 1):
        if run_no == stopped_run:
            silver.merge_unread(warehouse, run_time, before=run_time)
        silver.refine(warehouse, run_time, before=run_time)
    return warehouse.read("silver_orders").select(*_VERSION_COLUMNS)


def silver_restore(
    spark: SparkSession, folder: str, *, moment: datetime = CLOSING_TIME
) -> DataFrame:
    """Roll the history back to `moment`; `reopened` flags the versions that are current again."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    run_time = now()
    silver.restore(warehouse, moment, run_time)
    is_reopened = (F.col("processing_time") == run_time).alias("reopened")
    return warehouse.read("silver_orders").select(
        *_VERSION_COLUMNS, "load_id", is_reopened
    )


def silver_restore_points(spark: SparkSession, folder: str) -> DataFrame:
    """List the history's change timestamps and what a restore to each would keep and roll back."""
    return versions.restore_points(Snapshot(spark, folder).history())


def silver_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair `valid_to` and `is_current` in a corrupted history; `mended` flags the changed rows."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    run_time = now()
    silver.repair(warehouse, run_time)
    is_repaired = (F.col("processing_time") == run_time).alias("mended")
    return warehouse.read("silver_orders").select(*_VERSION_COLUMNS, is_repaired)


def silver_replay_released(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run Silver, replay repairable quarantined rows a day later, and return what they changed."""
    warehouse = Snapshot(spark, folder).warehouse(*_RUN_TABLES)
    next_day = run_time + timedelta(1)
    silver.refine(warehouse, run_time)
    quarantine.redrive(warehouse)
    silver.replay_released(warehouse, next_day)
    changed_df = versions.changed_by_run(warehouse.read("silver_orders"), next_day)
    return changed_df.select(*_VERSION_COLUMNS, "action")


def silver_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return profiling metrics for the Silver history."""
    return silver.log_profile(Snapshot(spark, folder).warehouse("silver_orders"), now())


def _topic_watermark(snapshot: Snapshot) -> datetime | None:
    return marks.read_watermarks(snapshot.table("silver_marks"), silver.TOPIC_ONLY).get(
        "bronze_kafka"
    )


def merge_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next merge: classify incoming orders as new, reopened, changed or unchanged."""
    snapshot = Snapshot(spark, folder)
    unprocessed_df = snapshot.table("bronze_kafka").where(
        feeds.is_unprocessed(_topic_watermark(snapshot))
    )
    return orders.VERSIONS.preview(
        snapshot.history(), orders.latest_valid_orders(unprocessed_df)
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all Kafka rows as already processed, rejected, superseded or sent to the merge."""
    snapshot = Snapshot(spark, folder)
    return feeds.row_reconciliation(
        snapshot.table("bronze_kafka"), _topic_watermark(snapshot)
    )


def marks_upsert(
    spark: SparkSession, folder: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert feed watermarks, and report the unprocessed batch size and action taken for each."""
    warehouse = Snapshot(spark, folder).warehouse(*FEEDS, "silver_marks")
    batches = marks.get_unread_batches(warehouse, FEEDS)
    marks.advance_watermarks(warehouse, batches, run_time)

    records = [
        {"source_table": b.feed, "mark": b.mark, "size": b.size} for b in batches
    ]
    batches_df = create_small_df(
        spark, records, "source_table string, mark timestamp, size bigint"
    )
    is_unchanged = F.col("size").isNull()
    previous_watermark = F.when(is_unchanged, F.col("last_processed_time")).otherwise(
        F.col("mark")
    )
    action = (
        F.when(is_unchanged, "kept")
        .when(F.col("mark").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        warehouse.read("silver_marks")
        .join(batches_df, "source_table", "left")
        .select(
            "source_table",
            previous_watermark.alias("previous_time"),
            "last_processed_time",
            "updated_at",
            F.zeroifnull("size").alias("batch_rows"),
            action.alias("action"),
        )
    )
