"""Streaming Bronze-to-Silver job that writes to the same tables as the batch job."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.times import now
from strata.jobs import marks
from strata.jobs.backfill import VERSION_KEY, extend_history, to_observations
from strata.plans import orders
from strata.plans.rejects import quarantine_records
from strata.session import run_concurrently
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream

_SOURCE_TABLE = "bronze_kafka"


def _add_silver_lineage(
    run_time: datetime, built: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add Silver lineage columns to rebuilt versions, preserving stored values where unchanged."""
    content = F.struct(*orders.STATE, "valid_to")
    lineage_cols = ("order_timestamp", "load_id", "processing_time")
    existing = stored.select(*VERSION_KEY, *lineage_cols, content.alias("content"))
    processing_time = F.when(
        F.col("content") == content, F.col("processing_time")
    ).otherwise(run_time)
    timestamp_cols = {
        "order_timestamp": F.coalesce("order_timestamp", "valid_from"),
        "processing_time": processing_time,
    }
    with_lineage = built.join(existing, list(VERSION_KEY), "left").withColumns(
        timestamp_cols
    )
    return with_lineage.drop("content", "version_no")


def _advance_watermark(
    warehouse: Warehouse,
    batch_df: DataFrame,
    stats: marks.BatchStats,
    run_time: datetime,
) -> None:
    row_count, max_time = stats
    watermark = marks.read_watermarks(
        warehouse.read("silver_marks"), [_SOURCE_TABLE]
    ).get(_SOURCE_TABLE)
    if row_count and (watermark is None or max_time > watermark):
        batch = marks.Batch(_SOURCE_TABLE, batch_df, row_count, watermark, max_time)
        marks.advance_watermarks(warehouse, [batch], run_time)


def maintain_history(
    warehouse: Warehouse,
    topic_rows: DataFrame,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = now,
) -> StreamingQuery:
    """Quarantine each batch's invalid rows, merge the rest into Silver, and advance the watermark.

    Each version is valid from its row's ingestion time, so batches may arrive in any order.
    """
    warehouse.create("silver_orders", "quarantine", "silver_marks")
    history_table = warehouse.table("silver_orders")
    observations_table = warehouse.table("silver_sightings")
    quarantine_table = warehouse.table("quarantine")

    def quarantine_invalid_rows(
        batch_df: DataFrame, batch_name: str, run_time: datetime
    ) -> marks.BatchStats:
        """Quarantine invalid rows and collect batch statistics in the same scan."""
        if quarantine_table.last_batch() == batch_name:
            return marks.compute_batch_stats(batch_df)
        observer = marks.BatchStatsObserver(batch_df)
        rejects = quarantine_records(observer.rows, _SOURCE_TABLE)
        quarantine_table.append(
            rejects.withColumn("quarantine_timestamp", F.lit(run_time)), batch_name
        )
        return observer.extent()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        run_time = clock()
        observations = to_observations(batch_df, F.col("ingestion_time"))
        _, stats = run_concurrently(
            warehouse.spark,
            lambda: extend_history(
                history_table,
                observations_table,
                observations,
                batch_name,
                partial(_add_silver_lineage, run_time),
            ),
            lambda: quarantine_invalid_rows(batch_df, batch_name, run_time),
        )
        _advance_watermark(warehouse, batch_df, stats, run_time)

    return run_stream(warehouse, "silver_orders", topic_rows, process_batch, every)
