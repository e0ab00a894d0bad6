"""Watermarks that track how far Silver has processed each Bronze table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.times import utc
from strata.plans.feeds import is_unprocessed
from strata.session import map_concurrently, materialize, create_small_df
from strata.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """The rows of one feed ingested after its watermark, `mark`.

    `newest` is their latest ingestion time. `invalid` holds the rows that failed validation, if
    they were materialized separately.
    """

    feed: str
    rows: DataFrame
    size: int
    mark: datetime | None
    newest: datetime
    invalid: DataFrame | None = None


class BatchStats(NamedTuple):
    """The row count and latest ingestion time of a Bronze batch."""

    size: int
    newest: datetime | None


def compute_batch_stats(rows: DataFrame) -> BatchStats:
    """Compute the row count and latest ingestion time of `rows` in a separate scan."""
    row_count, max_ingestion_time = rows.agg(
        F.count("*"), F.max("ingestion_time")
    ).first()
    return BatchStats(
        row_count, max_ingestion_time and max_ingestion_time.astimezone(UTC)
    )


class BatchStatsObserver:
    """Collects batch statistics during a write, which must scan all of `rows` without a shuffle."""

    def __init__(self, rows: DataFrame):
        self._seen = Observation()
        # Use epoch microseconds so the value is independent of the JVM and Python time zones.
        max_ingestion_micros = F.unix_micros(F.max("ingestion_time"))
        self.rows = rows.observe(
            self._seen, F.count("*").alias("size"), max_ingestion_micros.alias("micros")
        )

    def extent(self) -> BatchStats:
        """Return the observed statistics, blocking until the write completes."""
        metrics = self._seen.get
        if metrics["micros"] is None:
            return BatchStats(metrics["size"], None)
        return BatchStats(
            metrics["size"], utc(1970, 1, 1) + timedelta(microseconds=metrics["micros"])
        )


def read_watermarks(
    watermarks_df: DataFrame, feeds: Sequence[str]
) -> dict[str, datetime]:
    """Return the watermarks of `feeds` by feed name, omitting feeds that have none."""
    watermark_rows = watermarks_df.where(F.col("source_table").isin(*feeds)).collect()
    return {
        row.source_table: row.last_processed_time.astimezone(UTC)
        for row in watermark_rows
    }


def get_unread_batches(
    warehouse: Warehouse,
    feeds: Sequence[str],
    before: datetime | None = None,
    is_invalid: Column | None = None,
) -> list[Batch]:
    """Return a batch for each feed with unprocessed rows.

    If `before` is set, only rows ingested before that time are included. If `is_invalid` is set,
    matching rows are materialized in the same scan that computes the batch statistics.
    """
    watermarks = read_watermarks(warehouse.table("silver_marks").read(), feeds)

    def build_batch(feed: str) -> Batch | None:
        watermark = watermarks.get(feed)
        df = (
            warehouse.table(feed)
            .read(from_day=watermark and watermark.date())
            .where(is_unprocessed(watermark))
        )
        if before is not None:
            df = df.where(F.col("ingestion_time") < before)
        if is_invalid is None:
            invalid_df, stats = None, compute_batch_stats(df)
        else:
            observer = BatchStatsObserver(df)
            invalid_df = materialize(observer.rows.where(is_invalid))
            stats = observer.extent()
        return (
            Batch(feed, df, stats.size, watermark, stats.newest, invalid_df)
            if stats.size
            else None
        )

    return [
        batch
        for batch in map_concurrently(warehouse.spark, build_batch, feeds)
        if batch
    ]


def advance_watermarks(
    warehouse: Warehouse, batches: Sequence[Batch], run_time: datetime
) -> None:
    """Advance each batch's watermark to its latest ingestion time; other feeds are unchanged."""
    if not batches:
        return
    table = warehouse.table("silver_marks")
    updates = [
        {
            "source_table": batch.feed,
            "last_processed_time": batch.newest,
            "updated_at": run_time,
        }
        for batch in batches
    ]
    unchanged_df = table.read().where(
        ~F.col("source_table").isin([batch.feed for batch in batches])
    )
    table.replace(
        unchanged_df.unionByName(
            create_small_df(warehouse.spark, updates, table.schema())
        )
    )


def reset_watermark(warehouse: Warehouse, feed: str) -> None:
    """Delete a feed's watermark so the next Silver run reprocesses the entire feed."""
    table = warehouse.table("silver_marks")
    table.replace(table.read().where(F.col("source_table") != feed))
