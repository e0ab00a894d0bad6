"""Run the streaming jobs by replaying a snapshot's Bronze tables in micro-batches."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.times import utc
from strata.jobs import gold, workflow
from strata.jobs.failures import raise_or_log_failures
from strata.queries.history import VERSION_COLUMNS
from strata.queries.snapshot import RUN_TIME, Snapshot
from strata.session import scratch_path
from strata.settings import load_settings
from strata.sources.catalog import APPEND_TABLES
from strata.sources.layout import Layout
from strata.sources.tables import AppendTable
from strata.sources.warehouse import Warehouse
from strata.streaming import (
    daily,
    dedupe,
    feed_match,
    history,
    sessions,
    stuck_orders,
    windows,
)

_FIRST_BATCH_END = utc(2025, 2, 15)
_RESTART = utc(2025, 3, 15)


class Replay:
    """Replays rows from Bronze tables to a streaming job in ingestion order."""

    def __init__(self, snapshot: Snapshot, feeds: Sequence[str] = ("bronze_kafka",)):
        spark = snapshot.spark
        self.warehouse = snapshot.warehouse(*feeds)
        self._waiting = {name: snapshot.table(name) for name in feeds}
        self._inboxes = {
            name: AppendTable(
                spark, scratch_path(spark, name), Layout(APPEND_TABLES[name].columns)
            )
            for name in feeds
        }

    def run(
        self, job: Callable[..., StreamingQuery], *batch_cutoffs: datetime | None
    ) -> None:
        """Start the job, process the rows ingested before each cutoff as a batch, and stop it.

        A cutoff of None includes all remaining rows.
        """
        streams = [source_table.stream() for source_table in self._inboxes.values()]
        query = job(self.warehouse, *streams, every=timedelta(0))
        try:
            for cutoff in batch_cutoffs:
                in_batch = (
                    F.lit(True) if cutoff is None else F.col("ingestion_time") < cutoff
                )
                for name, source_table in self._inboxes.items():
                    source_table.append(
                        self._waiting[name].where(in_batch),
                        f"part-{len(source_table.batches())}",
                    )
                    self._waiting[name] = self._waiting[name].where(~in_batch)
                query.processAllAvailable()
        finally:
            query.stop()


def _replay_to_completion(
    spark: SparkSession,
    folder: str,
    job: Callable[..., StreamingQuery],
    feeds: Sequence[str] = ("bronze_kafka",),
) -> Warehouse:
    replay = Replay(Snapshot(spark, folder), feeds)
    replay.run(job, _FIRST_BATCH_END, _RESTART, None)
    return replay.warehouse


def stream_silver_history(
    spark: SparkSession, folder: str, *, restart: datetime = _RESTART
) -> DataFrame:
    """Maintain history and quarantine from a stream that stops at `restart` and then resumes."""
    replay = Replay(Snapshot(spark, folder))
    replay.run(history.maintain_history, min(_FIRST_BATCH_END, restart), restart)
    replay.run(history.maintain_history, None)
    return replay.warehouse.read("silver_orders").select(*VERSION_COLUMNS)


def stream_end_to_end(
    spark: SparkSession,
    folder: str,
    *,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Stream Bronze into Silver, publishing Gold after the first batch and again at the end.

    Then run checks and monitoring, and return the last published hourly view. A failed check
    is logged as a failed run, or raises if `strict` is set.
    """
    replay = Replay(Snapshot(spark, folder))
    silver_job = partial(history.maintain_history, clock=lambda: run_time)
    replay.run(silver_job, _FIRST_BATCH_END)
    gold.publish(replay.warehouse, run_time)
    replay.run(silver_job, _RESTART, None)
    report = workflow.publish_and_check(
        replay.warehouse, load_settings(), lambda: run_time
    )
    raise_or_log_failures(report.failures, strict)
    return report.published["view_hourly_trends"]


def stream_gold_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily aggregates, retracting an order's previous contribution when it changes."""
    return _replay_to_completion(spark, folder, daily.maintain_daily).read("live_daily")


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the event stream, dropping re-sent and re-ingested messages."""
    return (
        _replay_to_completion(spark, folder, dedupe.drop_repeats)
        .read("distinct_events")
        .drop("sent_date")
    )


def stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count order updates and sum their amounts by event-time hour and status."""
    return _replay_to_completion(spark, folder, windows.count_hourly_updates).read(
        "live_hourly"
    )


def stream_reject_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the reject rate over a one-hour sliding window to detect producer failures."""
    return _replay_to_completion(spark, folder, windows.watch_reject_rate).read(
        "live_reject_rate"
    )


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's activity stream."""
    warehouse = _replay_to_completion(spark, folder, sessions.maintain_sessions)
    return warehouse.read("customer_sessions").drop("end_date")


def stream_stuck_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report the orders that stay pending for more than 24 hours."""
    return stuck_orders.find_overdue_orders(
        _replay_to_completion(spark, folder, stuck_orders.watch_pending)
    )


def stream_feed_match(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matching Kafka rows within 24 hours of each order in the file feed."""
    warehouse = _replay_to_completion(
        spark, folder, feed_match.match_feeds, ("bronze_files", "bronze_kafka")
    )
    return warehouse.read("feed_matches").drop("file_date")
