"""Merge Bronze rows into the Silver order history (SCD Type 2).

A run quarantines, merges, and only then advances the watermarks. Quarantine and merge are
idempotent, so a run that was interrupted at any point can simply be rerun.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.jobs import marks, quarantine
from strata.jobs.marks import Batch
from strata.jobs.writes import (
    delete_and_insert,
    current_versions,
    filter_new_rows,
    overwrite_changed_partitions,
)
from strata.operators.history import changed_after, closed, history_as_of
from strata.operators.sieve import reapply_prefilter
from strata.operators.skew import lookup_join
from strata.operators.union import union_labelled
from strata.plans import orders, versions
from strata.plans.messages import OFFSET_KEY
from strata.session import cached, run_concurrently
from strata.sources.tables import VersionedTable
from strata.sources.warehouse import Warehouse, batch_name

log = logging.getLogger(__name__)

TOPIC_ONLY = ("bronze_kafka",)

_REDRIVE = "redrive"


def refine(
    warehouse: Warehouse,
    run_time: datetime,
    feeds: Sequence[str] = TOPIC_ONLY,
    before: datetime | None = None,
) -> list[Batch]:
    """Merge the unread rows of `feeds` into `silver_orders` and return the processed batches.

    Nothing is written if there are no unread rows. Rows past the `before` cutoff are left for a
    later run.
    """
    batches = merge_unread(warehouse, run_time, feeds, before)
    if batches:
        run_concurrently(
            warehouse.spark,
            lambda: marks.advance_watermarks(warehouse, batches, run_time),
            lambda: log_profile(warehouse, run_time),
        )
    return batches


def merge_unread(
    warehouse: Warehouse,
    run_time: datetime,
    feeds: Sequence[str] = TOPIC_ONLY,
    before: datetime | None = None,
) -> list[Batch]:
    """Quarantine invalid unread rows and merge the valid ones, without advancing watermarks."""
    warehouse.create("silver_orders", "quarantine", "silver_marks")
    batches = marks.get_unread_batches(
        warehouse, feeds, before, orders.verdict().isNotNull()
    )
    log.info("unread rows: %s", {batch.feed: batch.size for batch in batches})
    if batches:
        bronze_df = _union_feeds({batch.feed: batch.rows for batch in batches})
        run_concurrently(
            warehouse.spark,
            lambda: _merge_latest_rows(
                warehouse, _get_latest_valid_rows(bronze_df, feeds), feeds, run_time
            ),
            lambda: quarantine.store_rejects(warehouse, batches, run_time),
        )
    return batches


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds, tagging rows with `source_table` and dropping source-specific columns."""
    required_columns = (*orders.KEY, *orders.STATE, *orders.ARRIVAL_COLUMNS, "load_id")
    pruned_feeds = {
        name: df.drop(*set(df.columns) - {*required_columns})
        for name, df in feeds.items()
    }
    return union_labelled(pruned_feeds, "source_table")


def _get_latest_valid_rows(df: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return the latest valid row per order. Offsets break ties only within a single topic."""
    is_single_topic = len(feeds) == 1 and set(OFFSET_KEY) <= set(df.columns)
    precedence = (
        orders.OFFSET_PRECEDENCE if is_single_topic else orders.VALUE_PRECEDENCE
    )
    return orders.latest_valid_orders(
        df, "load_id", "source_table", precedence=precedence
    ).drop(*OFFSET_KEY)


def _merge_latest_rows(
    warehouse: Warehouse, latest_df: DataFrame, feeds: Sequence[str], run_time: datetime
) -> None:
    """Merge one row per order into the history.

    With multiple feeds, a lagging feed may deliver a state older than the stored one. These
    late-arriving rows must not become current, so they are routed to `late_orders`.
    """
    history = warehouse.table("silver_orders")
    late_table = warehouse.table("late_orders")
    join_keys = list(orders.KEY)
    with cached(latest_df):
        if tuple(feeds) == TOPIC_ONLY:
            _apply_scd2_changes(history, latest_df, run_time)
            return
        with cached(_find_superseded_keys(history.read(), latest_df)) as superseded_df:
            late_df = latest_df.join(superseded_df, join_keys, "semi").select(
                *late_table.schema().names
            )
            late_table.append(filter_new_rows(late_table, late_df))
            _apply_scd2_changes(
                history, latest_df.join(superseded_df, join_keys, "anti"), run_time
            )


def _find_superseded_keys(history_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the keys for which Silver already has a row ingested after the one in `latest_df`."""
    (min_ingestion_time,) = latest_df.agg(F.min("ingestion_time")).first()
    newer_df = history_df.select(*orders.KEY, "order_timestamp").where(
        F.col("order_timestamp") > min_ingestion_time
    )
    joined_df = lookup_join(
        newer_df, latest_df.select(*orders.KEY, "ingestion_time"), orders.KEY, "inner"
    )
    return (
        joined_df.where("order_timestamp > ingestion_time")
        .select(*orders.KEY)
        .distinct()
    )


def _apply_scd2_changes(
    history: VersionedTable, latest_df: DataFrame, run_time: datetime
) -> None:
    """Close outdated versions and insert their replacements in a single write.

    Previously closed versions are neither read nor written.
    """
    if history.is_blank():
        history.replace(orders.new_versions(latest_df, run_time))
        return
    current_df = current_versions(history).drop("order_key")
    with cached(orders.VERSIONS.confront(current_df, latest_df)) as compared_df:
        outdated_df = compared_df.where("outdated").drop("outdated")
        closed_df = closed(outdated_df, run_time).withColumn(
            "processing_time", F.lit(run_time)
        )
        new_versions_df = orders.new_versions(
            orders.VERSIONS.unconfirmed(latest_df, compared_df), run_time
        )
        prefiltered = reapply_prefilter(
            current_df, compared_df.drop("outdated"), orders.KEY
        )
        key_columns = [*orders.KEY, "valid_from"]
        delete_and_insert(
            history,
            outdated_df,
            closed_df.unionByName(new_versions_df),
            key_columns,
            current=prefiltered,
        )


def _update_processing_time(
    df: DataFrame, flag_column: str, run_time: datetime
) -> DataFrame:
    """Set `processing_time` to `run_time` where `flag_column` is true, then drop the flag."""
    processing_time = F.when(F.col(flag_column), F.lit(run_time)).otherwise(
        F.col("processing_time")
    )
    return df.withColumn("processing_time", processing_time).drop(flag_column)


def reprocess(
    warehouse: Warehouse, run_time: datetime, feeds: Sequence[str] = TOPIC_ONLY
) -> None:
    """Reprocess `feeds` from the beginning, keeping all existing versions.

    The original Bronze rows take precedence again, so rows released from quarantine need another
    `replay_released` run.
    """
    _set_replayed(warehouse, feeds, False)
    for feed in feeds:
        marks.reset_watermark(warehouse, feed)
    refine(warehouse, run_time, feeds)


def _set_replayed(warehouse: Warehouse, feeds: Sequence[str], replayed: bool) -> None:
    table = warehouse.table("released_orders")
    if not table.is_blank():
        flag = F.when(F.col("source_table").isin(*feeds), replayed).otherwise(
            F.col("replayed")
        )
        table.replace(table.read().withColumn("replayed", flag))


def replay_released(
    warehouse: Warehouse, run_time: datetime, feeds: Sequence[str] = TOPIC_ONLY
) -> None:
    """Merge the rows released from quarantine, using the load id `redrive`.

    A released row is merged only if no Bronze row for the same order takes precedence. The Bronze
    rows are only used for comparison, and each released row is replayed once, so a replay does
    not undo a restore.
    """
    bronze_overrides = {
        "order_date": F.col("order_date").cast("string"),
        "load_id": F.lit(_REDRIVE),
    }
    is_pending = F.col("source_table").isin(*feeds) & ~F.col("replayed")
    released_df = (
        warehouse.read("released_orders")
        .where(is_pending)
        .withColumns(bronze_overrides)
    )
    (min_ingestion_date,) = released_df.agg(
        F.min("ingestion_time").cast("date")
    ).first()
    if min_ingestion_date is None:
        return
    bronze_df = _union_feeds(
        {
            feed: warehouse.table(feed).read(from_day=min_ingestion_date)
            for feed in feeds
        }
    )
    affected_keys_df = released_df.select(*orders.KEY).distinct()
    matched_df = lookup_join(
        orders.with_clean_ids(bronze_df), affected_keys_df, orders.KEY, "left_semi"
    )
    latest_df = _get_latest_valid_rows(
        matched_df.unionByName(released_df.select(*matched_df.columns)), feeds
    )
    _merge_latest_rows(
        warehouse, latest_df.where(F.col("load_id") == _REDRIVE), feeds, run_time
    )
    _set_replayed(warehouse, feeds, True)


def repair(warehouse: Warehouse, run_time: datetime) -> None:
    """Fix validity gaps and overlaps in `silver_orders`, leaving one current version per order.

    No version is removed and no order value changes. Repaired rows get `run_time` as their
    processing time, and only their date partitions are rewritten.
    """
    history = warehouse.table("silver_orders")
    history_df = history.read()
    with cached(orders.VERSIONS.misfits(history_df, "order_date")) as inconsistent_df:
        repaired_df = _update_processing_time(
            orders.VERSIONS.mend(history_df, inconsistent_df), "mended", run_time
        )
        overwrite_changed_partitions(history, repaired_df, changed=inconsistent_df)


def restore(warehouse: Warehouse, as_of: datetime, run_time: datetime) -> int:
    """Roll `silver_orders` back to `as_of` and return the previous table version.

    That version stays readable. Reopened rows get `run_time` as their processing time. Watermarks
    are left unchanged, so the rolled-back loads are not merged again.
    """
    history = warehouse.table("silver_orders")
    previous_version = history.version()
    history_df = history.read()
    restored_df = _update_processing_time(
        history_as_of(history_df, as_of), "reopened", run_time
    )
    overwrite_changed_partitions(
        history, restored_df, changed=history_df.where(changed_after(as_of))
    )
    return previous_version


def log_profile(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Append the order history's health metrics to `silver_metrics` and return the new row."""
    metrics_df = versions.profile(warehouse.read("silver_orders")).withColumns(
        {"table_name": F.lit("silver_orders"), "metric_time": F.lit(run_time)}
    )
    metrics_table = warehouse.table("silver_metrics")
    metrics_table.append(metrics_df, batch_name(run_time))
    return metrics_table.read_batch(batch_name(run_time))
