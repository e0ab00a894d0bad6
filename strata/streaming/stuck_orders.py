"""Detection of orders that stay pending past a timeout.

The stream stores one row per order that has been pending, plus an ingestion-time high-water mark.
An order is overdue once that mark passes its deadline, even if no more rows arrive for the order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.jobs.writes import apply_diff
from strata.operators.skew import lookup_join
from strata.operators.union import union_all
from strata.plans import orders
from strata.session import cached
from strata.sources.tables import AppendTable, VersionedTable
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream

PENDING_TIMEOUT = timedelta(hours=24)


def compute_pending_periods(observations: DataFrame, patience: timedelta) -> DataFrame:
    """Return when each order first became pending, its deadline, and when it left that status."""
    time_col = F.col("ingestion_time")
    is_pending = F.col("is_pending")
    pending_since = F.col("pending_since")
    start_times = (
        observations.where(is_pending)
        .groupBy(*orders.KEY)
        .agg(F.min(time_col).alias("pending_since"))
    )
    return (
        lookup_join(observations, start_times, orders.KEY, "inner")
        .groupBy(*orders.KEY, pending_since)
        .agg(
            F.min(F.when(~is_pending & (time_col >= pending_since), time_col)).alias(
                "resolved_at"
            )
        )
        .withColumn("deadline", pending_since + F.lit(patience))
    )


def _update_pending_periods(
    periods_table: VersionedTable,
    observations_table: AppendTable,
    batch_name: str,
    patience: timedelta,
) -> None:
    """Recompute the pending periods for a batch's orders.

    A stored period summarizes all earlier observations. Those on or after the batch's earliest date
    are reread, because a late-arriving row can move the start of a period before them.
    """
    batch_df = observations_table.read_batch(batch_name)
    key_cols = list(orders.KEY)
    (start_date,) = batch_df.agg(F.min("ingestion_date")).first()
    if start_date is None:
        return
    with (
        cached(batch_df.select(*key_cols).distinct()) as batch_keys,
        cached(periods_table.read().join(batch_keys, key_cols, "semi")) as existing,
    ):
        unpivot_expr = "stack(2, pending_since, true, resolved_at, false) AS (ingestion_time, is_pending)"
        recent = lookup_join(
            observations_table.read(from_day=start_date),
            batch_keys,
            key_cols,
            "left_semi",
        )
        observations = union_all([existing.selectExpr(*key_cols, unpivot_expr), recent])
        apply_diff(
            periods_table,
            existing,
            compute_pending_periods(observations, patience),
            key_cols,
            batch_name,
        )


def watch_pending(
    warehouse: Warehouse,
    topic_rows: DataFrame,
    every: timedelta | None = None,
    patience: timedelta = PENDING_TIMEOUT,
) -> StreamingQuery:
    """Incrementally update `waiting_orders` and the high-water mark in `pending_clock`."""
    warehouse.create("waiting_orders", "pending_clock")
    observations_table = warehouse.table("pending_sightings")
    periods_table = warehouse.table("waiting_orders")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        valid = orders.valid_orders(batch_df).withColumn(
            "is_pending", orders.has_status("pending")
        )
        observations = valid.select(*orders.KEY, "ingestion_time", "is_pending")
        observations_table.append(observations, batch_name, many_days=True)
        _update_pending_periods(periods_table, observations_table, batch_name, patience)
        # Advance the high-water mark last, so orders this batch resolves do not appear overdue.
        high_water_mark = batch_df.agg(F.max("ingestion_time").alias("ingestion_time"))
        warehouse.table("pending_clock").append(high_water_mark, batch_name)

    stream = topic_rows.select(*orders.KEY, *orders.STATE, "ingestion_time")
    return run_stream(warehouse, "waiting_orders", stream, process_batch, every)


def find_overdue_orders(warehouse: Warehouse) -> DataFrame:
    """Return orders that are overdue as of the high-water mark, including those resolved late."""
    high_water_mark = (
        warehouse.read("pending_clock").select(F.max("ingestion_time")).scalar()
    )
    candidates = warehouse.read("waiting_orders").where(
        "resolved_at IS NULL OR resolved_at > deadline"
    )
    return candidates.where(F.col("deadline") < high_water_mark).drop("pending_date")
