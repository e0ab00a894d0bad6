"""Streaming daily metrics that count each order once, in its latest state.

A streaming aggregation cannot retract earlier contributions. Instead, the stream keeps one row per
order in `live_orders`, partitioned by order date, and re-aggregates only the affected dates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.sieve import prefilter
from strata.plans import gold, orders
from strata.session import cached
from strata.sources.days import collect_partition_dates, date_partition_filter
from strata.sources.tables import VersionedTable
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream

_ENTRY_COLUMNS = (*orders.OFFSET_PRECEDENCE, *orders.STATE)


def _filter_newer_orders(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return orders that are new or supersede their stored row, with the old order date in `left`."""
    new_entry = F.struct(*_ENTRY_COLUMNS)
    old_entry = F.col("old")
    joined = incoming.join(
        stored.select(*orders.KEY, new_entry.alias("old")), list(orders.KEY), "left"
    )
    return (
        joined.where(old_entry.isNull() | (new_entry > old_entry))
        .withColumn("left", old_entry["order_date"])
        .drop("old")
    )


def _apply_updates(
    orders_table: VersionedTable,
    daily_table: VersionedTable,
    updates: DataFrame,
    batch_name: str,
) -> None:
    dates = collect_partition_dates(
        updates, "explode(array(order_date, coalesce(left, order_date)))"
    )
    existing = orders_table.read(within=orders_table.layout.partitions_on(dates))
    candidates, unaffected = prefilter(existing, updates, orders.KEY)
    unmatched = candidates.join(updates, list(orders.KEY), "anti")
    merged = unmatched.unionByName(unaffected).unionByName(updates.drop("left"))
    metrics = gold.daily(orders.with_money(merged)).select(*daily_table.schema().names)
    # Write the orders last, so a batch retried before that commit recomputes the same metrics.
    daily_table.replace(
        daily_table.read()
        .where(~date_partition_filter("order_date", dates))
        .unionByName(metrics),
        batch_name,
    )
    orders_table.replace_days(merged, dates, batch_name)


def maintain_daily(
    warehouse: Warehouse, topic_rows: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Incrementally update `live_daily` from the order stream."""
    orders_table = warehouse.table("live_orders")
    daily_table = warehouse.table("live_daily")
    daily_table.create()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if orders_table.last_batch() != batch_name:
            with cached(orders.latest_valid_orders(batch_df)) as incoming:
                stored = orders_table.read().join(incoming, list(orders.KEY), "semi")
                with cached(_filter_newer_orders(incoming, stored)) as updates:
                    _apply_updates(orders_table, daily_table, updates, batch_name)

    stream = topic_rows.select(*orders.KEY, *_ENTRY_COLUMNS)
    return run_stream(warehouse, "live_daily", stream, process_batch, every)
