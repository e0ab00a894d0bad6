"""Streaming metrics aggregated by time window.

These aggregations have no watermark, so late rows are never dropped. Their state grows by only a
few rows per hour regardless of input volume. Each batch upserts the windows that it changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.money import to_money, total_amount
from strata.jobs.failures import Alert, Notify, log_alert
from strata.jobs.writes import upsert
from strata.plans import orders
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream


def count_hourly_updates(
    warehouse: Warehouse, topic_rows: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Update `live_hourly` with the count and total amount of valid rows by event hour and status."""
    metrics = (
        orders.valid_orders(topic_rows)
        .groupBy(
            F.date_trunc("hour", orders.event_time()).alias("hour_timestamp"), "status"
        )
        .agg(
            F.count("*").alias("update_count"),
            total_amount(to_money(F.col("amount"))).alias("total_amount"),
        )
    )
    table = warehouse.table("live_hourly")
    table.create()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        upsert(table, batch_df, ["hour_timestamp", "status"], batch_name)

    return run_stream(warehouse, "live_hourly", metrics, process_batch, every, "update")


def compute_reject_rates(rows: DataFrame, limit: float) -> DataFrame:
    """Compute reject rates in 1-hour windows sliding by 15 minutes, setting `alert` above `limit`."""
    reject_rate = F.count_if("is_rejected") / F.count("*")
    aggregations = {
        "row_count": F.count("*"),
        "rejected_rows": F.count_if("is_rejected"),
        "reject_share": reject_rate,
        "alert": reject_rate > limit,
    }
    return (
        rows.select("ingestion_time", orders.verdict().isNotNull().alias("is_rejected"))
        .groupBy(F.window("ingestion_time", "1 hour", "15 minutes"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )


def watch_reject_rate(
    warehouse: Warehouse,
    rows: DataFrame,
    every: timedelta | None = None,
    limit: float = 0.2,
    notify: Notify = log_alert,
) -> StreamingQuery:
    """Incrementally update `live_reject_rate` and alert when windows newly exceed `limit`."""
    table = warehouse.table("live_reject_rate")
    table.create()

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        existing_alerts = table.read().where("alert")
        upsert(table, batch_df, ["window_start"], batch_name)
        new_alerts = (
            table.read().where("alert").join(existing_alerts, "window_start", "anti")
        )
        count, max_rate = new_alerts.agg(F.count("*"), F.max("reject_share")).first()
        if count:
            notify(
                Alert(
                    "WARNING",
                    f"up to {max_rate:.0%} of rows are invalid in {count} window(s)",
                )
            )

    metrics = compute_reject_rates(rows, limit)
    return run_stream(
        warehouse, "live_reject_rate", metrics, process_batch, every, "update"
    )
