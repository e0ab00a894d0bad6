"""Queries that publish Gold from current Silver records or run the end-to-end pipeline."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import gold, workflow
from strata.jobs.failures import raise_or_log_failures
from strata.operators.history import history_as_of
from strata.plans import gold as figures
from strata.plans.orders import current_orders
from strata.plans.views import create_temp_view
from strata.queries.snapshot import CLOSING_TIME, GOLD_TIME, LANDING_TIME, Snapshot
from strata.settings import load_settings
from strata.sources.warehouse import Warehouse

_Publisher = Callable[[Warehouse, DataFrame, datetime], None]


def orders_end_to_end(
    spark: SparkSession,
    folder: str,
    *,
    run_time: datetime = LANDING_TIME,
    strict: bool = False,
) -> DataFrame:
    """Ingest the topic, transform, publish, validate and monitor; return the published daily view.

    A failed check is logged as a failed run, or raised after the last task if `strict` is set.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse("bronze_kafka", "silver_orders", "silver_marks")
    settings = replace(load_settings(), recorded_topic=snapshot.path("topic_messages"))
    report = workflow.run_all(warehouse, settings, clock=lambda: run_time)
    raise_or_log_failures(report.failures, strict)
    view_df = report.published["view_daily_orders"]
    return view_df.select(*view_df.drop("unique_customers").columns, "unique_customers")


def gold_publish(
    spark: SparkSession, folder: str, *, run_time: datetime = GOLD_TIME
) -> DataFrame:
    """Rebuild the Gold tables, date dimension and views; return control totals for each."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    return gold.control_totals(gold.publish(warehouse, run_time))


def _publish_and_read(
    spark: SparkSession,
    folder: str,
    table_name: str,
    publish_fn: _Publisher,
    run_time: datetime,
) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    publish_fn(warehouse, snapshot.history(), run_time)
    return warehouse.read(table_name).drop("processing_timestamp")


def gold_daily(
    spark: SparkSession, folder: str, *, run_time: datetime = GOLD_TIME
) -> DataFrame:
    """Publish order counts, revenue, order values and distinct customers per day."""
    return _publish_and_read(spark, folder, "gold_daily", gold.publish_daily, run_time)


def gold_customers(
    spark: SparkSession, folder: str, *, run_time: datetime = GOLD_TIME
) -> DataFrame:
    """Publish order counts, spend, lifetime value, order frequency and activity per customer."""
    return _publish_and_read(
        spark, folder, "gold_customers", gold.publish_customers, run_time
    )


def gold_hourly(
    spark: SparkSession, folder: str, *, run_time: datetime = GOLD_TIME
) -> DataFrame:
    """Publish order counts, revenue and average order value per hour."""
    return _publish_and_read(
        spark, folder, "gold_hourly", gold.publish_hourly, run_time
    )


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the date dimension covering five years before and after the latest Silver run."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    (latest_run_date,) = (
        snapshot.history().agg(F.max("processing_time").cast("date")).first()
    )
    gold.publish_date_dimension(warehouse, latest_run_date)
    return warehouse.read("date_dimension")


def view_daily_orders(
    spark: SparkSession, folder: str, *, run_time: datetime = GOLD_TIME
) -> DataFrame:
    """Create a temp view of daily metrics with date dimension attributes."""
    daily_df = figures.daily(current_orders(Snapshot(spark, folder).history()))
    date_dim_df = figures.build_date_dimension(spark, run_time.date())
    return create_temp_view(
        "view_daily_orders", gold_daily=daily_df, date_dimension=date_dim_df
    )


def view_ranked_customers(
    spark: SparkSession, folder: str, *, run_time: datetime = GOLD_TIME
) -> DataFrame:
    """Create a temp view of all paying customers, ranked by lifetime value."""
    customers_df = gold_customers(spark, folder, run_time=run_time)
    return create_temp_view("view_ranked_customers", gold_customers=customers_df)


def view_hourly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Create a temp view of hourly metrics with the hour-over-hour change."""
    hourly_df = figures.hourly(current_orders(Snapshot(spark, folder).history()))
    return create_temp_view("view_hourly_trends", gold_hourly=hourly_df)


def gold_daily_incremental(
    spark: SparkSession,
    folder: str,
    *,
    built_at: datetime = CLOSING_TIME,
    run_time: datetime = GOLD_TIME,
) -> DataFrame:
    """Publish the daily table as of `built_at`, then overwrite only the dates changed since."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    gold.publish_daily(
        warehouse, history_as_of(warehouse.read("silver_orders"), built_at), built_at
    )
    gold.refresh_daily(warehouse, built_at, run_time)
    return (
        warehouse.read("gold_daily")
        .withColumn("refreshed", F.col("processing_timestamp") == run_time)
        .drop(
            "order_day_key",
            "min_order_value",
            "max_order_value",
            "processing_timestamp",
        )
    )


def gold_hourly_incremental(
    spark: SparkSession,
    folder: str,
    *,
    built_at: datetime = CLOSING_TIME,
    run_time: datetime = GOLD_TIME,
) -> DataFrame:
    """Publish the hourly table as of `built_at`, then overwrite only the dates changed since."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    gold.publish_hourly(
        warehouse, history_as_of(warehouse.read("silver_orders"), built_at), built_at
    )
    gold.refresh_hourly(warehouse, built_at, run_time)
    hourly_df = warehouse.read("gold_hourly")
    is_refreshed = F.col("processing_timestamp") == run_time
    return hourly_df.withColumn("refreshed", is_refreshed).drop("processing_timestamp")


def gold_customers_upsert(
    spark: SparkSession,
    folder: str,
    *,
    built_at: datetime = CLOSING_TIME,
    run_time: datetime = GOLD_TIME,
) -> DataFrame:
    """Publish the customer table as of `built_at`, then upsert only the customers changed since."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    history_df = warehouse.read("silver_orders")
    gold.publish_customers(warehouse, history_as_of(history_df, built_at), built_at)
    existing_df = warehouse.read("gold_customers").select(
        "user_id", F.lit(True).alias("was_known")
    )
    gold.refresh_customers(warehouse, built_at, run_time)
    action = (
        F.when(F.col("was_known").isNull(), "inserted")
        .when(F.col("processing_timestamp") == run_time, "updated")
        .otherwise("kept")
    )
    metric_cols = ("total_orders", "completed_orders", "total_spent")
    return (
        warehouse.read("gold_customers")
        .join(existing_df, "user_id", "left")
        .select(
            "user_id",
            *metric_cols,
            "first_order_date",
            "last_order_date",
            action.alias("action"),
        )
    )
