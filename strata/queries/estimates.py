"""Sketch-based approximate metrics and machine learning queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from strata.functions.times import now
from strata.jobs import learning
from strata.plans import sketches
from strata.queries.snapshot import Snapshot


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily customer sketches and merge them to estimate distinct counts for longer periods."""
    snapshot = Snapshot(spark, folder)
    sketch_table = snapshot.warehouse().table("customer_sketches")
    sketch_table.replace(sketches.daily_customer_sketches(snapshot.history()))
    return sketches.unique_customers(sketch_table.read())


def approx_feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order counts and overlap for each pair of feeds without a row-level join."""
    return sketches.feed_overlap(Snapshot(spark, folder).feeds())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of the order value per month and status."""
    return sketches.order_value_percentiles(Snapshot(spark, folder).history())


def approx_ingestion_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily percentiles of the ingestion latency from producer to Bronze."""
    return sketches.ingestion_delay(Snapshot(spark, folder).table("bronze_kafka"))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot user and order keys in the Kafka feed, e.g. from shared logins or retry loops."""
    return sketches.flooding_ids(Snapshot(spark, folder).table("bronze_kafka"))


def customer_segments(
    spark: SparkSession, folder: str, *, today: date = date(2024, 12, 31)
) -> DataFrame:
    """Cluster customers into four marketing segments by recency, frequency and spend (RFM)."""
    return learning.train_customer_segments(
        Snapshot(spark, folder).warehouse("silver_orders"), today
    )


def customer_churn_scores(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: date = date(2024, 12, 1),
    days: int = 31,
) -> DataFrame:
    """Score each customer's risk of placing no order in the `days` days starting at `cutoff`."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    return learning.score_churn(warehouse, cutoff, timedelta(days), now())


def order_failure_risk(
    spark: SparkSession, folder: str, *, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Train on completed and failed orders before `cutoff` and score later ones for failure risk."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    return learning.score_failure_risk(warehouse, cutoff, now())


def daily_orders_forecast(
    spark: SparkSession,
    folder: str,
    *,
    learn_from: date = date(2024, 1, 1),
    start: date = date(2024, 12, 4),
) -> DataFrame:
    """Forecast four weeks of daily orders from `start`, alongside baseline and actual counts."""
    warehouse = Snapshot(spark, folder).warehouse("silver_orders")
    return learning.forecast_volume(warehouse, learn_from, start, now())
