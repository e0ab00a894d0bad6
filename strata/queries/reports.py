"""Revenue and customer reports built from Silver."""

from pyspark.sql import DataFrame, SparkSession

from strata.plans import customers, revenue
from strata.queries.snapshot import Snapshot


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, amounts and distinct customers by month and status, with all subtotals."""
    return revenue.cube(Snapshot(spark, folder).history())


def rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue with rolling 7-day, rolling 30-day and month-to-date totals."""
    return revenue.rolling(Snapshot(spark, folder).history())


def hourly_dense_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled hourly order counts with hour-over-hour and week-over-week comparisons."""
    return revenue.dense_hours(Snapshot(spark, folder).history())


def top_customers_monthly(
    spark: SparkSession, folder: str, *, places: int = 10
) -> DataFrame:
    """Return the highest-spending customers of each month, including ties."""
    return customers.monthly_top(Snapshot(spark, folder).history(), places)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all paying customers by lifetime value, with decile and cumulative revenue share."""
    return customers.concentration(Snapshot(spark, folder).history())


def active_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count ordering, active, new and returning customers per day."""
    return customers.daily_activity(Snapshot(spark, folder).history())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts, grouped by first order month."""
    return customers.cohort_retention(Snapshot(spark, folder).history())


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of accounts linked by shared order IDs."""
    return customers.linked_accounts(Snapshot(spark, folder).history())
