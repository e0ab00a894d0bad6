"""Gold aggregates and the date dimension.

`orders_df` is always the output of `orders.current_orders`. Revenue includes only completed orders;
order value metrics cover all orders, regardless of status.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import (
    is_finite,
    mean_amount,
    round_to_cents,
    total_amount,
    divide_to_two_decimals,
)
from strata.plans.orders import has_status

# A customer is active for this many days after an order.
ACTIVE_DAYS = 30
# The date dimension covers this many days (five years) before and after today.
CALENDAR_DAYS = 1825


def daily(orders_df: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue and order values by date. Undated orders form one row."""
    finite_amount = F.when(is_finite(F.col("amount")), F.col("amount"))
    # Run the distinct count separately, or all other metrics are shuffled per date and customer.
    by_day = orders_df.groupBy(F.col("order_date").alias("day"))
    customer_counts_df = by_day.agg(
        F.count_distinct("user_id").alias("unique_customers")
    )
    metrics_df = orders_df.groupBy("order_date").agg(
        F.date_format("order_date", "yyyyMMdd").alias("order_day_key"),
        F.count("*").alias("total_orders"),
        F.count_if(has_status("completed")).alias("completed_orders"),
        F.count_if(has_status("failed")).alias("failed_orders"),
        total_amount(F.col("earned")).alias("total_revenue"),
        mean_amount(F.col("money")).alias("avg_order_value"),
        round_to_cents(F.min(finite_amount)).alias("min_order_value"),
        round_to_cents(F.max(finite_amount)).alias("max_order_value"),
    )
    columns = [*metrics_df.columns]
    columns.insert(columns.index("total_revenue"), "unique_customers")
    return metrics_df.join(
        customer_counts_df, F.col("order_date").eqNullSafe(F.col("day"))
    ).select(columns)


def is_active(today: date) -> Column:
    """Return whether `last_order_date` is at most `ACTIVE_DAYS` old, or null if it is null."""
    return F.col("last_order_date") >= today - timedelta(ACTIVE_DAYS)


def customers(orders_df: DataFrame, today: date) -> DataFrame:
    """Aggregate orders, spend, lifetime value, order frequency and activity per customer."""
    revenue = F.col("earned")
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    metrics_df = orders_df.groupBy("user_id").agg(
        F.count("*").alias("total_orders"),
        F.count_if(has_status("completed")).alias("completed_orders"),
        total_amount(revenue).alias("total_spent"),
        mean_amount(revenue).alias("avg_completed_order_value"),
        first_date.alias("first_order_date"),
        last_date.alias("last_order_date"),
        total_amount(revenue).alias("customer_lifetime_value"),
        divide_to_two_decimals(
            F.datediff(last_date, first_date), F.count("*") - 1
        ).alias("order_frequency_days"),
    )
    return metrics_df.withColumn("is_active", is_active(today))


def hourly(orders_df: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and average order value for each hour that has orders."""
    hour = F.col("hour_timestamp")
    return (
        orders_df.where(F.col("order_timestamp").isNotNull())
        .withColumn("hour_timestamp", F.date_trunc("hour", "order_timestamp"))
        .groupBy(hour)
        .agg(
            hour.cast("date").alias("order_date"),
            F.hour(hour).alias("order_hour"),
            F.count("*").alias("order_count"),
            total_amount(F.col("earned")).alias("total_revenue"),
            mean_amount(F.col("money")).alias("avg_order_value"),
        )
    )


def build_date_dimension(spark: SparkSession, today: date | None) -> DataFrame:
    """Build one row of calendar attributes per day around `today`; empty if `today` is None."""
    full_date = F.col("full_date")
    offsets_df = spark.range(-CALENDAR_DAYS, CALENDAR_DAYS + 1, numPartitions=1)
    offset_date = F.date_add(F.lit(today).cast("date"), F.col("id").cast("int"))
    dates_df = offsets_df.select(offset_date.alias("full_date")).where(
        full_date.isNotNull()
    )
    return dates_df.withColumns(
        {
            "date_key": F.date_format(full_date, "yyyyMMdd"),
            "year": F.year(full_date),
            "month": F.month(full_date),
            "day": F.dayofmonth(full_date),
            "day_of_week": F.dayofweek(full_date),
            "quarter": F.quarter(full_date),
            "week_of_year": F.weekofyear(full_date),
            "is_weekend": F.weekday(full_date) >= 5,
            "month_name": F.date_format(full_date, "MMMM"),
            "day_name": F.date_format(full_date, "EEEE"),
        }
    )
