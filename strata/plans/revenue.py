"""Reports on revenue and order volume over time, from the current Silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import percent_change, divide_money, total_amount, sum_money
from strata.operators.series import hourly_counts
from strata.plans import orders

_MAX_DAYS_PER_MONTH = 31


def cube(history: DataFrame) -> DataFrame:
    """Aggregate orders, amounts and distinct customers by month and status, with all subtotals."""
    month = F.trunc("order_date", "month").alias("order_month")
    # The cube expands each input row into four, so pre-aggregate by month, status and customer.
    by_customer_df = (
        orders.current_orders(history)
        .groupBy(month, "status", "user_id")
        .agg(
            F.count("*").alias("rows"),
            sum_money(F.col("money")).alias("sum"),
            F.count("money").alias("n"),
        )
    )
    grouping_levels = F.lit(["month_status", "month", "status", "total"])
    metrics = {
        "order_count": F.sum("rows"),
        "unique_customers": F.count_distinct("user_id"),
        "total_amount": total_amount(F.col("sum")),
        "avg_amount": divide_money(sum_money(F.col("sum")), F.sum("n")),
    }
    return (
        by_customer_df.cube("order_month", "status")
        .agg(
            F.get(grouping_levels, F.grouping_id().cast("int")).alias("grouping_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grouping_level", "order_month", "status", *metrics)
    )


def rolling(history: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, trailing 30-day and month-to-date revenue per order date.

    Each daily total is exploded onto the dates it contributes to, so no gap filling is needed.
    """
    day_offset = F.col("age")
    revenue = F.col("earned")
    period_filters = {
        "revenue": day_offset == 0,
        "revenue_7d": day_offset < 7,
        "revenue_30d": day_offset < 30,
        "revenue_mtd": day_offset < F.dayofmonth("order_date"),
    }
    return (
        orders.dated_orders(history)
        .groupBy("order_date")
        .agg(sum_money(revenue).alias("earned"))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_MAX_DAYS_PER_MONTH - 1)))
        )
        .withColumn("order_date", F.date_add("order_date", day_offset))
        .groupBy("order_date")
        .agg(
            F.bool_or(day_offset == 0).alias("has_orders"),
            *(
                total_amount(F.when(in_period, revenue)).alias(name)
                for name, in_period in period_filters.items()
            ),
        )
        .where("has_orders")
        .drop("has_orders")
    )


def dense_hours(history: DataFrame) -> DataFrame:
    """Return gap-filled hourly order counts with their one-hour and one-week lags."""
    lag_hours = {"order_count": 0, "prev_hour_count": 1, "prev_week_count": 168}
    hourly_df = hourly_counts(history.where("is_current"), "order_timestamp", lag_hours)
    return hourly_df.withColumn(
        "change_pct", percent_change(hourly_df.prev_hour_count, hourly_df.order_count)
    )
