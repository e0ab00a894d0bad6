"""SQL definitions of the three BI views, with Gold table names as placeholders in braces.

The views apply no sorting or row limit; both are left to consumers.
"""

from pyspark.sql import DataFrame

from strata.operators.ranking import descending_rank_sql

_DAILY_ORDERS = """
SELECT full_date, day_name, is_weekend, total_orders, completed_orders, failed_orders,
       unique_customers, total_revenue, avg_order_value
FROM {gold_daily} JOIN {date_dimension} ON order_date = full_date
"""

_PAYING_CUSTOMERS = """(
    SELECT user_id, total_orders, completed_orders, total_spent, avg_completed_order_value,
           first_order_date, last_order_date, customer_lifetime_value, order_frequency_days,
           is_active
    FROM {gold_customers} WHERE customer_lifetime_value > 0)"""

# The window is partitioned by month, so each month's first hour uses the previous month's last hour.
# The percentage change uses integer arithmetic to round half away from zero.
_HOURLY_TRENDS = """
WITH hours AS (SELECT *, trunc(order_date, 'month') AS month FROM {gold_hourly}),
months AS (
    SELECT month, lag(max_by(order_count, hour_timestamp)) OVER (ORDER BY month) AS carried
    FROM hours GROUP BY month),
paired AS (
    SELECT hour_timestamp, order_date, order_hour, order_count, total_revenue, avg_order_value,
           coalesce(lag(order_count) OVER (PARTITION BY month ORDER BY hour_timestamp), carried)
           AS prev_hour_count
    FROM hours JOIN months USING (month))
SELECT *, ((20000 * (order_count - prev_hour_count)
            + if(order_count < prev_hour_count, -1, 1) * prev_hour_count)
           div (2 * nullif(prev_hour_count, 0))) / 100 AS hour_over_hour_change_pct
FROM paired
"""

DEFINITIONS = {
    # Daily metrics within the date dimension's range, with day-of-week attributes.
    "view_daily_orders": _DAILY_ORDERS,
    # Paying customers ranked by lifetime value; ties share a rank and leave a gap.
    "view_ranked_customers": descending_rank_sql(
        _PAYING_CUSTOMERS, "customer_lifetime_value", "user_id", "customer_rank"
    ),
    # Hourly metrics with the percentage change from the previous hour that had orders.
    "view_hourly_trends": _HOURLY_TRENDS,
}


def create_temp_view(name: str, **tables: DataFrame) -> DataFrame:
    """Build the named view from the given DataFrames, register it as a temp view and return it."""
    spark = next(iter(tables.values())).sparkSession
    source_tables = {
        table: df for table, df in tables.items() if f"{{{table}}}" in DEFINITIONS[name]
    }
    view_df = spark.sql(DEFINITIONS[name], **source_tables)
    view_df.createOrReplaceTempView(name)
    return view_df
