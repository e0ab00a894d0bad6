"""DuckDB SQL for the expected results of the revenue and customer reports."""

from strata.queries.common_sql import (
    CURRENT_ORDERS,
    DATED_ORDERS,
    round_hundredths,
    mean,
    money,
)

REVENUE_CUBE = f"""
SELECT ['month_status', 'month', 'status', 'total'][grouping(order_month, status) + 1]
       AS grouping_level,
       order_month, status, count(*) AS order_count, count(DISTINCT user_id) AS unique_customers,
       {money("cents")} AS total_amount, {mean("cents")} AS avg_amount
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {CURRENT_ORDERS})
GROUP BY CUBE (order_month, status) HAVING count(*) > 0
"""

ROLLING_REVENUE = f"""
SELECT order_date, cents / 100 AS revenue,
       sum(cents) OVER (ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING) / 100 AS revenue_7d,
       sum(cents) OVER (ORDER BY order_date RANGE INTERVAL 29 DAY PRECEDING) / 100 AS revenue_30d,
       sum(cents) OVER (PARTITION BY order_month ORDER BY order_date) / 100 AS revenue_mtd
FROM (SELECT order_date, order_month, coalesce(sum(earned), 0) AS cents FROM {DATED_ORDERS} GROUP BY ALL)
"""

HOURLY_DENSE_TREND = f"""
WITH counts AS (
    SELECT date_trunc('hour', order_timestamp) AS hour_timestamp, count(*) AS n
    FROM {CURRENT_ORDERS} GROUP BY 1),
hours AS (
    SELECT unnest(generate_series(min(hour_timestamp), max(hour_timestamp), INTERVAL 1 HOUR))
           AS hour_timestamp
    FROM counts),
dense AS (
    SELECT hour_timestamp, coalesce(n, 0) AS order_count
    FROM hours LEFT JOIN counts USING (hour_timestamp))
SELECT *, {round_hundredths("10000 * (order_count - prev_hour_count)", "prev_hour_count")} AS change_pct
FROM (SELECT *, lag(order_count) OVER w AS prev_hour_count,
             lag(order_count, 168) OVER w AS prev_week_count
      FROM dense WINDOW w AS (ORDER BY hour_timestamp))
"""

TOP_CUSTOMERS_MONTHLY = f"""
SELECT order_month, user_id, count(*) AS completed_orders, {money("cents")} AS total_spent,
       (rank() OVER (PARTITION BY order_month ORDER BY sum(cents) DESC))::INT AS customer_rank
FROM {DATED_ORDERS} WHERE status = 'completed' GROUP BY 1, 2 HAVING sum(cents) > 0
QUALIFY customer_rank <= 10
"""

REVENUE_CONCENTRATION = f"""
SELECT user_id, cents / 100 AS lifetime_value, row_number() OVER w AS customer_position,
       ceil(10 * row_number() OVER w / count(*) OVER ())::INT AS decile,
       sum(cents) OVER w / 100 AS cumulative_value,
       sum(cents) OVER w / sum(cents) OVER () AS cumulative_share
FROM (SELECT user_id, sum(earned) AS cents FROM {CURRENT_ORDERS} GROUP BY 1) WHERE cents > 0
WINDOW w AS (ORDER BY cents DESC, user_id)
"""

ACTIVE_CUSTOMERS_DAILY = f"""
WITH visits AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS pause
    FROM (SELECT DISTINCT user_id, order_date FROM {DATED_ORDERS}))
SELECT order_date, count(*) AS ordering_customers,
       (SELECT count(DISTINCT user_id) FROM visits recent
        WHERE recent.order_date BETWEEN v.order_date - 30 AND v.order_date) AS active_customers,
       count(*) - count(pause) AS new_customers, count(*) FILTER (pause > 30) AS returning_customers
FROM visits v GROUP BY 1
"""

COHORT_RETENTION = f"""
WITH placed AS (
    SELECT *, min(order_month) OVER (PARTITION BY user_id) AS cohort_month FROM {DATED_ORDERS}),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       cohort_size, count(DISTINCT user_id) AS active_customers,
       count(DISTINCT user_id) / cohort_size AS retention, {money("earned")} AS revenue
FROM placed JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE personal AS (
    SELECT DISTINCT order_id, user_id FROM silver_orders WHERE user_id NOT IN ('CU-GUEST', '')),
links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM personal a JOIN personal b USING (order_id)),
reached(user_id, other) AS (
    SELECT user_id, user_id FROM silver_orders
    UNION SELECT user_id, there FROM reached JOIN links ON here = other)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""
