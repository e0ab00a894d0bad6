"""DuckDB reference SQL for the ML query columns that do not depend on a trained model."""

from strata.queries.common_sql import DATED_ORDERS, money

SEGMENT_FEATURES = f"""
SELECT user_id, DATE '2024-12-31' - max(order_date) AS recency_days, count(*) AS total_orders,
       {money("earned")} AS total_spent
FROM {DATED_ORDERS} WHERE order_date <= '2024-12-31' GROUP BY 1
"""

CHURN_FEATURES = f"""
SELECT user_id, count(*) FILTER (order_month < '2024-12-01') AS prior_orders,
       DATE '2024-12-01' - max(order_date) FILTER (order_month < '2024-12-01') AS recency_days,
       NOT bool_or(order_month = '2024-12-01') AS churned
FROM {DATED_ORDERS} GROUP BY 1 HAVING prior_orders > 0
"""

SCORED_ORDERS = f"""
SELECT order_id, user_id, valid_from, amount, status = 'failed' AS failed FROM {DATED_ORDERS}
WHERE status IN ('completed', 'failed') AND isfinite(amount) AND amount >= 0
  AND order_date >= '2024-11-01'
"""

DAILY_ACTUALS = f"""
WITH counts AS (SELECT order_date - DATE '2024-12-04' AS n, count(*) AS k FROM {DATED_ORDERS} GROUP BY 1)
SELECT DATE '2024-12-04' + range::INT AS order_date,
       coalesce((SELECT k FROM counts WHERE n = range), 0) AS actual_orders,
       coalesce((SELECT k FROM counts WHERE n = range % 7 - 7), 0) AS baseline_orders
FROM range(28)
"""
