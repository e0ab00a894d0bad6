"""DuckDB reference SQL for the Gold queries."""

from strata.queries.common_sql import (
    CLOSING_TIME,
    CURRENT_ORDERS,
    TOPIC_WATERMARK,
    round_hundredths,
    mean,
    merge_history,
    money,
    with_cents,
    latest_valid_orders,
)


def _daily(current: str) -> str:
    return f"""
        SELECT order_date, strftime(order_date, '%Y%m%d') AS order_day_key,
               count(*) AS total_orders, count(*) FILTER (status = 'completed') AS completed_orders,
               count(*) FILTER (status = 'failed') AS failed_orders,
               count(DISTINCT user_id) AS unique_customers, {money("earned")} AS total_revenue,
               {mean("cents")} AS avg_order_value, min(cents) / 100 AS min_order_value,
               max(cents) / 100 AS max_order_value
        FROM {current} GROUP BY ALL"""


def daily_view(current: str, run_date: str) -> str:
    """Return SQL for the daily orders view over the given current order versions."""
    return f"""
        SELECT order_date AS full_date, dayname(order_date) AS day_name,
               isodow(order_date) > 5 AS is_weekend, total_orders, completed_orders, failed_orders,
               unique_customers, total_revenue, avg_order_value
        FROM ({_daily(current)}) WHERE abs(order_date - DATE '{run_date}') <= 1825"""


GOLD_DAILY = _daily(CURRENT_ORDERS)

_FREQUENCY = round_hundredths(
    "100 * (max(order_date) - min(order_date))", "count(*) - 1"
)


def _customers(current: str) -> str:
    return f"""
        SELECT user_id, count(*) AS total_orders,
               count(*) FILTER (status = 'completed') AS completed_orders,
               {money("earned")} AS total_spent, {mean("earned")} AS avg_completed_order_value,
               min(order_date) AS first_order_date, max(order_date) AS last_order_date,
               {money("earned")} AS customer_lifetime_value, {_FREQUENCY} AS order_frequency_days,
               max(order_date) >= DATE '2024-12-01' AS is_active
        FROM {current} GROUP BY 1"""


def _hourly(current: str) -> str:
    return f"""
        SELECT date_trunc('hour', order_timestamp) AS hour_timestamp,
               order_timestamp::DATE AS order_date, hour(order_timestamp)::INT AS order_hour,
               count(*) AS order_count,
               {money("earned")} AS total_revenue, {mean("cents")} AS avg_order_value
        FROM {current} WHERE order_timestamp IS NOT NULL GROUP BY 1, 2, 3"""


def ranked_view(current: str) -> str:
    """Return SQL for the ranked customers view over the given current order versions."""
    return f"""
        SELECT *, rank() OVER (ORDER BY customer_lifetime_value DESC) AS customer_rank
        FROM ({_customers(current)}) WHERE customer_lifetime_value > 0"""


def hourly_view(current: str) -> str:
    """Return SQL for the hourly trends view over the given current order versions."""
    return f"""
        SELECT *, {round_hundredths("10000 * (order_count - prev_hour_count)", "prev_hour_count")}
                  AS hour_over_hour_change_pct
        FROM (SELECT *, lag(order_count) OVER (ORDER BY hour_timestamp) AS prev_hour_count
              FROM ({_hourly(current)}))"""


GOLD_CUSTOMERS = _customers(CURRENT_ORDERS)

GOLD_HOURLY = _hourly(CURRENT_ORDERS)

DATE_DIMENSION = """
SELECT d AS full_date, strftime(d, '%Y%m%d') AS date_key, year(d)::INT AS year,
       month(d)::INT AS month, day(d)::INT AS day, dayofweek(d)::INT + 1 AS day_of_week,
       quarter(d)::INT AS quarter, week(d)::INT AS week_of_year, isodow(d) > 5 AS is_weekend,
       monthname(d) AS month_name, dayname(d) AS day_name
FROM (SELECT max(processing_time)::DATE + unnest(range(-1825, 1826))::INT AS d FROM silver_orders)
WHERE d IS NOT NULL
"""

VIEW_DAILY_ORDERS = daily_view(CURRENT_ORDERS, "2024-12-31")

VIEW_RANKED_CUSTOMERS = ranked_view(CURRENT_ORDERS)

VIEW_HOURLY_TRENDS = hourly_view(CURRENT_ORDERS)

_COVERED = {
    "gold_daily": (GOLD_DAILY, "true"),
    "gold_customers": (GOLD_CUSTOMERS, "true"),
    "gold_hourly": (GOLD_HOURLY, "order_timestamp IS NOT NULL"),
    "view_daily_orders": (
        VIEW_DAILY_ORDERS,
        "abs(order_date - DATE '2024-12-31') <= 1825",
    ),
    "view_ranked_customers": (
        VIEW_RANKED_CUSTOMERS,
        f"user_id IN (SELECT user_id FROM ({VIEW_RANKED_CUSTOMERS}))",
    ),
    "view_hourly_trends": (VIEW_HOURLY_TRENDS, "order_timestamp IS NOT NULL"),
}

GOLD_PUBLISH = (
    "".join(
        f"""SELECT '{name}' AS object_name, (SELECT count(*) FROM ({query})) AS row_count,
                   count(*) AS order_count, {money("earned")} AS revenue
            FROM {CURRENT_ORDERS} WHERE {predicate} UNION ALL """
        for name, (query, predicate) in _COVERED.items()
    )
    + "SELECT 'date_dimension', 3651, NULL, NULL"
)

_CHANGED = f"(FROM silver_orders WHERE valid_from > {CLOSING_TIME} OR valid_to > {CLOSING_TIME})"

GOLD_DAILY_INCREMENTAL = f"""
SELECT * EXCLUDE (order_day_key, min_order_value, max_order_value),
       EXISTS (SELECT 1 FROM {_CHANGED} c WHERE c.order_date IS NOT DISTINCT FROM d.order_date)
       AS refreshed
FROM ({GOLD_DAILY}) d
"""

GOLD_HOURLY_INCREMENTAL = f"""
SELECT *, EXISTS (SELECT 1 FROM {_CHANGED} c WHERE c.order_timestamp::DATE = h.order_date)
          AS refreshed
FROM ({GOLD_HOURLY}) h
"""

GOLD_CUSTOMERS_UPSERT = f"""
SELECT user_id, total_orders, completed_orders, total_spent, first_order_date, last_order_date,
       CASE WHEN user_id NOT IN (
                SELECT user_id FROM silver_orders
                WHERE valid_from <= {CLOSING_TIME} AND (is_current OR valid_to > {CLOSING_TIME}))
            THEN 'inserted'
            WHEN user_id IN (SELECT user_id FROM {_CHANGED}) THEN 'updated'
            ELSE 'kept' END AS action
FROM ({GOLD_CUSTOMERS})
"""

_LANDING_TIME = "TIMESTAMPTZ '2025-04-22 00:00:00+00'"

_UNREAD_AFTER_LANDING = f"""(
    WITH texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS body FROM topic_messages),
    objects AS MATERIALIZED (SELECT * FROM texts WHERE json_valid(body))
    SELECT * FROM (
        SELECT * FROM bronze_kafka
        UNION ALL BY NAME
        SELECT kafka_partition, kafka_offset, {_LANDING_TIME} AS ingestion_time,
               body ->> '$.order_id' AS order_id, body ->> '$.user_id' AS user_id,
               body ->> '$.order_date' AS order_date, body ->> '$.status' AS status,
               CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (body ->> '$.amount')::DOUBLE END AS amount
        FROM objects)
    WHERE ingestion_time > {TOPIC_WATERMARK})"""

_AFTER_LANDING = merge_history(
    "silver_orders", latest_valid_orders(_UNREAD_AFTER_LANDING), _LANDING_TIME
)

ORDERS_END_TO_END = f"""
SELECT * EXCLUDE (unique_customers), unique_customers
FROM ({daily_view(with_cents(f"(FROM {_AFTER_LANDING} WHERE is_current)"), "2025-04-22")})
"""
