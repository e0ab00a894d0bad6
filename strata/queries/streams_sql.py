"""DuckDB reference SQL for the expected final results of the streaming jobs."""

from strata.queries.common_sql import (
    EVENT_TIME,
    clean_id,
    with_violations,
    money,
    with_cents,
    valid_orders,
    build_history,
    latest_valid_orders,
)
from strata.queries.gold_sql import hourly_view

STREAM_SILVER_HISTORY = (
    f"SELECT * EXCLUDE (version_no) FROM ({build_history('ingestion_time')})"
)

_STREAMED = f"SELECT *, valid_from AS order_timestamp FROM ({STREAM_SILVER_HISTORY})"

STREAM_END_TO_END = hourly_view(with_cents(f"({_STREAMED} WHERE is_current)"))

STREAM_GOLD_DAILY = f"""
SELECT order_date, count(*) AS total_orders,
       count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'failed') AS failed_orders,
       count(DISTINCT user_id) AS unique_customers, {money("earned")} AS total_revenue
FROM {with_cents(latest_valid_orders("bronze_kafka"))} GROUP BY 1
"""

# Excludes the Kafka partition and offset, which may come from any of the duplicates.
DISTINCT_EVENTS = """
SELECT DISTINCT order_id, user_id, amount, order_date, status, produced_at FROM bronze_kafka
"""

STREAM_HOURLY = f"""
SELECT date_trunc('hour', {EVENT_TIME}) AS hour_timestamp, status, count(*) AS update_count,
       {money("cents")} AS total_amount
FROM {with_cents(valid_orders("bronze_kafka"))} GROUP BY 1, 2
"""

STREAM_REJECT_RATE = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
       count(*) FILTER (len(broken) > 0) AS rejected_rows,
       rejected_rows / row_count AS reject_share, rejected_rows * 5 > row_count AS alert
FROM (SELECT broken, time_bucket(INTERVAL 15 MINUTE, ingestion_time)
                     - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {with_violations("bronze_kafka")})
GROUP BY 1
"""

STREAM_SESSIONS = f"""
WITH activity AS (
    SELECT {clean_id("user_id")} AS user_id, {EVENT_TIME} AS sent,
           lower(trim(status, ' ')) AS status
    FROM bronze_kafka WHERE trim(user_id, ' ') != ''),
flagged AS (
    SELECT *, sent > lag(sent) OVER (PARTITION BY user_id ORDER BY sent) + INTERVAL 30 MINUTE
              AS opens
    FROM activity),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY sent) AS session_no
    FROM flagged)
SELECT user_id, min(sent) AS session_start, max(sent) AS session_end, count(*) AS row_count,
       count(*) FILTER (status = 'completed') AS completed_rows
FROM numbered GROUP BY user_id, session_no
"""

STREAM_STUCK_ORDERS = f"""
SELECT order_id, user_id, pending_since, pending_since + INTERVAL 24 HOUR AS deadline,
       min(ingestion_time) FILTER (status != 'pending' AND ingestion_time >= pending_since)
       AS resolved_at
FROM (SELECT *, min(ingestion_time) FILTER (status = 'pending')
                OVER (PARTITION BY order_id, user_id) AS pending_since
      FROM {valid_orders("bronze_kafka")})
GROUP BY 1, 2, 3
HAVING deadline < (SELECT max(ingestion_time) FROM bronze_kafka)
   AND (resolved_at IS NULL OR resolved_at > deadline)
"""


def _with_clean_keys(table: str) -> str:
    return f"""(
        SELECT {clean_id("order_id")} AS order_id, {clean_id("user_id")} AS user_id, ingestion_time
        FROM {table} WHERE trim(order_id, ' ') != '' AND user_id IS NOT NULL)"""


STREAM_FEED_MATCH = f"""
SELECT f.order_id, f.user_id, f.ingestion_time AS file_time, count(k.order_id) AS match_count,
       min(k.ingestion_time) AS first_match, max(k.ingestion_time) AS last_match
FROM (SELECT DISTINCT * FROM {_with_clean_keys("bronze_files")}) f
LEFT JOIN {_with_clean_keys("bronze_kafka")} k
  ON k.order_id = f.order_id AND k.user_id = f.user_id
 AND k.ingestion_time >= f.ingestion_time - INTERVAL 24 HOUR
 AND k.ingestion_time <= f.ingestion_time + INTERVAL 24 HOUR
GROUP BY 1, 2, 3
"""
