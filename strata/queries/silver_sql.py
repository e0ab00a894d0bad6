"""DuckDB reference SQL for the expected results of the Silver queries."""

from strata.queries.common_sql import (
    VALUE_PRECEDENCE,
    CLOSING_TIME,
    FEEDS,
    RUN_TIME,
    TOPIC_WATERMARK,
    UNPROCESSED_ROWS,
    with_violations,
    watermark_for,
    merge_history,
    repaired_orders,
    valid_orders,
    latest_valid_orders,
)

_VERSION = """order_id, user_id, valid_from, amount, order_date, status, order_timestamp, valid_to,
              is_current"""
_ORDER_KEY = "md5(order_id || '|' || user_id) AS order_key"
_UNREAD_FEEDS = (
    f"(SELECT * FROM {FEEDS} WHERE ingestion_time > {watermark_for('table_name')})"
)

SILVER_FIRST_LOAD = f"""
SELECT order_id, user_id, amount, order_date, status, ingestion_time AS order_timestamp,
       {_ORDER_KEY}, {RUN_TIME} AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current,
       load_id
FROM {latest_valid_orders("bronze_kafka")}
"""

SILVER_INCREMENTAL_RUN = f"""
SELECT {_VERSION}, load_id, {_ORDER_KEY} FROM {merge_history("silver_orders", latest_valid_orders(UNPROCESSED_ROWS))}
"""

_IN_TIME = f"""(
    SELECT * FROM {latest_valid_orders(_UNREAD_FEEDS, VALUE_PRECEDENCE)} w
    WHERE NOT EXISTS (SELECT 1 FROM silver_orders s WHERE s.order_id = w.order_id
                      AND s.user_id = w.user_id AND s.order_timestamp > w.ingestion_time))"""

SILVER_ALL_FEEDS = f"SELECT {_VERSION} FROM {merge_history('silver_orders', _IN_TIME)}"

SILVER_FULL_REPROCESS = f"""
SELECT {_VERSION}, touched AS action FROM {merge_history("silver_orders", latest_valid_orders("bronze_kafka"))}
WHERE touched IS NOT NULL
"""


def history_after_run(history: str, since: str, until: str) -> str:
    """Build SQL for the history after a run at `until` merges unprocessed rows from `since` on."""
    batch_sql = f"(FROM {UNPROCESSED_ROWS} WHERE ingestion_time >= '{since}' AND ingestion_time < '{until}')"
    return merge_history(
        history, latest_valid_orders(batch_sql), f"TIMESTAMPTZ '{until}'"
    )


SILVER_RESTART_AFTER_STOP = f"""
WITH first_run AS {history_after_run("silver_orders", "-infinity", "2025-02-01 00:00:00+00")},
second_run AS {history_after_run("first_run", "2025-02-01 00:00:00+00", "2025-03-01 00:00:00+00")}
SELECT {_VERSION} FROM {history_after_run("second_run", "2025-03-01 00:00:00+00", "2025-04-01 00:00:00+00")}
"""

SILVER_RESTORE = f"""
SELECT order_id, user_id, valid_from, amount, order_date, status, order_timestamp,
       CASE WHEN NOT reopened THEN valid_to END AS valid_to, is_current OR reopened AS is_current,
       load_id, reopened
FROM (SELECT *, coalesce(valid_to > {CLOSING_TIME}, false) AS reopened FROM silver_orders)
WHERE valid_from <= {CLOSING_TIME}
"""

SILVER_REPAIR = """
SELECT order_id, user_id, valid_from, amount, order_date, status, order_timestamp,
       next_start AS valid_to, next_start IS NULL AS is_current,
       s.valid_to IS DISTINCT FROM next_start OR s.is_current != (next_start IS NULL) AS mended
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY order_id, user_id ORDER BY valid_from)
                AS next_start
      FROM silver_orders) s
"""

_WITH_RELEASED = f"""(
    FROM {latest_valid_orders(f"(FROM bronze_kafka UNION ALL BY NAME FROM {repaired_orders(UNPROCESSED_ROWS)})")}
    SEMI JOIN {valid_orders(repaired_orders(UNPROCESSED_ROWS))} USING (order_id, user_id))"""

SILVER_REPLAY_RELEASED = f"""
WITH refined AS {merge_history("silver_orders", latest_valid_orders(UNPROCESSED_ROWS))}
SELECT {_VERSION}, touched AS action
FROM {merge_history("refined", _WITH_RELEASED, f"({RUN_TIME} + INTERVAL 1 DAY)")}
WHERE touched IS NOT NULL
"""

# Excludes the run timestamp.
PROFILE_FIGURES = """
SELECT 'silver_orders' AS table_name, count(*) AS total_rows,
       count(*) FILTER (is_current) AS current_rows, count(DISTINCT order_id) AS unique_orders,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) - count(order_date) AS null_order_dates
FROM silver_orders
"""

MERGE_CHANGE_SET = f"""
SELECT order_id, user_id, w.amount, w.order_date, w.status,
       count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (NOT is_current) AS closed_versions,
       CASE WHEN current_versions + closed_versions = 0 THEN 'new'
            WHEN current_versions = 0 THEN 'reopened'
            WHEN bool_or(is_current AND (s.amount != w.amount OR s.status != w.status
                         OR s.order_date IS DISTINCT FROM w.order_date)) THEN 'changed'
            ELSE 'unchanged' END AS action
FROM {latest_valid_orders(UNPROCESSED_ROWS)} w LEFT JOIN silver_orders s USING (order_id, user_id)
GROUP BY 1, 2, 3, 4, 5
"""

LAYER_RECONCILIATION = f"""
WITH won AS (SELECT ingestion_date, count(*) AS n FROM {latest_valid_orders(UNPROCESSED_ROWS)} GROUP BY 1),
landed AS (SELECT *, ingestion_time > {TOPIC_WATERMARK} AS unread FROM {with_violations("bronze_kafka")})
SELECT ingestion_date, count(*) AS bronze_rows, count(*) FILTER (NOT unread) AS earlier_rows,
       count(*) FILTER (unread AND len(broken) > 0) AS rejected_rows,
       count(*) FILTER (unread AND len(broken) = 0) - coalesce(max(n), 0) AS superseded_rows,
       coalesce(max(n), 0) AS winning_rows
FROM landed LEFT JOIN won USING (ingestion_date) GROUP BY 1
"""

MARKS_UPSERT = f"""
WITH batches AS (
    SELECT table_name AS source_table, count(*) AS n, max(ingestion_time) AS newest
    FROM {_UNREAD_FEEDS} GROUP BY 1)
SELECT source_table, m.last_processed_time AS previous_time,
       coalesce(newest, m.last_processed_time) AS last_processed_time,
       CASE WHEN n > 0 THEN {RUN_TIME} ELSE m.updated_at END AS updated_at,
       coalesce(n, 0) AS batch_rows,
       CASE WHEN n IS NULL THEN 'kept' WHEN m.updated_at IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM silver_marks m FULL JOIN batches USING (source_table)
"""

SILVER_RESTORE_POINTS = """
WITH versions AS (
    SELECT valid_from, valid_to,
           valid_from = min(valid_from) OVER (PARTITION BY order_id, user_id) AS is_first
    FROM silver_orders),
alike AS (SELECT *, count(*) AS n FROM versions GROUP BY ALL),
moments AS (SELECT valid_from AS t FROM versions UNION SELECT valid_to FROM versions)
SELECT t AS changed_at, sum(if(valid_from = t AND is_first, n, 0))::BIGINT AS new_keys,
       sum(if(valid_from = t AND NOT is_first, n, 0))::BIGINT AS later_versions,
       sum(if(valid_to = t, n, 0))::BIGINT AS closed_versions,
       sum(if(valid_from <= t, n, 0))::BIGINT AS kept_rows,
       sum(if(valid_from > t, n, 0))::BIGINT AS removed_rows,
       sum(if(valid_from <= t AND valid_to > t, n, 0))::BIGINT AS reopened_rows
FROM moments, alike WHERE t IS NOT NULL GROUP BY t
"""
