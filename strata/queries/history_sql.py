"""DuckDB reference SQL for the history queries."""

from strata.queries.common_sql import (
    CLOSING_TIME,
    EVENT_TIME,
    clean_id,
    money,
    with_cents,
    build_history,
)

_IN_ORDER = "WINDOW w AS (PARTITION BY order_id, user_id ORDER BY valid_from)"


def _is_valid_at(moment: str) -> str:
    return f"(valid_from <= {moment} AND (valid_to IS NULL OR valid_to > {moment}))"


HISTORY_FROM_BRONZE = build_history("ingestion_time")

HISTORY_LATE_ARRIVALS = (
    f"SELECT * EXCLUDE (version_no) FROM ({build_history(EVENT_TIME)})"
)

HISTORY_AS_OF = f"""
SELECT order_id, user_id, amount, order_date, status, valid_from, valid_to,
       (SELECT arg_max(c.status, c.valid_from) FROM silver_orders c
        WHERE c.order_id = s.order_id AND c.user_id = s.user_id AND c.is_current) AS current_status
FROM silver_orders s WHERE {_is_valid_at("TIMESTAMPTZ '2024-10-01 00:00:00+00'")}
QUALIFY row_number() OVER (PARTITION BY order_id, user_id ORDER BY valid_from DESC) = 1
"""

HISTORY_AS_OF_JOIN = f"""
WITH landed AS (
    SELECT row_number() OVER () AS row_no, file_path, ingestion_time,
           {clean_id("order_id")} AS order_id, {clean_id("user_id")} AS user_id, status
    FROM bronze_files)
SELECT file_path, ingestion_time, f.order_id, f.user_id, f.status AS file_status,
       valid_from AS silver_valid_from, amount AS silver_amount, s.status AS silver_status
FROM landed f LEFT JOIN silver_orders s
  ON s.order_id = f.order_id AND s.user_id = f.user_id AND valid_from <= ingestion_time
 AND coalesce(valid_to, TIMESTAMPTZ 'infinity') > ingestion_time
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY valid_from DESC) = 1
"""

HISTORY_INTEGRITY_AUDIT = f"""
WITH placed AS (
    SELECT *, lead(valid_from) OVER w AS next_start,
           row_number() OVER w > 1 AND amount = lag(amount) OVER w AND status = lag(status) OVER w
           AND order_date IS NOT DISTINCT FROM lag(order_date) OVER w AS unchanged
    FROM silver_orders {_IN_ORDER}),
counted AS (
    SELECT order_id, user_id, (NOT bool_or(is_current))::BIGINT AS no_current,
           nullif(count(*) FILTER (is_current), 1) AS many_current,
           count(*) FILTER (is_current = (valid_to IS NOT NULL)) AS flag_mismatch,
           count(*) FILTER (valid_to <= valid_from) AS reversed,
           count(*) FILTER (valid_to < next_start) AS gap,
           count(next_start) FILTER (valid_to IS NULL OR valid_to > next_start) AS overlap,
           count(*) FILTER (unchanged) AS no_change
    FROM placed GROUP BY ALL)
SELECT * FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (order_id, user_id))
               INTO NAME problem VALUE occurrences)
WHERE occurrences > 0
"""

HISTORY_CHANGE_FEED = f"""
WITH pairs AS (
    SELECT order_id, user_id, valid_from AS changed_at,
           lag(amount) OVER w AS old_amount, amount AS new_amount,
           lag(order_date) OVER w AS old_order_date, order_date AS new_order_date,
           lag(status) OVER w AS old_status, status AS new_status
    FROM silver_orders {_IN_ORDER} QUALIFY row_number() OVER w > 1)
SELECT order_id, user_id, changed_at,
       concat_ws(',', CASE WHEN old_amount != new_amount THEN 'amount' END,
                 CASE WHEN old_order_date IS DISTINCT FROM new_order_date THEN 'order_date' END,
                 CASE WHEN old_status != new_status THEN 'status' END) AS changed_columns,
       old_amount, new_amount, old_order_date, new_order_date, old_status, new_status
FROM pairs WHERE changed_columns != ''
"""

STATUS_TRANSITIONS = f"""
WITH stays AS (
    SELECT * FROM silver_orders {_IN_ORDER} QUALIFY status IS DISTINCT FROM lag(status) OVER w),
moves AS (
    SELECT status AS from_status, lead(status) OVER w AS to_status,
           epoch_us(lead(valid_from) OVER w) - epoch_us(valid_from) AS micros
    FROM stays {_IN_ORDER})
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       sum(micros)::DOUBLE / count(*) / 1e6 AS mean_seconds, median(micros) / 1e6 AS median_seconds,
       max(micros) / 1e6 AS max_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY 1, 2
"""

STATUS_SNAPSHOT_DAILY = f"""
WITH midnights AS (
    SELECT unnest(generate_series(date_trunc('day', min(valid_from)), max(valid_from),
                                  INTERVAL 1 DAY)) AS midnight
    FROM silver_orders)
SELECT midnight::DATE AS snapshot_date, status, count(*) AS order_count,
       {money("cents")} AS total_amount
FROM midnights JOIN {with_cents("silver_orders")} ON {_is_valid_at("midnight")}
GROUP BY ALL
"""

REVENUE_RESTATEMENT = f"""
WITH days AS (
    SELECT order_date, count(*) FILTER ({_is_valid_at(CLOSING_TIME)}) AS reported_orders,
           coalesce(sum(cents) FILTER ({_is_valid_at(CLOSING_TIME)}), 0) AS reported,
           count(*) FILTER (is_current) AS current_orders,
           coalesce(sum(cents) FILTER (is_current), 0) AS standing
    FROM {with_cents("silver_orders")}
    WHERE status = 'completed' AND order_date < DATE '2024-12-01' GROUP BY 1)
SELECT order_date, reported_orders, reported / 100 AS reported_revenue, current_orders,
       standing / 100 AS current_revenue, (standing - reported) / 100 AS revenue_change
FROM days WHERE reported_orders != current_orders OR reported != standing
"""
