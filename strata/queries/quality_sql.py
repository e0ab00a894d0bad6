"""DuckDB SQL for the expected results of the data quality and monitoring queries."""

from strata.queries.common_sql import FEED_NAMES, FEEDS, RUN_TIME, STATUSES, clean_id

PROCESSING_LAG_BY_FEED = f"""
SELECT table_name, max(ingestion_time) AS bronze_newest, last_processed_time AS mark,
       (epoch_us(max(ingestion_time)) - epoch_us(last_processed_time)) / 60e6 AS lag_minutes,
       count(ingestion_time) FILTER (last_processed_time IS NULL
                                     OR ingestion_time > last_processed_time) AS unread_rows,
       CASE WHEN bronze_newest IS NULL THEN 'NO_DATA' WHEN mark IS NULL THEN 'UNPROCESSED'
            WHEN lag_minutes > 30 THEN 'WARN' ELSE 'OK' END AS status
FROM {FEED_NAMES} LEFT JOIN {FEEDS} USING (table_name)
LEFT JOIN silver_marks ON source_table = table_name
GROUP BY table_name, last_processed_time
"""

MONITORING_RUN = f"""
WITH newest(table_name, at_time, allowed) AS (
    SELECT 'bronze_kafka', max(ingestion_date)::TIMESTAMPTZ, 15 FROM bronze_kafka
    UNION ALL SELECT 'silver_orders', max(processing_time), 30 FROM silver_orders
    UNION ALL SELECT 'gold_daily', max(TIMESTAMPTZ '2025-03-31 23:00:00+00'), 90
              FROM silver_orders WHERE is_current),
metrics AS (
    SELECT 'freshness_minutes' AS metric_name, table_name,
           (epoch({RUN_TIME}) - floor(epoch(at_time))) / 60 AS metric_value,
           CASE WHEN at_time IS NULL THEN 'EMPTY' WHEN metric_value > allowed THEN 'STALE'
                ELSE 'FRESH' END AS status
    FROM newest
    UNION ALL
    SELECT 'processing_lag_minutes', table_name, lag_minutes, status
    FROM ({PROCESSING_LAG_BY_FEED}) WHERE table_name = 'bronze_kafka' AND status != 'NO_DATA')
SELECT *, CASE WHEN status IN ('STALE', 'UNPROCESSED') THEN 'CRITICAL'
               WHEN status = 'WARN' THEN 'WARNING' END AS severity, {RUN_TIME} AS measured_at
FROM metrics
"""

CHECK_NULLS_BY_DAY = " UNION ALL ".join(
    f"""SELECT table_name, ingestion_date, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, null_count / row_count AS null_share,
               null_count * 100 <= row_count * {int(column == "user_id")} AS passed
        FROM {FEEDS} GROUP BY 1, 2"""
    for column in ("order_id", "user_id", "amount", "order_date", "status")
)

CHECK_VALUES_BY_DAY = f"""
WITH seen AS (
    SELECT table_name, ingestion_date, CASE WHEN NOT isnan(amount) THEN amount END AS number,
           lower(trim(status, ' ')) AS word, coalesce(word NOT IN {STATUSES}, true) AS unaccepted
    FROM {FEEDS}),
favourites AS (
    SELECT table_name, ingestion_date, word AS favourite FROM seen
    WHERE unaccepted AND word IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY table_name, ingestion_date ORDER BY count(*) DESC, word) = 1)
SELECT table_name, ingestion_date, count(*) AS row_count, min(number) AS min_amount,
       max(number) AS max_amount, count(*) FILTER (number < 0) AS below_range,
       count(*) FILTER (number > 1000000) AS above_range,
       count(number) > 0 AND below_range + above_range = 0 AS range_passed,
       count(*) FILTER (unaccepted) AS unaccepted_rows, max(favourite) AS top_unaccepted,
       unaccepted_rows = 0 AS status_passed
FROM seen LEFT JOIN favourites USING (table_name, ingestion_date) GROUP BY 1, 2
"""

CHECK_UNIQUE_KEYS = """
SELECT order_id, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (n > 1) AS repeated_keys, max(n) = 1 AS composite_unique,
       min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, user_id) AS n
      FROM silver_orders WHERE is_current)
GROUP BY 1 HAVING count(*) > 1
"""

CHECK_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(id) AS missing_rows,
               count(id) FILTER (known IS NULL) AS orphan_rows,
               count(DISTINCT id) FILTER (known IS NULL) AS orphan_values,
               row_count > 0 AND orphan_rows = 0 AS passed
        FROM (SELECT nullif({clean_id(column)}, '') AS id FROM {table})
        LEFT JOIN (SELECT {clean_id(column)} AS known FROM bronze_kafka
                   UNION SELECT {clean_id(column)} FROM silver_orders) ON known = id"""
    for table in ("bronze_api", "bronze_files")
    for column in ("order_id", "user_id")
)
