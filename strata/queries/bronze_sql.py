"""DuckDB reference SQL for the Bronze queries."""

from strata.queries.common_sql import (
    OFFSET_PRECEDENCE,
    VALUE_PRECEDENCE,
    EVENT_TIME,
    FEED_NAMES,
    FEEDS,
    latest_valid_orders,
)

# Excludes the run timestamp.
INGESTION_METRICS = rf"""
WITH parts AS (
    SELECT *, regexp_extract(order_date,
        '(?s)^\s*(\d\d\d\d)(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$', ['y', 'm', 'd']) AS p
    FROM {FEEDS}),
dated AS (
    SELECT *, try_cast(nullif(nullif(p.y, ''), '0000') || '-' || coalesce(nullif(p.m, ''), '1')
                       || '-' || coalesce(nullif(p.d, ''), '1') AS DATE) AS day
    FROM parts)
SELECT table_name, count(ingestion_time) AS record_count, count(DISTINCT order_id) AS unique_orders,
       min(day) AS earliest_order, max(day) AS latest_order,
       max(ingestion_time) AS last_ingestion_time
FROM {FEED_NAMES} LEFT JOIN dated USING (table_name) GROUP BY ALL
"""

BRONZE_UNION = f"""
SELECT table_name, order_id, user_id, amount, order_date, status, ingestion_time, ingestion_date,
       source_system, load_id, produced_at, kafka_partition, kafka_offset, api_source,
       api_fetched_at, file_path, rescued_data
FROM {FEEDS}
"""

BRONZE_COMPACTION = """
SELECT ingestion_date, count(*) AS rows_before, count(*) FILTER (n = 1) AS rows_after,
       count(*) FILTER (n > 1) AS rows_removed,
       count(DISTINCT order_id) FILTER (n = 1) AS orders_after
FROM (SELECT *, row_number() OVER (
          PARTITION BY kafka_partition, kafka_offset ORDER BY ingestion_time) AS n
      FROM bronze_kafka)
GROUP BY ALL
"""

API_REPEAT_COMPACTION = """
SELECT api_source, order_id, user_id, amount, order_date, status, count(*) AS row_count,
       count(DISTINCT load_id) AS poll_count, min(ingestion_time) AS first_seen,
       max(ingestion_time) AS last_seen
FROM bronze_api GROUP BY ALL
"""

FEED_RECONCILIATION = f"""
WITH states AS (
    SELECT 'kafka' AS feed, * FROM {latest_valid_orders("bronze_kafka", VALUE_PRECEDENCE)}
    UNION ALL BY NAME SELECT 'api' AS feed, * FROM {latest_valid_orders("bronze_api", VALUE_PRECEDENCE)}
    UNION ALL BY NAME SELECT 'files' AS feed, * FROM {latest_valid_orders("bronze_files", VALUE_PRECEDENCE)})
SELECT order_id, user_id,
       max(amount) FILTER (feed = 'kafka') AS kafka_amount,
       max(status) FILTER (feed = 'kafka') AS kafka_status,
       max(amount) FILTER (feed = 'api') AS api_amount,
       max(status) FILTER (feed = 'api') AS api_status,
       max(amount) FILTER (feed = 'files') AS files_amount,
       max(status) FILTER (feed = 'files') AS files_status,
       count(*)::INT AS feed_count,
       CASE WHEN count(*) = 1 THEN 'single'
            WHEN count(DISTINCT (amount, status, order_date)) = 1 THEN 'agree'
            ELSE 'differ' END AS verdict
FROM states GROUP BY ALL
"""

OFFSET_GAP_AUDIT = """
WITH landed AS (
    SELECT kafka_partition, kafka_offset, count(*) AS copies,
           lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS earlier
    FROM bronze_kafka GROUP BY 1, 2)
SELECT kafka_partition, earlier + 1 AS first_offset, kafka_offset - 1 AS last_offset,
       'gap' AS finding, kafka_offset - earlier - 1 AS message_count
FROM landed WHERE kafka_offset - earlier > 1
UNION ALL
SELECT kafka_partition, kafka_offset, kafka_offset, 'repeat', copies - 1
FROM landed WHERE copies > 1
"""

_WITH_EVENT_TIME = f"(SELECT *, {EVENT_TIME} AS sent FROM bronze_kafka)"

OUT_OF_ORDER_UPDATES = f"""
SELECT order_id, user_id, k.status AS kept_status, k.amount AS kept_amount, k.sent AS kept_time,
       n.status AS newest_status, n.amount AS newest_amount, n.sent AS newest_time
FROM {latest_valid_orders(_WITH_EVENT_TIME)} k
JOIN {latest_valid_orders(_WITH_EVENT_TIME, "sent DESC, " + OFFSET_PRECEDENCE)} n USING (order_id, user_id)
WHERE (k.amount, k.status, k.order_date) != (n.amount, n.status, n.order_date)
"""

HOURLY_VOLUME_ANOMALIES = """
WITH counts AS (
    SELECT date_trunc('hour', ingestion_time) AS hour_timestamp, count(*) AS n
    FROM bronze_kafka GROUP BY 1),
hours AS (
    SELECT unnest(generate_series(min(hour_timestamp), max(hour_timestamp), INTERVAL 1 HOUR))
           AS hour_timestamp
    FROM counts),
dense AS (
    SELECT hour_timestamp, coalesce(n, 0) AS row_count
    FROM hours LEFT JOIN counts USING (hour_timestamp)),
weeks AS (
    SELECT *, [lag(row_count, 168) OVER w, lag(row_count, 336) OVER w,
               lag(row_count, 504) OVER w, lag(row_count, 672) OVER w] AS earlier
    FROM dense WINDOW w AS (ORDER BY hour_timestamp))
SELECT hour_timestamp, row_count,
       CASE WHEN earlier[4] IS NOT NULL THEN list_median(earlier) END AS baseline,
       CASE WHEN coalesce(baseline, 0) = 0 THEN 'unknown' WHEN row_count > 2 * baseline THEN 'spike'
            WHEN row_count < baseline / 2 THEN 'drop' ELSE 'normal' END AS verdict
FROM weeks
"""

SLA_BREACH_PERIODS = """
SELECT last_load, next_load, last_load + INTERVAL 15 MINUTE AS stale_from,
       (epoch_us(next_load) - epoch_us(stale_from)) / 60e6 AS stale_minutes, catch_up_rows
FROM (SELECT lag(ingestion_time) OVER (ORDER BY ingestion_time) AS last_load,
             ingestion_time AS next_load, count(*) AS catch_up_rows
      FROM bronze_kafka GROUP BY ingestion_time)
WHERE next_load > last_load + INTERVAL 15 MINUTE
"""
