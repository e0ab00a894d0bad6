"""DuckDB reference SQL for the expected results of the validation queries."""

from strata.queries.common_sql import (
    FEEDS,
    RUN_TIME,
    with_violations,
    repaired_orders,
    valid_orders,
)

_JUDGED = with_violations("bronze_kafka")
_ARRIVAL = "kafka_partition, kafka_offset, ingestion_time"

ORDERS_NORMALIZED = f"""
SELECT {_ARRIVAL}, order_id, user_id, amount, order_date, status, day AS order_date_parsed
FROM {_JUDGED}
"""

ORDER_VERDICTS = f"""
SELECT {_ARRIVAL}, order_id, user_id, len(broken) = 0 AS is_valid, broken[1] AS error_message
FROM {_JUDGED}
"""

ORDER_ALL_VIOLATIONS = f"""
SELECT {_ARRIVAL}, array_to_string(broken, ',') AS violations, len(broken)::INT AS violation_count
FROM {_JUDGED} WHERE len(broken) > 0
"""

# Excludes the JSON copy of each row.
QUARANTINE_REASONS = f"""
SELECT {_ARRIVAL}, broken[1] AS error_message, 'validation_error' AS error_type,
       coalesce(load_id, 'unknown') AS bronze_load_id, {RUN_TIME} AS quarantine_timestamp
FROM {_JUDGED} WHERE len(broken) > 0
"""

QUARANTINE_REDRIVE = f"""
SELECT {_ARRIVAL}, order_id, user_id, amount, order_date, status, date_repaired, status_repaired
FROM {valid_orders(repaired_orders("bronze_kafka"))}
"""

QUARANTINE_SUMMARY = f"""
SELECT * FROM (
    SELECT table_name, broken[1] AS error_message, count(*) AS rejected_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share,
           min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
    FROM {with_violations(FEEDS)} GROUP BY 1, 2)
WHERE error_message IS NOT NULL
"""

QUARANTINE_RECOVERY = f"""
SELECT order_id, count(*) FILTER (NOT ok) AS rejected_rows, count(*) FILTER (ok) AS valid_rows,
       last_rejected_at,
       min(ingestion_time) FILTER (ok AND ingestion_time >= last_rejected_at) AS recovered_at,
       CASE WHEN recovered_at IS NOT NULL THEN 'recovered' WHEN valid_rows > 0 THEN 'stale'
            ELSE 'lost' END AS state
FROM (SELECT *, len(broken) = 0 AS ok,
             max(ingestion_time) FILTER (len(broken) > 0) OVER (PARTITION BY order_id)
             AS last_rejected_at
      FROM {_JUDGED} WHERE order_id != '')
WHERE last_rejected_at IS NOT NULL
GROUP BY order_id, last_rejected_at
"""
