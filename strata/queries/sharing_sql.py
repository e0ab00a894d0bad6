"""DuckDB SQL for the expected results of the cross-session table and view queries."""

from strata.queries.common_sql import (
    CLOSING_TIME,
    CURRENT_ORDERS,
    UNPROCESSED_ROWS,
    with_violations,
    with_cents,
)
from strata.queries.gold_sql import daily_view, hourly_view, ranked_view
from strata.queries.silver_sql import history_after_run

_MARCH = "2025-03-01 00:00:00+00"
_APRIL = "2025-04-01 00:00:00+00"
_CHECKS = """['unique:order_id', 'not_null:order_id', 'not_null:user_id', 'range:amount',
              'range:total_revenue', 'freshness:processing_timestamp']"""
_RUNS = f"(SELECT unnest([TIMESTAMPTZ '{_MARCH}', TIMESTAMPTZ '{_APRIL}']) AS run_time)"


def _table_stats(run_no: int, history_table: str, cutoff_time: str) -> str:
    ingested_sql = f"(FROM {UNPROCESSED_ROWS} WHERE ingestion_time < '{cutoff_time}')"
    runs_sql = f"(FROM {_RUNS} WHERE run_time <= '{cutoff_time}')"
    return f"""
        SELECT {run_no} AS run_no, table_name, item, count(*) AS row_count, max(moment) AS newest
        FROM (
            SELECT 'bronze_kafka', source_system, ingestion_time
            FROM bronze_kafka WHERE ingestion_time < '{cutoff_time}'
            UNION ALL
            SELECT 'silver_orders', if(is_current, 'current', 'closed'), valid_from FROM {history_table}
            UNION ALL
            SELECT 'quarantine', broken[1],
                   (SELECT min(run_time) FROM {runs_sql} WHERE run_time > ingestion_time)
            FROM {with_violations(ingested_sql)} WHERE len(broken) > 0
            UNION ALL
            SELECT 'silver_marks', source_table, max(last_processed_time)
            FROM (SELECT source_table, last_processed_time FROM silver_marks
                  UNION ALL SELECT 'bronze_kafka', ingestion_time FROM {ingested_sql})
            GROUP BY source_table
            UNION ALL
            SELECT 'quality_results', unnest({_CHECKS}), run_time FROM {runs_sql}
            UNION ALL
            SELECT 'monitoring_metrics', 'freshness_minutes', run_time FROM {runs_sql}, range(3)
            UNION ALL
            SELECT 'monitoring_metrics', 'processing_lag_minutes', run_time
            FROM {runs_sql} WHERE run_time > (SELECT min(ingestion_time) FROM bronze_kafka)
        ) found(table_name, item, moment) GROUP BY ALL"""


TABLES_BY_NAME = f"""
WITH first_run AS {history_after_run("silver_orders", "-infinity", _MARCH)},
second_run AS {history_after_run("first_run", _MARCH, _APRIL)}
{_table_stats(1, "first_run", _MARCH)} UNION ALL {_table_stats(2, "second_run", _APRIL)}
"""


def _view_rows(run_no: int, orders_sql: str, as_of_date: str) -> str:
    return f"""
        SELECT {run_no} AS run_no, 'view_daily_orders' AS view_name, full_date::VARCHAR AS row_key,
               total_orders AS order_count, total_revenue AS revenue, NULL::BIGINT AS customer_rank,
               NULL::BIGINT AS prev_hour_count
        FROM ({daily_view(orders_sql, as_of_date)})
        UNION ALL
        SELECT {run_no}, 'view_ranked_customers', user_id, total_orders, total_spent, customer_rank,
               NULL
        FROM ({ranked_view(orders_sql)})
        UNION ALL
        SELECT {run_no}, 'view_hourly_trends', strftime(hour_timestamp, '%Y-%m-%dT%H'), order_count,
               total_revenue, NULL, prev_hour_count
        FROM ({hourly_view(orders_sql)})"""


_ORDERS_AT_CLOSING = with_cents(
    f"""(FROM silver_orders
         WHERE valid_from <= {CLOSING_TIME} AND (is_current OR valid_to > {CLOSING_TIME}))"""
)

VIEWS_FOLLOW_TABLES = f"""
{_view_rows(1, _ORDERS_AT_CLOSING, "2024-12-01")} UNION ALL {_view_rows(2, CURRENT_ORDERS, "2024-12-31")}
"""
