"""Verify that approximate queries stay within their stated error bounds."""

import pytest

from strata.queries import estimates
from strata.queries.common_sql import DATED_ORDERS, FEEDS, PRODUCED_TIME, clean_id
from tests.compare import records, run_duckdb_query


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def folder(request, snapshots, data_root) -> str:
    return snapshots.get(request.param) or str(data_root / request.param)


def query_exact_values(folder: str, sql: str) -> dict:
    """Run the query in DuckDB and return each row's last column, keyed by the preceding columns."""
    rows = [tuple(row.values()) for row in run_duckdb_query(folder, sql)[1]]
    return {row[:-1]: row[-1] for row in rows}


def test_unique_customers(spark, folder):
    period_starts = {
        g: f"date_trunc('{g}', order_date)::DATE" for g in ("day", "week", "month")
    }
    period_queries = [
        f"""SELECT '{grain}', {start}, [count(*), count(DISTINCT user_id)]
            FROM {DATED_ORDERS} GROUP BY ALL HAVING count(*) > 0"""
        for grain, start in (period_starts | {"all": "NULL"}).items()
    ]
    exact = query_exact_values(folder, " UNION ALL ".join(period_queries))
    for row in records(estimates.approx_unique_customers(spark, folder)):
        order_count, customer_count = exact.pop((row["grain"], row["period_start"]))
        assert row["order_count"] == order_count
        assert abs(row["approx_customers"] - customer_count) <= 0.03 * customer_count
    assert not exact


def test_feed_overlap(spark, folder):
    sql = f"SELECT table_name, list({clean_id('order_id')}) FROM {FEEDS} GROUP BY 1"
    ids_by_table = query_exact_values(folder, sql)
    pairs = records(estimates.approx_feed_overlap(spark, folder))
    assert len({(row["table_a"], row["table_b"]) for row in pairs}) == len(pairs) == 3
    for row in pairs:
        rows_a, rows_b = (
            ids_by_table.get((row[f"table_{side}"],), []) for side in "ab"
        )
        assert (row["rows_a"], row["rows_b"]) == (len(rows_a), len(rows_b))
        ids_a = set(rows_a) - {None, ""}
        ids_b = set(rows_b) - {None, ""}
        for name, ids in {
            "orders_a": ids_a,
            "orders_b": ids_b,
            "orders_either": ids_a | ids_b,
        }.items():
            assert abs(row[name] - len(ids)) <= 0.02 * len(ids)
        assert abs(row["orders_both"] - len(ids_a & ids_b)) <= 0.01 * len(ids_a | ids_b)


def assert_percentiles(row: dict, values: list) -> None:
    for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
        ranks = [
            rank for rank, value in enumerate(sorted(values), 1) if value == row[name]
        ]
        assert (
            min(abs(rank - quantile * len(values)) for rank in ranks)
            <= 0.001 * len(values) + 1
        )


def test_order_value_percentiles(spark, folder):
    sql = f"""SELECT order_month, status, list(amount) FROM {DATED_ORDERS}
              WHERE isfinite(amount) GROUP BY ALL"""
    exact = query_exact_values(folder, sql)
    for row in records(estimates.approx_order_value_quantiles(spark, folder)):
        amounts = exact.pop((row["order_month"], row["status"]))
        assert (row["order_count"], row["max_amount"]) == (len(amounts), max(amounts))
        assert_percentiles(row, amounts)
    assert not exact


def test_ingestion_delay(spark, folder):
    exact = query_exact_values(
        folder,
        f"""SELECT ingestion_date, list(floor(epoch(ingestion_time)) - floor(epoch({PRODUCED_TIME})))
            FROM bronze_kafka WHERE {PRODUCED_TIME} IS NOT NULL GROUP BY 1""",
    )
    for row in records(estimates.approx_ingestion_delay(spark, folder)):
        delays = exact.pop((row["ingestion_date"],))
        assert (row["timed_rows"], row["max_delay"]) == (len(delays), max(delays))
        assert row["late_rows"] == sum(delay > 900 for delay in delays)
        assert_percentiles(row, delays)
    assert not exact


def test_hot_keys(spark, folder):
    count_queries = [
        f"SELECT '{name}', {clean_id(name)}, count(*) FROM bronze_kafka GROUP BY ALL"
        for name in ("order_id", "user_id")
    ]
    exact = query_exact_values(folder, " UNION ALL ".join(count_queries))
    total = sum(exact.values()) / 2
    for row in records(estimates.approx_hot_keys(spark, folder)):
        row_count = exact.pop((row["column_name"], row["key_value"]))
        assert (
            row["key_value"]
            and row["total_rows"] == total
            and row_count >= 0.004 * total
        )
        assert abs(row["approx_rows"] - row_count) <= 0.0005 * total
    assert all(
        row_count < 0.005 * total for (_, value), row_count in exact.items() if value
    )
