"""Helpers for comparing results as multisets of rows. All values, even doubles, must match exactly."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.made_up import SNAPSHOT_COLUMNS


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or "*"))), key=repr
    )


def run_duckdb_query(snapshot_dir: str, sql: str) -> tuple[list[str], list[dict]]:
    """Run `sql` against a snapshot in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SNAPSHOT_COLUMNS:
            # Load the full table: Parquet statistics omit NaN, so pushdown would skip those rows.
            conn.execute(
                f"CREATE TABLE {name} AS FROM '{Path(snapshot_dir) / name}.parquet'"
            )
        result = conn.sql(sql)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _to_multiset(rows: list[dict]) -> Counter:
    return Counter(
        tuple((name, _normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual_rows, expected_rows = (
        _to_multiset(records(data) if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    unexpected = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"


def assert_matches_sql(actual: DataFrame, snapshot_dir: str, sql: str) -> None:
    """Assert that `actual` matches the DuckDB result on the columns that `sql` returns."""
    columns, expected = run_duckdb_query(snapshot_dir, sql)
    assert_same_rows(actual.select(*columns), expected)
