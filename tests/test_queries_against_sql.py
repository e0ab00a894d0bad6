"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import importlib
import inspect

import pytest

from strata.queries import (
    bronze,
    bronze_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
    validation,
    validation_sql,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_query

QUERY_MODULES = (
    "bronze validation silver history gold sharing quality reports streams".split()
)


def _collect_query_sql_pairs() -> list:
    """Pair each query with the SQL constant of the same name in its sibling `_sql` module."""
    pairs = []
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"strata.queries.{module_name}")
        sql_module = importlib.import_module(f"strata.queries.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if hasattr(sql_module, name.upper()):
                pairs.append(
                    pytest.param(query, getattr(sql_module, name.upper()), id=name)
                )
    return pairs


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize(("query", "sql"), _collect_query_sql_pairs())
def test_query_matches_reference_sql(spark, snapshots, snapshot, query, sql):
    expected_columns, expected_rows = run_duckdb_query(snapshots[snapshot], sql)
    actual_df = query(spark, snapshots[snapshot])
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


@pytest.mark.parametrize("snapshot", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            bronze.bronze_setup_metrics, bronze_sql.INGESTION_METRICS, id="ingestion"
        ),
        pytest.param(
            validation.quarantine_records,
            validation_sql.QUARANTINE_REASONS,
            id="causes",
        ),
        pytest.param(silver.silver_profile, silver_sql.PROFILE_FIGURES, id="profile"),
        pytest.param(streams.stream_dedupe, streams_sql.DISTINCT_EVENTS, id="dedupe"),
    ],
)
def test_deterministic_columns_match_reference_sql(
    spark, snapshots, snapshot, query, sql
):
    assert_matches_sql(query(spark, snapshots[snapshot]), snapshots[snapshot], sql)


def test_stream_dedupe_excludes_helper_column(spark, snapshots):
    assert (
        streams.stream_dedupe(spark, snapshots["empty"]).columns[-1] == "ingestion_time"
    )
