"""Verify that adversarial input causes no job failures or data loss. All payloads are synthetic."""

import json

import pytest

from strata.functions.times import utc
from strata.jobs import file_landing, silver
from strata.jobs.reports import REPORTS
from strata.queries import gold, history, landing, reports
from strata.sources.catalog import FEEDS, ORDER_COLUMNS
from strata.sources.streams import FileSource
from strata.streaming.feed_match import match_feeds
from tests.compare import collect_sorted_tuples
from tests.made_up import INF, write_topic_and_api_snapshot, version, write_snapshot

TIME = utc(2025, 4, 1)


def test_topic_and_api_ingestion_preserve_numeric_literals(spark, tmp_path):
    folder = write_topic_and_api_snapshot(
        tmp_path,
        '{"order_id": 10000000.0, "user_id": 12345678901234567890.5, "amount": 1e400,'
        ' "order_date": {"z": 1.50, "a": ["[", true, -0]}, "status": "{\\"7\\": 7}"}',
    )
    expected = (
        "10000000.0",
        "12345678901234567890.5",
        INF,
        '{"z":1.50,"a":["[",true,-0]}',
        '{"7": 7}',
    )
    for ingest in (landing.land_topic_orders, landing.land_api_orders):
        assert collect_sorted_tuples(ingest(spark, folder), *ORDER_COLUMNS) == [
            expected
        ]


def test_long_strings_long_numbers_and_deep_nesting_are_valid_json(spark, tmp_path):
    notes = ['"' + "x\\n" * 11_000_000 + '"', "[" * 100_000 + "]" * 100_000, "1" * 5000]
    folder = write_topic_and_api_snapshot(
        tmp_path, *(f'{{"note": {note}, "order_id": "a"}}' for note in notes)
    )
    for ingest in (landing.land_topic_orders, landing.land_api_orders):
        assert collect_sorted_tuples(ingest(spark, folder), "order_id") == [("a",)] * 3
    assert landing.topic_dead_letters(spark, folder).isEmpty()


def test_schema_evolution_continues_after_1000_extra_columns(spark, tmp_path):
    contents = {
        1: ",".join(f"c{n}" for n in range(1000)) + "\n1\n",
        20: "coupon\nspring\n",
    }
    files = [
        dict(
            file_path=f"{day}.csv",
            file_format="csv",
            modified_at=utc(2025, 4, day),
            content=text,
        )
        for day, text in contents.items()
    ]
    actual = collect_sorted_tuples(
        landing.land_files_new_columns(
            spark, write_snapshot(tmp_path, landing_files=files)
        )
    )
    assert len(actual) == 1001 and ("coupon", 2, 1, 1) in actual


def test_column_name_collisions_do_not_break_reports_or_streams(warehouse, tmp_path):
    extra_columns = (
        "feed time day state value version rows count is_valid money api_source".split()
    )
    header = ",".join([*ORDER_COLUMNS, *extra_columns])
    line = "a,u,1,2025-01-01,failed" + ",true" * 11
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(f"{header}\n{line}")
    warehouse.create(*FEEDS, "api_polls")
    file_landing.land_files(
        warehouse, FileSource(str(tmp_path / "inbox"), typed_columns=True)
    )
    silver.refine(warehouse, TIME, FEEDS)
    results = {name: report(warehouse).collect() for name, report in REPORTS.items()}
    assert [row.verdict for row in results["feed-reconciliation"]] == ["single"]
    match_feeds(
        warehouse,
        *(warehouse.table(name).stream() for name in ("bronze_files", "bronze_kafka")),
    )
    assert collect_sorted_tuples(
        warehouse.read("feed_matches"), "order_id", "match_count"
    ) == [("A", 0)]


def test_type_mismatches_are_rescued_by_column_name(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    for index, record in enumerate(
        [{"line": 2, "a.b": 1.5}, {"line": "two", "a.b": [3]}]
    ):
        (tmp_path / "inbox" / f"{index}.json").write_text(json.dumps(record))
        file_landing.land_files(
            warehouse, FileSource(str(tmp_path / "inbox"), "json", typed_columns=True)
        )
    actual = collect_sorted_tuples(
        warehouse.read("bronze_files"), "file_path", "rescued_data"
    )
    assert actual == [("0.json", None), ("1.json", '{"a.b":"[3]","line":"two"}')]


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([1e30, 5.0], 1e30, 5e29),
        ([9e27] * 120, 1.08e30, 9e27),
        ([1.5e308] * 2, INF, 1.5e308),
    ],
)
def test_aggregates_include_very_large_finite_amounts(
    spark, tmp_path, amounts, total, mean
):
    sales = [
        version(utc(2024, 6, 1), order_id=str(n), amount=amount, status="completed")
        for n, amount in enumerate(amounts)
    ]
    folder = write_snapshot(tmp_path, silver_orders=sales)
    metric_columns = (
        "total_revenue",
        "avg_order_value",
        "min_order_value",
        "max_order_value",
    )
    (daily_row,) = collect_sorted_tuples(
        gold.gold_daily(spark, folder), *metric_columns
    )
    assert daily_row == pytest.approx(
        (total, mean, min(amounts), max(amounts)), rel=1e-12
    )
    for query, column in (
        (gold.view_ranked_customers, "total_spent"),
        (history.status_snapshot_daily, "total_amount"),
        (reports.revenue_concentration, "cumulative_value"),
        (reports.revenue_cube, "total_amount"),
        (reports.rolling_revenue, "revenue_7d"),
        (reports.top_customers_monthly, "total_spent"),
        (reports.cohort_retention, "revenue"),
    ):
        assert query(spark, folder).first()[column] == pytest.approx(total, rel=1e-12)
