"""Test quality checks and freshness SLAs against brute-force results, and their failure handling."""

import json
import logging
import math
from dataclasses import replace
from datetime import UTC, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.functions.times import utc
from strata.jobs import gold, monitoring
from strata.jobs.failures import Alert, RunFailedError, make_notifier
from strata.jobs.quality import results_history, run_checks
from strata.operators.checks import Check
from strata.plans import health
from strata.queries import quality
from strata.queries.snapshot import RUN_TIME
from strata.settings import load_settings
from strata.sources.catalog import FEEDS
from tests.compare import assert_same_rows, records, collect_sorted_tuples
from tests.made_up import INF, NAN, make_dataframe, landed, version, write_snapshot
from tests.restarts import unreadable
from tests.scans import rows_read

ORDER_TABLES = ("silver_orders", *FEEDS)


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, snapshots) -> str:
    return snapshots[request.param]


def get_latest_timestamp(values: list) -> datetime:
    latest = max(values)
    return (
        latest
        if isinstance(latest, datetime)
        else datetime.combine(latest, time(), UTC)
    )


def age_in_seconds(values: list) -> float:
    return (
        RUN_TIME - get_latest_timestamp(values).replace(microsecond=0)
    ).total_seconds()


def compute_expected_check_result(rule: dict, table: pa.Table | None) -> tuple:
    kind = rule["check_kind"]
    column = rule["column_name"]
    required_columns = {column, "is_current"} if rule["current_only"] else {column}
    if table is None or not required_columns <= set(table.column_names):
        return None, None, False
    dtype = table[column].type
    is_numeric = pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    if not {"range": is_numeric, "freshness": pa.types.is_temporal(dtype)}.get(
        kind, True
    ):
        return None, None, False

    def get_setting(name: str, default: float) -> float:
        return default if rule[name] is None else rule[name]

    column_data = (
        table.filter(table["is_current"]) if rule["current_only"] else table
    )[column]
    row_count, values = len(column_data), column_data.drop_null().to_pylist()
    if kind == "range":
        values = [value for value in values if not math.isnan(value)]
    if not row_count or (kind in ("range", "freshness") and not values):
        return row_count, None, False
    if kind == "not_null":
        return (
            row_count,
            column_data.null_count / row_count,
            column_data.null_count / row_count <= get_setting("threshold", 0),
        )
    if kind == "unique":
        return (
            row_count,
            len(set(map(repr, values))),
            len(set(map(repr, values))) == row_count,
        )
    if kind == "range":
        min_value = get_setting("min_value", -INF)
        max_value = get_setting("max_value", INF)
        out_of_range_count = sum(
            not min_value <= value <= max_value for value in values
        )
        return row_count, out_of_range_count, out_of_range_count == 0
    age_hours = age_in_seconds(values) / 3600
    return row_count, age_hours, age_hours <= get_setting("max_age_hours", 24)


def test_quality_rule_results_match_reference(spark, folder):
    tables = {
        n: pq.read_table(f"{folder}/{n}.parquet")
        for n in (*ORDER_TABLES, "api_responses")
    }
    expected = [
        dict(zip(("row_count", "measured", "passed"), result))
        | {name: rule[name] for name in ("rule_id", "table_name")}
        | {"check_name": "{check_kind}:{column_name}".format(**rule)}
        for rule in pq.read_table(f"{folder}/quality_rules.parquet").to_pylist()
        if rule["check_kind"] in ("not_null", "unique", "range", "freshness")
        for result in [
            compute_expected_check_result(rule, tables.get(rule["table_name"]))
        ]
    ]
    assert_same_rows(quality.quality_rule_runner(spark, folder), expected)


def test_sla_freshness_report_matches_reference(spark, folder):
    temporal_columns = {
        (name, field.name): table[field.name]
        for name in ORDER_TABLES
        for table in [pq.read_table(f"{folder}/{name}.parquet")]
        for field in table.schema
        if pa.types.is_temporal(field.type)
    }
    expected = []
    for rule in pq.read_table(f"{folder}/sla_rules.parquet").to_pylist():
        column_data = temporal_columns.get(
            (rule["table_name"], rule.pop("timestamp_column"))
        )
        max_age_minutes = rule.pop("max_age_minutes")
        row = rule | dict(row_count=None, newest=None, age_minutes=None, status="ERROR")
        if column_data is not None:
            row |= dict(row_count=len(column_data), status="EMPTY")
            if values := column_data.drop_null().to_pylist():
                age_minutes = age_in_seconds(values) / 60
                status = "STALE" if age_minutes > max_age_minutes else "FRESH"
                row |= dict(
                    newest=get_latest_timestamp(values),
                    age_minutes=age_minutes,
                    status=status,
                )
        expected.append(row)
    assert_same_rows(quality.sla_freshness_report(spark, folder), expected)


def test_quality_gate_reports_failures_and_raises_in_strict_mode(spark, tmp_path):
    valid_from = utc(2024, 6, 1)
    history = [
        version(valid_from, amount=1_000_000.0),
        version(valid_from, user_id="V", amount=NAN),
        version(
            valid_from, order_id="B", amount=-0.01, status="completed", order_date=None
        ),
        version(valid_from, RUN_TIME, order_id="C", amount=-5.0),
    ]
    snapshot_dir = write_snapshot(tmp_path, silver_orders=history)
    assert collect_sorted_tuples(
        quality.quality_gate(spark, snapshot_dir).drop("message")
    ) == [
        ("gold_daily", "freshness:processing_timestamp", 2, 0.5, True),
        ("gold_daily", "range:total_revenue", 2, 1.0, False),
        ("silver_orders", "not_null:order_id", 3, 0.0, True),
        ("silver_orders", "not_null:user_id", 3, 0.0, True),
        ("silver_orders", "range:amount", 3, 1.0, False),
        ("silver_orders", "unique:order_id", 3, 2.0, False),
    ]
    with pytest.raises(RunFailedError, match="unique:order_id"):
        quality.quality_gate(spark, snapshot_dir, strict=True)


def test_all_standard_checks_fail_on_empty_tables(spark, snapshots):
    results_df = quality.quality_gate(spark, snapshots["empty"])
    assert (
        collect_sorted_tuples(results_df, "row_count", "measured", "passed")
        == [(0, None, False)] * 6
    )


def test_run_checks_appends_results_and_alerts_on_each_failure(
    spark, warehouse, caplog
):
    warehouse.table("silver_orders").replace(
        make_dataframe(spark, "silver_orders", [version(RUN_TIME)])
    )
    checks = [
        Check(1, "silver_orders", "not_null", "load_id"),
        Check(2, "silver_orders", "unique", "order_id"),
        Check(3, "silver_orders", "pattern", "order_id"),
    ]
    alerts = []
    with caplog.at_level(logging.WARNING):
        for day in (1, 2):
            run_checks(warehouse, checks, utc(2025, 4, day), alerts.append)
    actual = [
        (row["checked_at"].day, row["passed"])
        for row in records(results_history(warehouse))
    ]
    assert actual == [(2, False), (2, True), (1, False), (1, True)]
    assert len(alerts) == 2 and "not_null:load_id" in alerts[0].text
    assert "unknown kind 'pattern'" in caplog.text


def test_unreadable_table_does_not_block_other_metrics(spark, warehouse):
    warehouse.table("bronze_kafka").append(
        make_dataframe(spark, "bronze_kafka", [landed(RUN_TIME)]), "load"
    )
    warehouse.table("silver_orders").replace(
        make_dataframe(spark, "silver_orders", [version(RUN_TIME)])
    )
    gold.publish_daily(warehouse, warehouse.read("silver_orders"), utc(2025, 3, 31))
    # Deliberately corrupt a data file to make the table unreadable.
    next(Path(warehouse.root, "silver_orders").rglob("part-*.parquet")).write_bytes(
        b"garbage"
    )

    alerts = []
    report = monitoring.monitor(warehouse, load_settings(), RUN_TIME, alerts.append)
    assert collect_sorted_tuples(report.stored, "table_name", "status", "severity") == [
        ("bronze_kafka", "FRESH", None),
        ("bronze_kafka", "UNPROCESSED", "CRITICAL"),
        ("gold_daily", "STALE", "CRITICAL"),
        ("silver_orders", "ERROR", None),
    ]
    assert [alert.severity for alert in alerts] == ["CRITICAL", "CRITICAL"]
    assert "gold_daily is STALE (freshness_minutes 1440.0, 1 rows)" in str(report)


def test_metrics_are_stored_even_if_all_values_are_null(warehouse):
    settings = replace(load_settings(), freshness_limits=())
    for day in (1, 2):
        monitoring.monitor(warehouse, settings, utc(2025, 4, day))
    metric_rows = records(monitoring.metrics_history(warehouse))
    actual = [
        (row["measured_at"].day, row["status"], row["metric_value"])
        for row in metric_rows
    ]
    assert actual == [(2, "ERROR", None), (1, "ERROR", None)]


def test_notifier_posts_only_to_configured_webhook_and_suppresses_errors(monkeypatch):
    sent_requests = []

    def failing_urlopen(request, timeout):
        sent_requests.append((request.full_url, json.loads(request.data), timeout > 0))
        raise ConnectionError(request.full_url)

    monkeypatch.setattr("strata.jobs.failures.urlopen", failing_urlopen)
    # The webhook URL is a dummy value.
    for webhook in (None, "${ALERT_WEBHOOK}", "https://chat.invalid/hook"):
        make_notifier(webhook)(Alert("WARNING", "late"))
    assert sent_requests == [
        ("https://chat.invalid/hook", {"text": "[WARNING] late"}, True)
    ]


def test_current_only_checks_prune_closed_version_partition(spark, warehouse):
    start, end = utc(2025, 3, 1), utc(2025, 3, 2)
    history = [
        version(start),
        version(start),
        version(start, order_id=None),
        version(start, end),
    ]
    warehouse.table("silver_orders").replace(
        make_dataframe(spark, "silver_orders", history)
    )
    current_only_check = Check(
        1, "silver_orders", "unique", "order_id", current_only=True
    )
    all_rows_check = Check(2, "silver_orders", "not_null", "order_id")

    def collect_check_metrics(checks, run_time):
        return collect_sorted_tuples(
            run_checks(warehouse, checks, run_time).results, "row_count", "measured"
        )

    files = warehouse.read("silver_orders").inputFiles()
    with unreadable(file for file in files if "is_current=false" in file):
        assert collect_check_metrics([current_only_check], start) == [(3, 1.0)]
    assert collect_check_metrics([current_only_check, all_rows_check], end) == [
        (3, 1.0),
        (4, 0.25),
    ]


@pytest.mark.parametrize(
    ("mark_day", "whole_scans"), [(2, 0), (3, 0), (4, 0), (5, 1), (None, 1)]
)
def test_lag_runs_full_scan_only_if_watermark_is_missing_or_ahead_of_data(
    spark, warehouse, tmp_path, mark_day, whole_scans
):
    for day, row_count in ((1, 1000), (2, 1), (4, 2)):
        batch_df = make_dataframe(
            spark,
            "bronze_kafka",
            [landed(utc(2025, 3, day), order_id=None)] * row_count,
        )
        warehouse.table("bronze_kafka").append(batch_df, f"load-{day}")
    watermarks = {"bronze_kafka": utc(2025, 3, mark_day)} if mark_day else {}
    watermark_rows = [
        dict(source_table=feed, last_processed_time=ts)
        for feed, ts in watermarks.items()
    ]
    warehouse.table("silver_marks").replace(
        make_dataframe(spark, "silver_marks", watermark_rows)
    )
    settings = replace(load_settings(), freshness_limits=())

    with rows_read(spark, tmp_path / "log") as scan_metrics:
        (lag,) = monitoring.monitor(warehouse, settings, RUN_TIME).metrics
    feeds = {"bronze_kafka": warehouse.read("bronze_kafka")}
    full_scan_lag_df = health.processing_lag(
        feeds, watermarks, settings.max_lag_minutes
    )
    expected = collect_sorted_tuples(
        full_scan_lag_df, "status", "lag_minutes", "unread_rows"
    )
    assert [(lag.status, lag.metric_value, lag.row_count)] == expected
    assert scan_metrics.total // 1000 == whole_scans
