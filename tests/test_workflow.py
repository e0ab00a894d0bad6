"""Tests for the end-to-end workflow, Spark session utilities and settings."""

import time
from dataclasses import replace
from datetime import timedelta
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest

from strata.jobs import workflow
from strata.plans import orders
from strata.queries import gold_sql, silver, silver_sql
from strata.queries.snapshot import LANDING_TIME, Snapshot
from strata.session import materialize, shared_folder, run_concurrently, tidy_scratch
from strata.settings import load_settings
from tests.compare import assert_matches_sql
from tests.restarts import stopped

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


def test_restart_after_each_task_does_not_duplicate_data(spark, snapshots):
    snapshot = Snapshot(spark, snapshots["odd"])
    settings = replace(load_settings(), recorded_topic=snapshot.path("topic_messages"))
    tables = ("bronze_kafka", "silver_orders", "silver_marks")
    baseline_warehouse = snapshot.warehouse(*tables)
    restarted_warehouse = snapshot.warehouse(*tables)

    def run_workflow(warehouse):
        return workflow.run_all(warehouse, settings, lambda: LANDING_TIME)

    def get_row_counts(warehouse):
        return {name: warehouse.read(name).count() for name in warehouse.names()}

    run_workflow(baseline_warehouse)
    for table in ("bronze_kafka", "silver_orders", "gold_daily", "quality_results"):
        with stopped("after", table):
            run_workflow(restarted_warehouse)
    report = run_workflow(restarted_warehouse)

    assert get_row_counts(restarted_warehouse) == get_row_counts(baseline_warehouse)
    assert report.failures and get_row_counts(baseline_warehouse)["health_metrics"] == 4
    daily_orders_df = spark.table("view_daily_orders")
    assert_matches_sql(daily_orders_df, snapshots["odd"], gold_sql.ORDERS_END_TO_END)


def test_restarts_at_later_times_do_not_drop_or_duplicate_orders(spark, snapshots):
    snapshot = Snapshot(spark, snapshots["odd"])
    settings = replace(load_settings(), recorded_topic=snapshot.path("topic_messages"))
    warehouse = snapshot.warehouse("bronze_kafka", "silver_orders", "silver_marks")
    minute_counter = count()

    def run_workflow():
        workflow.run_all(
            warehouse,
            settings,
            lambda: LANDING_TIME + timedelta(minutes=next(minute_counter)),
        )

    for table in ("bronze_kafka", "quarantine", "silver_marks"):
        with stopped("after", table):
            run_workflow()
    run_workflow()
    bronze_df = warehouse.read("bronze_kafka")
    assert bronze_df.count() == sum(
        snapshot.table(t).count() for t in ("bronze_kafka", "topic_messages")
    )
    rejected_df = orders.split(
        bronze_df.where("ingestion_time > '2025-01-01'")
    ).rejected
    assert warehouse.read("quarantine").count() == rejected_df.count()
    assert_matches_sql(
        spark.table("view_daily_orders"), snapshots["odd"], gold_sql.ORDERS_END_TO_END
    )


def test_results_are_independent_of_system_and_session_time_zones(spark, snapshots):
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setenv("TZ", "IST-5:30")
            time.tzset()
            watermarks_df = silver.marks_upsert(spark, snapshots["odd"])
    finally:
        time.tzset()
    assert_matches_sql(watermarks_df, snapshots["odd"], silver_sql.MARKS_UPSERT)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_scratch_cleanup_removes_only_files_created_in_context(spark):
    def create_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    existing_file = create_scratch_file()
    with tidy_scratch(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert [
        file.exists() for file in (existing_file, *scoped_files, create_scratch_file())
    ] == [True, False, False, True]


def test_settings_interpolate_environment_variables():
    # These are dummy credentials.
    settings = load_settings(
        EXAMPLE_SETTINGS_PATH, {"BROKER_USER": "me", "SHOP_TOKEN": "made-up"}
    )
    assert (settings.broker.username, settings.broker.password) == (
        "me",
        "${BROKER_PASSWORD}",
    )
    assert settings.endpoints[0].headers == {"Authorization": "Bearer made-up"}
    assert len(settings.checks) == 6
    assert "made-up" not in repr(settings)


def test_unknown_setting_is_rejected(tmp_path):
    (tmp_path / "settings.toml").write_text('wharehouse = "x"')
    with pytest.raises(TypeError, match="wharehouse"):
        load_settings(tmp_path / "settings.toml")
