"""Tests that streaming results are unaffected by out-of-order input and job restarts."""

import json
import random
import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strata.functions.times import utc
from strata.queries import streams_sql, validation_sql
from strata.sources.catalog import APPEND_TABLES
from strata.sources.streams import parquet_stream
from strata.streaming import (
    daily,
    dedupe,
    feed_match,
    history,
    sessions,
    stuck_orders,
    windows,
)
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.joins import joined_rows
from tests.made_up import make_dataframe, landed
from tests.restarts import stopped, unreadable
from tests.scans import rows_read


def run_shuffled_batches_with_restart(
    warehouse, snapshot_dir, input_dir, job, fail_after_table, feeds=("bronze_kafka",)
):
    """Process the feeds in three random batches, failing and retrying the run for the second."""
    batches_by_feed = {}
    for feed in feeds:
        table = pq.read_table(f"{snapshot_dir}/{feed}.parquet")
        shuffled_indices = random.Random(7).sample(range(len(table)), len(table))
        batches_by_feed[feed] = [
            table.take(shuffled_indices[batch_index::3]) for batch_index in range(3)
        ]
        (input_dir / feed).mkdir()

    def run_job():
        spark = warehouse.spark
        job(
            warehouse,
            *(
                parquet_stream(spark, str(input_dir / f), APPEND_TABLES[f].columns)
                for f in feeds
            ),
        )

    for batch_index in range(3):
        for feed in feeds:
            pq.write_table(
                batches_by_feed[feed][batch_index],
                input_dir / feed / f"{batch_index}.parquet",
            )
        if batch_index == 1:
            with stopped("after", fail_after_table):
                run_job()
        run_job()


@pytest.mark.parametrize(
    ("job", "dies_after", "table", "sql"),
    [
        (daily.maintain_daily, "live_orders", "live_daily", "STREAM_GOLD_DAILY"),
        (daily.maintain_daily, "live_daily", "live_daily", "STREAM_GOLD_DAILY"),
        (dedupe.drop_repeats, "distinct_events", "distinct_events", "DISTINCT_EVENTS"),
        (windows.count_hourly_updates, "live_hourly", "live_hourly", "STREAM_HOURLY"),
        (
            windows.watch_reject_rate,
            "live_reject_rate",
            "live_reject_rate",
            "STREAM_REJECT_RATE",
        ),
        (
            sessions.maintain_sessions,
            "customer_sessions",
            "customer_sessions",
            "STREAM_SESSIONS",
        ),
    ],
)
def test_output_table_matches_sql_after_restart(
    warehouse, snapshots, tmp_path, job, dies_after, table, sql
):
    run_shuffled_batches_with_restart(
        warehouse, snapshots["odd"], tmp_path, job, dies_after
    )
    assert_matches_sql(
        warehouse.read(table), snapshots["odd"], getattr(streams_sql, sql)
    )


@pytest.mark.parametrize("dies_after", ["silver_sightings", "silver_orders"])
def test_history_and_quarantine_match_sql_after_restart(
    warehouse, snapshots, tmp_path, dies_after
):
    snapshot_dir = snapshots["odd"]
    run_shuffled_batches_with_restart(
        warehouse, snapshot_dir, tmp_path, history.maintain_history, dies_after
    )
    assert_matches_sql(
        warehouse.read("silver_orders"), snapshot_dir, streams_sql.STREAM_SILVER_HISTORY
    )
    quarantine_sql = f"SELECT * EXCLUDE (quarantine_timestamp) FROM ({validation_sql.QUARANTINE_REASONS})"
    assert_matches_sql(warehouse.read("quarantine"), snapshot_dir, quarantine_sql)


def test_stuck_orders_match_sql_after_restart(
    warehouse, snapshots, tmp_path, either_route
):
    snapshot_dir = snapshots["odd"]
    run_shuffled_batches_with_restart(
        warehouse, snapshot_dir, tmp_path, stuck_orders.watch_pending, "waiting_orders"
    )
    overdue_df = stuck_orders.find_overdue_orders(warehouse)
    assert_matches_sql(overdue_df, snapshot_dir, streams_sql.STREAM_STUCK_ORDERS)


def test_feed_reconciliation_matches_sql_after_restart(warehouse, snapshots, tmp_path):
    snapshot_dir = snapshots["odd"]
    feeds = ("bronze_files", "bronze_kafka")
    job = feed_match.match_feeds
    run_shuffled_batches_with_restart(
        warehouse, snapshot_dir, tmp_path, job, "feed_sightings", feeds
    )
    assert_matches_sql(
        warehouse.read("feed_matches"), snapshot_dir, streams_sql.STREAM_FEED_MATCH
    )


@pytest.mark.parametrize(
    ("job", "streams", "old_files", "result", "rows"),
    [
        (
            history.maintain_history,
            1,
            "seen_date=|is_current=false",
            "silver_orders",
            3,
        ),
        (stuck_orders.watch_pending, 1, "pending_sightings", "waiting_orders", 1),
        (dedupe.drop_repeats, 1, "distinct_events", "distinct_events", 3),
        (feed_match.match_feeds, 2, "feed_sightings|feed_matches", "feed_matches", 3),
    ],
    ids=["history", "stuck orders", "dedupe", "feed match"],
)
def test_in_order_batch_does_not_read_historical_files(
    spark, warehouse, job, streams, old_files, result, rows
):
    bronze_table = warehouse.table("bronze_kafka")

    def append_and_run(*days: int):
        for timestamp in (utc(2025, 3, day) for day in days):
            row = landed(
                timestamp,
                timestamp.day,
                amount=float(timestamp.day),
                produced_at=timestamp.isoformat(),
            )
            bronze_table.append(
                make_dataframe(spark, "bronze_kafka", [row]), f"load-{timestamp.day}"
            )
        job(warehouse, *(bronze_table.stream() for _ in range(streams)))

    append_and_run(1, 2)
    files = map(str, Path(warehouse.root).rglob("*.parquet"))
    with unreadable(file for file in files if re.search(old_files, file)):
        append_and_run(20)
    assert len(collect_sorted_tuples(warehouse.read(result))) == rows


def test_order_becomes_overdue_without_further_updates(spark, warehouse):
    bronze_table = warehouse.table("bronze_kafka")
    stuck_orders.watch_pending(warehouse, bronze_table.stream())
    overdue_per_batch = []
    timestamps = [utc(2025, 3, 1), utc(2025, 3, 2), utc(2025, 3, 2, 0, 0, 0, 1)]
    for offset, timestamp in enumerate(timestamps):
        row = landed(timestamp, offset, order_id=None if offset else "A")
        bronze_table.append(
            make_dataframe(spark, "bronze_kafka", [row]), f"load-{offset}"
        )
        stuck_orders.watch_pending(warehouse, bronze_table.stream())
        overdue_per_batch.append(
            collect_sorted_tuples(
                stuck_orders.find_overdue_orders(warehouse), "order_id"
            )
        )
    assert overdue_per_batch == [[], [], [("A",)]]


def test_window_exceeding_reject_threshold_alerts_once(spark, warehouse):
    bronze_table = warehouse.table("bronze_kafka")
    alerts = []
    for batch_index, amounts in enumerate([[1.0] * 4 + [None], [None], [None]]):
        rows = [landed(utc(2025, 3, 1), amount=amount) for amount in amounts]
        bronze_table.append(
            make_dataframe(spark, "bronze_kafka", rows), f"load-{batch_index}"
        )
        windows.watch_reject_rate(
            warehouse, bronze_table.stream(), notify=alerts.append
        )
    assert [alert.text for alert in alerts] == [
        "up to 33% of rows are invalid in 4 window(s)"
    ]


def test_running_stream_processes_appends_to_initially_empty_table(spark, warehouse):
    bronze_table = warehouse.table("bronze_kafka")
    query = history.maintain_history(
        warehouse, bronze_table.stream(), every=timedelta(0)
    )
    try:
        rows = [landed(utc(2025, 3, 1)), landed(utc(2025, 3, 1), 1, amount=None)]
        bronze_table.append(make_dataframe(spark, "bronze_kafka", rows), "load")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        warehouse.read("silver_orders"), "order_id", "is_current"
    ) == [("A", True)]
    ((quarantined_json,),) = collect_sorted_tuples(
        warehouse.read("quarantine"), "original_data"
    )
    assert list(json.loads(quarantined_json)) == bronze_table.schema().names
    assert json.loads(quarantined_json)["ingestion_date"] == "2025-03-01"


def test_batch_excludes_new_and_unaffected_orders_from_joins(spark, warehouse):
    bronze_table = warehouse.table("bronze_kafka")

    def append_and_run(day: int, order_numbers: range):
        timestamp = utc(2025, 3, day)
        rows = [
            landed(timestamp, i, order_id=f"O{i}", amount=float(day))
            for i in order_numbers
        ]
        bronze_table.append(make_dataframe(spark, "bronze_kafka", rows), f"load-{day}")
        history.maintain_history(warehouse, bronze_table.stream())

    append_and_run(1, range(300))
    with joined_rows(spark) as join_row_counts:
        append_and_run(2, range(298, 600))
    assert max(join_row_counts) < 10
    counts = collect_sorted_tuples(
        warehouse.read("silver_orders").groupBy("amount", "is_current").count()
    )
    assert counts == [(1.0, False, 2), (1.0, True, 298), (2.0, True, 302)]


def run_history_stream(warehouse, *rows):
    bronze_table = warehouse.table("bronze_kafka")
    batch_id = f"load-{len(bronze_table.batches())}"
    bronze_table.append(
        make_dataframe(warehouse.spark, "bronze_kafka", list(rows)),
        batch_id,
        many_days=True,
    )
    history.maintain_history(warehouse, bronze_table.stream())


def test_small_batch_scans_current_versions_twice(spark, warehouse, tmp_path):
    first_day = utc(2025, 3, 1)
    second_day = utc(2025, 3, 2)
    run_history_stream(
        warehouse, *(landed(first_day, i, order_id=f"O{i}") for i in range(1000))
    )
    with rows_read(spark, tmp_path / "log") as scan_metrics:
        run_history_stream(warehouse, landed(second_day, order_id="O1", amount=2.0))
    assert scan_metrics.total // 1000 == 2
    assert warehouse.read("silver_orders").count() == 1001


@pytest.mark.parametrize("is_replayed", [False, True])
def test_watermark_includes_rejected_and_duplicate_rows(warehouse, is_replayed):
    latest_timestamp = utc(2025, 3, 2, 1, 2, 3, 456789)
    rows = [landed(utc(2025, 3, 1)), landed(latest_timestamp, 1, order_id=None)] * 2
    if is_replayed:
        with stopped("before", "silver_marks"):
            run_history_stream(warehouse, *rows)
        rows = []
    run_history_stream(warehouse, *rows)
    assert collect_sorted_tuples(
        warehouse.read("silver_marks"), "last_processed_time"
    ) == [(latest_timestamp,)]
    assert collect_sorted_tuples(warehouse.read("quarantine"), "kafka_offset") == [
        (1,),
        (1,),
    ]
    assert collect_sorted_tuples(warehouse.read("silver_orders"), "order_id") == [
        ("A",)
    ]
