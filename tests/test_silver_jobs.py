"""Tests for silver job failure recovery, idempotency, reprocessing and rollback."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.functions.times import utc
from strata.jobs import backfill, bronze, quarantine, silver
from strata.operators import sieve
from strata.plans import orders
from strata.queries import history_sql, silver_sql
from strata.queries.silver import silver_incremental_run
from strata.queries.snapshot import RUN_TIME, Snapshot
from strata.sources.catalog import FEEDS, ORDER_COLUMNS, RAW_ORDER_SCHEMA
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.made_up import make_dataframe, landed, version, write_snapshot
from tests.restarts import stopped, unreadable
from tests.scans import rows_read

DAYS = [utc(2025, 3, day) for day in range(1, 10)]


def append_to_bronze(warehouse, *rows, feed="bronze_kafka"):
    batch_id = f"load-{rows[0]['ingestion_time']:%j}"
    warehouse.table(feed).append(
        make_dataframe(warehouse.spark, feed, list(rows)), batch_id
    )


def get_table_versions(warehouse, *table_names):
    return [warehouse.table(name).version() for name in table_names]


def test_split_preserves_all_input_rows(spark, snapshots):
    bronze_df = Snapshot(spark, snapshots["odd"]).table("bronze_kafka")
    valid_df, rejected_df = orders.split(bronze_df)
    combined_df = valid_df.select(*orders.ARRIVAL_COLUMNS).unionByName(
        rejected_df.select(*orders.ARRIVAL_COLUMNS)
    )
    assert_same_rows(combined_df, bronze_df.select(*orders.ARRIVAL_COLUMNS))
    assert_same_rows(
        orders.normalize(orders.normalize(bronze_df)), orders.normalize(bronze_df)
    )


@pytest.mark.parametrize(
    ("when", "table"),
    [("before", "silver_orders"), ("after", "quarantine"), ("before", "silver_marks")],
)
def test_interrupted_run_recovers_on_restart(warehouse, when, table):
    append_to_bronze(warehouse, landed(DAYS[0]))
    silver.refine(warehouse, DAYS[1])
    invalid_row = landed(DAYS[2], 2, amount=-1.0)
    append_to_bronze(
        warehouse, landed(DAYS[2], 1, status="completed"), invalid_row, invalid_row
    )
    with stopped(when, table):
        silver.refine(warehouse, DAYS[3])
    assert warehouse.read("silver_orders").where("is_current").count() == 1

    append_to_bronze(
        warehouse, landed(DAYS[4], 3, order_id="B"), landed(DAYS[4], 4, status=None)
    )
    silver.refine(warehouse, DAYS[5])
    assert collect_sorted_tuples(
        warehouse.read("silver_orders"), "order_id", "status", "is_current"
    ) == [
        ("A", "completed", True),
        ("A", "pending", False),
        ("B", "pending", True),
    ]
    assert (
        collect_sorted_tuples(orders.VERSIONS.audit(warehouse.read("silver_orders")))
        == []
    )
    assert collect_sorted_tuples(warehouse.read("quarantine"), "kafka_offset") == [
        (2,),
        (2,),
        (4,),
    ]
    assert collect_sorted_tuples(warehouse.read("silver_marks")) == [
        ("bronze_kafka", DAYS[4], DAYS[5])
    ]


def test_run_rewrites_only_affected_partitions_and_is_noop_without_new_rows(warehouse):
    append_to_bronze(
        warehouse,
        landed(DAYS[0]),
        landed(DAYS[0], 1, order_id="B", order_date="2025-01-02"),
    )
    silver.refine(warehouse, DAYS[1])
    append_to_bronze(warehouse, landed(DAYS[2], 2, order_date="2025-01-03"))
    silver.refine(warehouse, DAYS[3])
    assert warehouse.table("silver_orders").folder.names(
        "version=00000002/is_current=*/*", 2
    ) == [
        "is_current=false/order_date=2025-01-01",
        "is_current=true/order_date=2025-01-03",
    ]
    assert warehouse.read("silver_orders").count() == 3

    versions_before = get_table_versions(
        warehouse, "silver_orders", "quarantine", "silver_marks"
    )
    assert silver.refine(warehouse, DAYS[4]) == []
    assert (
        get_table_versions(warehouse, "silver_orders", "quarantine", "silver_marks")
        == versions_before
    )
    assert collect_sorted_tuples(warehouse.read("silver_metrics"), "total_rows") == [
        (2,),
        (3,),
    ]


def test_run_does_not_read_or_rewrite_previously_closed_versions(warehouse):
    for day in (0, 2):
        append_to_bronze(warehouse, landed(DAYS[day], day, amount=float(day)))
        silver.refine(warehouse, DAYS[day + 1])
    (closed_file,) = [
        file
        for file in warehouse.read("silver_orders").inputFiles()
        if "=false" in file
    ]
    append_to_bronze(warehouse, landed(DAYS[4], 4, amount=4.0))
    with unreadable([closed_file]):
        silver.merge_unread(warehouse, DAYS[5])
    history_df = warehouse.read("silver_orders")
    assert closed_file in history_df.inputFiles()
    assert collect_sorted_tuples(history_df, "amount", "valid_to") == [
        (0.0, DAYS[3]),
        (2.0, DAYS[5]),
        (4.0, None),
    ]


def test_restarted_run_scans_batch_twice(spark, warehouse, tmp_path):
    invalid_rows = [landed(DAYS[0], 1000, order_id=None)] * 2
    append_to_bronze(
        warehouse, *(landed(DAYS[0], offset) for offset in range(1000)), *invalid_rows
    )
    silver.merge_unread(warehouse, DAYS[1])
    with rows_read(spark, tmp_path / "log") as scan_metrics:
        (batch,) = silver.merge_unread(warehouse, DAYS[1])
    assert (batch.size, batch.newest) == (1002, DAYS[0])
    assert (
        collect_sorted_tuples(warehouse.read("quarantine"), "error_message")
        == [("missing_order_id",)] * 2
    )
    assert scan_metrics.total // 1000 == 2


def test_merge_scans_current_versions_twice(spark, warehouse, tmp_path):
    existing_rows = [version(DAYS[0], order_id=f"O{i}") for i in range(1000)]
    warehouse.table("silver_orders").replace(
        make_dataframe(spark, "silver_orders", existing_rows)
    )
    append_to_bronze(warehouse, landed(DAYS[1], order_id="O1", amount=2.0))
    with rows_read(spark, tmp_path / "log") as scan_metrics:
        silver.merge_unread(warehouse, DAYS[2])
    assert warehouse.read("silver_orders").count() == 1001
    assert scan_metrics.total // 1000 == 2


def test_prefilter_false_positives_leave_anomalous_versions_unchanged(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sieve, "_SLOTS", 1)
    anomalous_rows = [
        version(DAYS[0], order_id=None),
        version(DAYS[0], order_id="UNDATED", order_date=None),
        version(DAYS[0], DAYS[1], order_id="ENDED", is_current=True),
        version(DAYS[0], order_id="ELSEWHERE", order_date=date(2025, 1, 2)),
        *[version(DAYS[0], order_id="TWICE")] * 2,
    ]
    history_table = warehouse.table("silver_orders")
    history_table.replace(
        make_dataframe(
            spark,
            "silver_orders",
            anomalous_rows + [version(DAYS[0], order_id="O1")] * 2,
        )
    )
    before_df = history_table.read()
    append_to_bronze(
        warehouse,
        *(landed(DAYS[1], i, order_id=f"O{i}", amount=2.0) for i in range(300)),
    )
    silver.merge_unread(warehouse, DAYS[2])

    unaffected_filter = "order_id IS NULL OR order_id NOT LIKE 'O%'"
    assert_same_rows(
        history_table.read().where(unaffected_filter),
        before_df.where(unaffected_filter),
    )
    changed_rows = collect_sorted_tuples(
        history_table.read().where("order_id = 'O1'"), "amount", "valid_to"
    )
    assert changed_rows == [(10.0, DAYS[2]), (10.0, DAYS[2]), (2.0, None)]


def test_feed_without_files_produces_no_batch(warehouse):
    assert silver.refine(warehouse, DAYS[0], FEEDS) == []


def test_redrive_does_not_undo_restore(warehouse):
    def redrive(run_time):
        quarantine.redrive(warehouse)
        silver.replay_released(warehouse, run_time)
        return collect_sorted_tuples(
            warehouse.read("silver_orders").where("is_current"), "order_id", "amount"
        )

    misspelled_row = landed(DAYS[0], status="canceled")
    append_to_bronze(
        warehouse,
        misspelled_row,
        misspelled_row | {"order_id": "B"},
        landed(DAYS[0], 1, amount=10.0),
    )
    silver.refine(warehouse, DAYS[1])
    append_to_bronze(warehouse, landed(DAYS[2], 2, amount=999.0))
    silver.refine(warehouse, DAYS[3])
    silver.restore(warehouse, DAYS[2], DAYS[4])
    assert redrive(DAYS[5]) == [("A", 10.0), ("B", 10.0)]
    silver.restore(warehouse, DAYS[2], DAYS[6])
    assert redrive(DAYS[7]) == [("A", 10.0)]


def test_reads_combine_compacted_partitions_with_later_batches(warehouse):
    bronze_table = warehouse.table("bronze_kafka")
    for batch_index, (day, offset) in enumerate(
        [(0, 1), (0, 2), (0, 1), (1, 2), (1, 3), (2, 4)]
    ):
        batch_df = make_dataframe(
            warehouse.spark, "bronze_kafka", [landed(DAYS[day], offset)]
        )
        bronze_table.append(batch_df, f"load-{batch_index}")
    for cutoff_day, expected_removed in ((1, [(1,)]), (2, [(1,)]), (2, [])):
        assert (
            collect_sorted_tuples(
                bronze.compact_topic(warehouse, DAYS[cutoff_day].date()), "rows_removed"
            )
            == expected_removed
        )
    with pytest.raises(ValueError, match="is compacted"):
        append_to_bronze(warehouse, landed(DAYS[1], 9))

    unused_paths = [Path(path) for path in warehouse.unused_paths()]
    assert [path.name for path in unused_paths] == [
        f"ingestion_date=2025-03-0{n}" for n in (1, 2)
    ]
    with unreadable(file for path in unused_paths for file in path.rglob("*.parquet")):
        assert collect_sorted_tuples(
            warehouse.read("bronze_kafka"), "kafka_offset"
        ) == [(1,), (2,), (3,), (4,)]
        assert [batch.size for batch in silver.refine(warehouse, DAYS[3])] == [4]


def test_unmodified_history_includes_order_keys(spark, tmp_path):
    snapshot_dir = write_snapshot(tmp_path, silver_orders=[version(DAYS[0])])
    history_df = silver_incremental_run(spark, snapshot_dir)
    assert_matches_sql(history_df, snapshot_dir, silver_sql.SILVER_INCREMENTAL_RUN)


def test_fully_rejected_batch_advances_watermark(warehouse):
    append_to_bronze(warehouse, landed(DAYS[0], user_id=None))
    silver.refine(warehouse, DAYS[1])
    assert collect_sorted_tuples(warehouse.read("silver_marks")) == [
        ("bronze_kafka", DAYS[0], DAYS[1])
    ]


def test_reprocessing_is_idempotent_for_history_and_quarantine(
    spark, snapshots, either_route
):
    warehouse = Snapshot(spark, snapshots["odd"]).warehouse(
        *FEEDS, "silver_orders", "silver_marks"
    )
    silver.refine(warehouse, RUN_TIME)
    silver.reprocess(warehouse, utc(2025, 4, 2))
    history_df = warehouse.read("silver_orders")
    quarantine_df = warehouse.read("quarantine")
    silver.reprocess(warehouse, utc(2025, 4, 3))

    assert_same_rows(warehouse.read("silver_orders"), history_df)
    assert_same_rows(warehouse.read("quarantine"), quarantine_df)
    assert warehouse.read("silver_marks").count() == 3
    original_df = orders.split(warehouse.read("bronze_kafka")).rejected.select(
        *ORDER_COLUMNS
    )
    parsed_df = quarantine_df.select(
        F.from_json("original_data", RAW_ORDER_SCHEMA).alias("row")
    )
    assert_same_rows(parsed_df.select("row.*"), original_df)


def test_lagging_feed_does_not_overwrite_newer_state(warehouse):
    append_to_bronze(warehouse, landed(DAYS[2], status="completed"))
    silver.refine(warehouse, DAYS[3], FEEDS)
    append_to_bronze(
        warehouse, landed(DAYS[0]), landed(DAYS[0], amount=None), feed="bronze_files"
    )
    silver.refine(warehouse, DAYS[4], FEEDS)

    assert collect_sorted_tuples(warehouse.read("silver_orders"), "status") == [
        ("completed",)
    ]
    late_rows = collect_sorted_tuples(
        warehouse.read("late_orders"), "source_table", "status"
    )
    assert late_rows == [("bronze_files", "pending")]
    reasons = collect_sorted_tuples(
        warehouse.read("quarantine"), "source_table", "error_message"
    )
    assert reasons == [("bronze_files", "missing_amount")]
    watermarks = collect_sorted_tuples(
        warehouse.read("silver_marks"), "source_table", "last_processed_time"
    )
    assert watermarks == [("bronze_files", DAYS[0]), ("bronze_kafka", DAYS[2])]
    assert silver.refine(warehouse, DAYS[5], FEEDS) == []


def test_redrive_releases_repairable_rows_exactly_once_after_failure(warehouse):
    repairable_row = landed(DAYS[0], order_date="02/01/2025", status=" Canceled")
    append_to_bronze(
        warehouse,
        repairable_row,
        repairable_row,
        landed(DAYS[0], 1, order_date="31/02/2025"),
    )
    silver.refine(warehouse, DAYS[1])
    with stopped("after", "released_orders"):
        quarantine.redrive(warehouse)
    for _ in range(2):
        quarantine.redrive(warehouse)
    released_rows = collect_sorted_tuples(
        warehouse.read("released_orders"), "order_date", "status"
    )
    assert released_rows == [(date(2025, 1, 2), "cancelled")] * 2
    ((quarantined_json,),) = collect_sorted_tuples(
        warehouse.read("quarantine"), "original_data"
    )
    assert json.loads(quarantined_json)["order_date"] == "31/02/2025"


@pytest.mark.parametrize(
    "feeds", [silver.TOPIC_ONLY, FEEDS], ids=["topic", "all feeds"]
)
def test_released_row_becomes_current_unless_superseded(warehouse, feeds):
    append_to_bronze(warehouse, landed(DAYS[0]), landed(DAYS[0], 1, order_id="B"))
    silver.refine(warehouse, DAYS[1], feeds)
    misspelled_row = landed(DAYS[2], 2, status="canceled")
    append_to_bronze(
        warehouse, misspelled_row, misspelled_row | dict(order_id="B", kafka_offset=3)
    )
    # This row matches the stored state of B, so it creates no new version in the history.
    append_to_bronze(warehouse, landed(DAYS[3], 4, order_id="B"))
    silver.refine(warehouse, DAYS[4], feeds)
    quarantine.redrive(warehouse)
    for run_time in DAYS[5:7]:
        silver.replay_released(warehouse, run_time, feeds)

    assert collect_sorted_tuples(
        warehouse.read("silver_orders"), "order_id", "status", "valid_to", "load_id"
    ) == [
        ("A", "cancelled", None, "redrive"),
        ("A", "pending", DAYS[5], None),
        ("B", "pending", None, None),
    ]


def test_history_repair_passes_audit_and_is_idempotent(spark, snapshots):
    warehouse = Snapshot(spark, snapshots["odd"]).warehouse("silver_orders")
    for run_time in DAYS[:2]:
        silver.repair(warehouse, run_time)
    problems = collect_sorted_tuples(
        orders.VERSIONS.audit(warehouse.read("silver_orders")), "problem"
    )
    assert set(problems) == {("no_change",)}
    assert get_table_versions(warehouse, "silver_orders") == [1]


def test_restore_is_idempotent_and_keeps_replaced_version_readable(warehouse):
    for day, status in ((0, "pending"), (2, "failed")):
        append_to_bronze(warehouse, landed(DAYS[day], day, status=status))
        silver.refine(warehouse, DAYS[day + 1])
    replaced_version = silver.restore(warehouse, DAYS[2], DAYS[4])
    silver.restore(warehouse, DAYS[2], DAYS[5])
    history_table = warehouse.table("silver_orders")
    assert collect_sorted_tuples(
        history_table.read(), "status", "valid_to", "is_current"
    ) == [("pending", None, True)]
    assert history_table.read(replaced_version).count() == 2


def test_late_row_turns_deduplicated_event_into_new_version(spark, warehouse):
    def merge_batch(batch_id, *rows):
        rows = make_dataframe(spark, "bronze_kafka", list(rows))
        backfill.merge_into_history(warehouse, rows, batch_id, orders.event_time())

    merge_batch("first", landed(DAYS[0]), landed(DAYS[2], 1))
    for _ in range(2):
        merge_batch(
            "late", landed(DAYS[5], 2, status="failed", produced_at=DAYS[1].isoformat())
        )
    assert collect_sorted_tuples(
        warehouse.read("order_history"), "valid_from", "valid_to", "status"
    ) == [
        (DAYS[0], DAYS[1], "pending"),
        (DAYS[1], DAYS[2], "failed"),
        (DAYS[2], None, "pending"),
    ]
    merge_batch("next", landed(DAYS[6], 3, status="completed"))
    numbered_versions = collect_sorted_tuples(
        warehouse.read("order_history"), "version_no", "valid_from"
    )
    assert numbered_versions == [(1, DAYS[0]), (2, DAYS[1]), (3, DAYS[2]), (4, DAYS[6])]


def test_backfill_is_independent_of_batch_boundaries(
    spark, snapshots, warehouse, hot_keys
):
    bronze_df = Snapshot(spark, snapshots["odd"]).table("bronze_kafka")
    for partition in (3, 0):
        batch_df = bronze_df.where(F.col("kafka_partition") == partition)
        backfill.merge_into_history(
            warehouse, batch_df, f"partition-{partition}", orders.event_time()
        )
    expected_sql = history_sql.HISTORY_LATE_ARRIVALS
    assert_matches_sql(warehouse.read("order_history"), snapshots["odd"], expected_sql)
