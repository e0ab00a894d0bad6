"""Test every query against hand-calculated results on a small synthetic orders dataset."""

from datetime import date, timedelta

import pytest

from strata.functions.times import utc
from strata.plans import feeds, orders
from strata.queries import (
    bronze,
    gold,
    history,
    quality,
    reports,
    sharing,
    silver,
    streams,
)
from strata.queries import validation as rejects
from tests.compare import collect_sorted_tuples
from tests.made_up import INF, NAN, make_dataframe, landed, version, write_snapshot

HOUR = timedelta(hours=1)
# Silver valid_from timestamps and order dates.
SEP = utc(2024, 9, 30, 12)
OCT = utc(2024, 10, 2, 12)
DEC = utc(2024, 12, 2, 9)
MONDAY = date(2024, 9, 30)
SATURDAY = date(2024, 10, 5)
ADVENT = date(2024, 12, 2)
# Bronze ingestion times, order dates, a late-arriving row's event time and the next run time.
JAN = utc(2025, 1, 10, 10)
FEB = utc(2025, 2, 20, 10)
MAR = utc(2025, 3, 20, 10)
FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)
SENT_EARLY, RUN = utc(2025, 2, 1), utc(2025, 4, 1)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    completed_order = landed(FEB, 2, order_id=" a ", user_id="u", status=" Completed ")
    completed = dict(status="completed")
    return write_snapshot(
        tmp_path_factory.mktemp("shop"),
        bronze_kafka=[
            landed(JAN, 0),
            landed(JAN, 1, order_id="B", amount=20.0),
            completed_order,
            completed_order,
            landed(FEB, 3, order_id="B", amount=20.0, status="canceled"),
            landed(
                MAR,
                6,
                order_id="C",
                user_id="V",
                amount=0.0,
                order_date=str(SECOND),
                **completed,
            ),
            landed(MAR, 7, status="failed", produced_at=SENT_EARLY.isoformat()),
            landed(MAR, 8, order_id="D", user_id=None, amount=-1.0),
        ],
        bronze_api=[
            landed(FEB, load_id="x", **completed),
            landed(MAR, load_id="y", **completed),
        ],
        bronze_files=[
            landed(FEB + HOUR, status="failed"),
            landed(FEB + HOUR, order_id="E", user_id="W", amount=5.0),
        ],
        silver_orders=[
            version(SEP, OCT, order_date=MONDAY),
            version(OCT, order_date=MONDAY, **completed),
            version(SEP, OCT, order_id="R", user_id="W", amount=3.0, order_date=MONDAY),
            version(DEC, order_id="P", amount=1.005, order_date=SATURDAY, **completed),
            version(
                DEC,
                order_id="P",
                user_id="V",
                amount=4,
                order_date=SATURDAY,
                status="failed",
            ),
            version(
                DEC + 2 * HOUR,
                order_id="Q",
                user_id="V",
                amount=11.01,
                order_date=ADVENT,
            )
            | completed,
        ],
        silver_marks=[
            dict(source_table="bronze_kafka", last_processed_time=JAN, updated_at=JAN)
        ],
    )


def make_case(query, columns: str, *expected: tuple, where: str = "true"):
    return pytest.param(
        query, columns.split(), where, sorted(expected, key=repr), id=query.__name__
    )


BRONZE_CASES = [
    make_case(
        bronze.bronze_setup_metrics,
        "table_name record_count unique_orders earliest_order latest_order last_ingestion_time",
        ("bronze_kafka", 8, 5, FIRST, SECOND, MAR),
        ("bronze_api", 2, 1, FIRST, FIRST, MAR),
        ("bronze_files", 2, 2, FIRST, FIRST, FEB + HOUR),
    ),
    make_case(
        bronze.bronze_union,
        "table_name kafka_offset file_path",
        ("bronze_kafka", 7, None),
        ("bronze_files", None, "a.csv"),
        where="status = 'failed'",
    ),
    make_case(
        bronze.bronze_compaction,
        "*",
        (JAN.date(), 2, 2, 0, 2),
        (FEB.date(), 3, 2, 1, 2),
        (MAR.date(), 3, 3, 0, 3),
    ),
    make_case(
        bronze.api_repeat_compaction, "row_count poll_count first_seen", (2, 2, FEB)
    ),
    make_case(
        bronze.feed_reconciliation,
        "order_id kafka_status api_status files_status verdict",
        ("A", "failed", "completed", "failed", "differ"),
        ("B", "pending", None, None, "single"),
        ("C", "completed", None, None, "single"),
        ("E", None, None, "pending", "single"),
    ),
    make_case(
        bronze.offset_gap_audit, "*", (0, 4, 5, "gap", 2), (0, 2, 2, "repeat", 1)
    ),
    make_case(
        bronze.out_of_order_updates,
        "*",
        ("A", "U", "failed", 10.0, SENT_EARLY, "completed", 10.0, FEB),
    ),
    make_case(
        bronze.sla_breach_periods,
        "last_load next_load stale_minutes catch_up_rows",
        (JAN, FEB, 59025.0, 3),
        (FEB, MAR, 40305.0, 3),
    ),
]

REJECT_CASES = [
    make_case(
        rejects.orders_normalized,
        "order_id user_id status order_date_parsed",
        *[("A", "U", "completed", FIRST)] * 2,
        where="kafka_offset = 2",
    ),
    make_case(
        rejects.order_verdicts,
        "kafka_offset is_valid error_message",
        (6, True, None),
        (7, True, None),
        (8, False, "missing_user_id"),
        where="kafka_offset > 5",
    ),
    make_case(
        rejects.order_all_violations,
        "kafka_offset violations violation_count",
        (3, "invalid_status", 1),
        (8, "missing_user_id,negative_amount", 2),
    ),
    make_case(
        rejects.quarantine_records,
        "kafka_offset error_message bronze_load_id quarantine_timestamp",
        (3, "invalid_status", "unknown", RUN),
        (8, "missing_user_id", "unknown", RUN),
    ),
    make_case(
        rejects.quarantine_redrive,
        "kafka_offset status date_repaired status_repaired",
        (3, "cancelled", False, True),
    ),
    make_case(
        rejects.quarantine_summary,
        "*",
        ("bronze_kafka", "invalid_status", 1, 0.125, FEB, FEB),
        ("bronze_kafka", "missing_user_id", 1, 0.125, MAR, MAR),
    ),
    make_case(
        rejects.quarantine_recovery,
        "*",
        ("B", 1, 1, FEB, None, "stale"),
        ("D", 1, 0, MAR, None, "lost"),
    ),
]

SILVER_CASES = [
    make_case(
        silver.silver_first_load,
        "status order_timestamp valid_from order_key",
        ("failed", MAR, RUN, "0877683bcfa7571284082825ec367eca"),
        where="order_id = 'A'",
    ),
    make_case(
        silver.silver_incremental_run,
        "order_id status valid_from valid_to",
        ("A", "pending", SEP, OCT),
        ("A", "completed", OCT, RUN),
        ("A", "failed", RUN, None),
        ("C", "completed", RUN, None),
        where="order_id < 'P'",
    ),
    make_case(
        silver.silver_all_feeds,
        "order_id status",
        ("A", "failed"),
        ("C", "completed"),
        ("E", "pending"),
        where="year(valid_from) = 2025",
    ),
    make_case(
        silver.silver_full_reprocess,
        "order_id action",
        *[("A", "closed"), ("A", "added"), ("B", "added"), ("C", "added")],
    ),
    make_case(
        silver.silver_restart_after_stop,
        "order_id status valid_from valid_to",
        ("A", "completed", utc(2025, 3, 1), RUN),
        ("A", "failed", RUN, None),
        ("C", "completed", RUN, None),
        where="year(valid_from) = 2025",
    ),
    make_case(
        silver.silver_restore, "order_id valid_to", ("A", OCT), ("A", None), ("R", OCT)
    ),
    make_case(
        silver.silver_restore_points,
        "*",
        (SEP, 2, 0, 0, 2, 4, 2),
        (OCT, 0, 1, 2, 3, 3, 0),
        (DEC, 2, 0, 0, 5, 1, 0),
        (DEC + 2 * HOUR, 1, 0, 0, 6, 0, 0),
    ),
    make_case(
        silver.silver_repair,
        "order_id valid_to is_current",
        ("R", None, True),
        where="mended",
    ),
    make_case(
        silver.silver_replay_released,
        "order_id status action",
        ("B", "cancelled", "added"),
    ),
    make_case(
        silver.silver_profile, "total_rows current_rows unique_orders", (6, 4, 4)
    ),
    make_case(
        silver.merge_change_set,
        "order_id current_versions closed_versions action",
        ("A", 1, 1, "changed"),
        ("C", 0, 0, "new"),
    ),
    make_case(
        silver.layer_reconciliation,
        "*",
        (JAN.date(), 2, 2, 0, 0, 0),
        (FEB.date(), 3, 0, 1, 2, 0),
        (MAR.date(), 3, 0, 1, 0, 2),
    ),
    make_case(
        silver.marks_upsert,
        "*",
        ("bronze_kafka", JAN, MAR, RUN, 6, "updated"),
        ("bronze_api", None, MAR, RUN, 2, "inserted"),
        ("bronze_files", None, FEB + HOUR, RUN, 2, "inserted"),
    ),
]

HISTORY_CASES = [
    make_case(
        history.history_from_bronze,
        "version_no status valid_to",
        *[(1, "pending", FEB), (2, "completed", MAR), (3, "failed", None)],
        where="order_id = 'A'",
    ),
    make_case(
        history.history_late_arrivals,
        "status valid_to",
        *[("pending", SENT_EARLY), ("failed", FEB), ("completed", None)],
        where="order_id = 'A'",
    ),
    make_case(
        history.history_as_of,
        "order_id status current_status",
        ("A", "pending", "completed"),
        ("R", "pending", None),
    ),
    make_case(
        history.history_as_of_join,
        "order_id silver_valid_from",
        ("A", OCT),
        ("E", None),
    ),
    make_case(history.history_integrity_audit, "*", ("R", "W", "no_current", 1)),
    make_case(
        history.history_change_feed,
        "order_id changed_at changed_columns old_status new_status",
        ("A", OCT, "status", "pending", "completed"),
    ),
    make_case(
        history.status_transitions,
        "*",
        ("pending", "completed", 1, 1.0, *[172800.0] * 3),
    ),
    make_case(
        history.status_snapshot_daily,
        "*",
        (date(2024, 10, 1), "pending", 2, 13.0),
        (date(2024, 10, 2), "pending", 2, 13.0),
        (date(2024, 10, 3), "completed", 1, 10.0),
        where="snapshot_date < '2024-10-04'",
    ),
    make_case(history.revenue_restatement, "*", (SATURDAY, 0, 0.0, 1, 1.01, 1.01)),
]

GOLD_CASES = [
    make_case(
        gold.gold_daily,
        "*",
        (MONDAY, "20240930", 1, 1, 0, 1, 10.0, 10.0, 10.0, 10.0),
        (SATURDAY, "20241005", 2, 1, 1, 2, 1.01, 2.51, 1.01, 4.0),
        (ADVENT, "20241202", 1, 1, 0, 1, 11.01, 11.01, 11.01, 11.01),
    ),
    make_case(
        gold.gold_customers,
        "*",
        ("U", 2, 2, 11.01, 5.51, MONDAY, SATURDAY, 11.01, 5.0, False),
        ("V", 2, 1, 11.01, 11.01, SATURDAY, ADVENT, 11.01, 58.0, True),
    ),
    make_case(
        gold.gold_hourly,
        "*",
        (OCT, OCT.date(), 12, 1, 10.0, 10.0),
        (DEC, ADVENT, 9, 2, 1.01, 2.51),
        (DEC + 2 * HOUR, ADVENT, 11, 1, 11.01, 11.01),
    ),
    make_case(
        gold.date_dimension,
        "*",
        (
            date(2024, 12, 29),
            "20241229",
            2024,
            12,
            29,
            1,
            4,
            52,
            True,
            "December",
            "Sunday",
        ),
        (
            date(2024, 12, 30),
            "20241230",
            2024,
            12,
            30,
            2,
            4,
            1,
            False,
            "December",
            "Monday",
        ),
        where="date_key IN ('20241229', '20241230')",
    ),
    make_case(
        gold.view_daily_orders,
        "full_date day_name is_weekend total_revenue",
        (MONDAY, "Monday", False, 10.0),
        (SATURDAY, "Saturday", True, 1.01),
        (ADVENT, "Monday", False, 11.01),
    ),
    make_case(gold.view_ranked_customers, "user_id customer_rank", ("U", 1), ("V", 1)),
    make_case(
        gold.view_hourly_trends,
        "order_hour prev_hour_count hour_over_hour_change_pct",
        *[(12, None, None), (9, 1, 100.0), (11, 2, -50.0)],
    ),
    make_case(
        gold.gold_publish,
        "row_count order_count revenue",
        *[(3, 4, 22.02)] * 4,
        *[(2, 4, 22.02)] * 2,
        (3651, None, None),
    ),
    make_case(
        gold.gold_daily_incremental,
        "order_date refreshed",
        *[(MONDAY, False), (SATURDAY, True), (ADVENT, True)],
    ),
    make_case(
        gold.gold_hourly_incremental,
        "order_hour refreshed",
        (12, False),
        (9, True),
        (11, True),
    ),
    make_case(
        gold.gold_customers_upsert,
        "user_id action",
        ("U", "updated"),
        ("V", "inserted"),
    ),
    make_case(
        gold.orders_end_to_end,
        "full_date total_orders failed_orders",
        *[(SATURDAY, 2, 1), (ADVENT, 1, 0), (FIRST, 1, 1), (SECOND, 1, 0)],
    ),
    make_case(
        sharing.views_follow_tables,
        "run_no row_key revenue customer_rank",
        *[(1, "U", 10.0, 1), (2, "U", 11.01, 1), (2, "V", 11.01, 1)],
        where="view_name = 'view_ranked_customers'",
    ),
    make_case(
        sharing.tables_by_name,
        "run_no item row_count newest",
        (1, "test", 5, FEB),
        (2, "test", 8, MAR),
        (1, "current", 4, utc(2025, 3, 1)),
        (2, "current", 5, RUN),
        (2, "missing_user_id", 1, RUN),
        where="item IN ('test', 'current', 'missing_user_id')",
    ),
]

QUALITY_CASES = [
    make_case(
        quality.monitoring_run,
        "table_name metric_value status severity",
        ("bronze_kafka", 17280.0, "STALE", "CRITICAL"),
        ("silver_orders", 172140.0, "STALE", "CRITICAL"),
        ("gold_daily", 60.0, "FRESH", None),
        ("bronze_kafka", 99360.0, "WARN", "WARNING"),
    ),
    make_case(
        quality.processing_lag_by_feed,
        "table_name lag_minutes unread_rows status",
        ("bronze_kafka", 99360.0, 6, "WARN"),
        ("bronze_api", None, 2, "UNPROCESSED"),
        ("bronze_files", None, 2, "UNPROCESSED"),
    ),
    make_case(
        quality.check_nulls_by_day,
        "*",
        ("bronze_kafka", MAR.date(), "user_id", 3, 1, 1 / 3, False),
        where="NOT passed",
    ),
    make_case(
        quality.check_values_by_day,
        "*",
        ("bronze_kafka", JAN.date(), 2, 10.0, 20.0, 0, 0, True, 0, None, True),
        ("bronze_kafka", FEB.date(), 3, 10.0, 20.0, 0, 0, True, 1, "canceled", False),
        ("bronze_kafka", MAR.date(), 3, -1.0, 10.0, 1, 0, False, 0, None, True),
        where="table_name = 'bronze_kafka'",
    ),
    make_case(quality.check_unique_keys, "*", ("P", 2, 2, 0, True, DEC, DEC)),
    make_case(
        quality.check_references,
        "*",
        ("bronze_api", "order_id", 2, 0, 0, 0, True),
        ("bronze_api", "user_id", 2, 0, 0, 0, True),
        ("bronze_files", "order_id", 2, 0, 1, 1, False),
        ("bronze_files", "user_id", 2, 0, 0, 0, True),
    ),
]

REPORT_CASES = [
    make_case(
        reports.revenue_cube,
        "status order_count unique_customers total_amount avg_amount",
        ("completed", 3, 2, 22.02, 7.34),
        ("failed", 1, 1, 4.0, 4.0),
        (None, 4, 2, 26.02, 6.51),
        where="order_month IS NULL",
    ),
    make_case(
        reports.rolling_revenue,
        "*",
        (MONDAY, 10.0, 10.0, 10.0, 10.0),
        (SATURDAY, 1.01, 11.01, 11.01, 1.01),
        (ADVENT, 11.01, 11.01, 11.01, 11.01),
    ),
    make_case(
        reports.hourly_dense_trend,
        "*",
        (DEC, 2, 0, 0, None),
        (DEC + HOUR, 0, 2, 0, -100.0),
        (DEC + 2 * HOUR, 1, 0, 0, None),
        where="hour_timestamp >= '2024-12-02 09:00'",
    ),
    make_case(
        reports.top_customers_monthly,
        "user_id total_spent customer_rank",
        *[("U", 10.0, 1), ("U", 1.01, 1), ("V", 11.01, 1)],
    ),
    make_case(
        reports.revenue_concentration,
        "*",
        ("U", 11.01, 1, 5, 11.01, 0.5),
        ("V", 11.01, 2, 10, 22.02, 1.0),
    ),
    make_case(
        reports.active_customers_daily,
        "*",
        *[(MONDAY, 1, 1, 1, 0), (SATURDAY, 2, 2, 1, 0), (ADVENT, 1, 1, 0, 1)],
    ),
    make_case(
        reports.cohort_retention,
        "cohort_month months_since retention revenue",
        (date(2024, 9, 1), 0, 1.0, 10.0),
        (date(2024, 9, 1), 1, 1.0, 1.01),
        (date(2024, 10, 1), 0, 1.0, 0.0),
        (date(2024, 10, 1), 2, 1.0, 11.01),
    ),
    make_case(
        reports.linked_accounts, "*", ("U", "U", 2), ("V", "U", 2), ("W", "W", 1)
    ),
]

STREAM_CASES = [
    make_case(
        streams.stream_silver_history,
        "status valid_from valid_to",
        *[("pending", JAN, FEB), ("completed", FEB, MAR), ("failed", MAR, None)],
        where="order_id = 'A'",
    ),
    make_case(
        streams.stream_end_to_end,
        "*",
        (JAN, JAN.date(), 10, 1, 0.0, 20.0, None, None),
        (MAR, MAR.date(), 10, 2, 0.0, 5.0, 1, 100.0),
    ),
    make_case(
        streams.stream_gold_daily,
        "*",
        (FIRST, 2, 0, 1, 1, 0.0),
        (SECOND, 1, 1, 0, 1, 0.0),
    ),
    make_case(
        streams.stream_dedupe, "kafka_offset", *[(n,) for n in (0, 1, 2, 3, 6, 7, 8)]
    ),
    make_case(
        streams.stream_hourly,
        "*",
        (JAN, "pending", 2, 30.0),
        (SENT_EARLY, "failed", 1, 10.0),
        (FEB, "completed", 2, 20.0),
        (MAR, "completed", 1, 0.0),
    ),
    make_case(
        streams.stream_reject_rate,
        "window_start row_count rejected_rows alert",
        *[(JAN, 2, 0, False), (FEB, 3, 1, True), (MAR, 3, 1, True)],
        where="minute(window_start) = 0",
    ),
    make_case(
        streams.stream_sessions,
        "user_id session_start row_count completed_rows",
        *[
            ("U", JAN, 2, 0),
            ("U", SENT_EARLY, 1, 0),
            ("U", FEB, 3, 2),
            ("V", MAR, 1, 1),
        ],
    ),
    make_case(
        streams.stream_stuck_orders,
        "*",
        ("A", "U", JAN, JAN + 24 * HOUR, FEB),
        ("B", "U", JAN, JAN + 24 * HOUR, None),
    ),
    make_case(
        streams.stream_feed_match,
        "*",
        ("A", "U", FEB + HOUR, 2, FEB, FEB),
        ("E", "W", FEB + HOUR, 0, None, None),
    ),
]


@pytest.mark.parametrize(
    ("query", "columns", "where", "expected"),
    [
        *BRONZE_CASES,
        *REJECT_CASES,
        *SILVER_CASES,
        *HISTORY_CASES,
        *GOLD_CASES,
        *QUALITY_CASES,
        *REPORT_CASES,
        *STREAM_CASES,
    ],
)
def test_query_returns_expected_rows(spark, shop, query, columns, where, expected):
    assert collect_sorted_tuples(query(spark, shop).where(where), *columns) == expected


def test_first_failed_rule_determines_rejection_reason(spark):
    violations = [
        ("invalid_status", dict(status=None)),
        ("invalid_status", dict(status="pending\t")),
        ("unparseable_order_date", dict(order_date="2025-02-29")),
        ("unparseable_order_date", dict(order_date="")),
        ("missing_order_date", dict(order_date=None)),
        ("negative_amount", dict(amount=-0.01)),
        ("missing_amount", dict(amount=-INF)),
        ("missing_amount", dict(amount=NAN)),
        ("missing_amount", dict(amount=None)),
        ("missing_user_id", dict(user_id=None)),
        ("missing_order_id", dict(order_id="  ")),
        ("missing_order_id", dict(order_id=None)),
    ]
    # Test each violation both in isolation and combined with all preceding violations.
    valid_row = cumulative_row = landed(
        JAN, amount=0.0, user_id="", status=" CANCELLED "
    )
    rows, expected = [valid_row], [None]
    for reason, overrides in violations:
        cumulative_row = cumulative_row | overrides
        rows += [valid_row | overrides, cumulative_row]
        expected += [reason, reason]
    actual = (
        make_dataframe(spark, "bronze_kafka", rows).select(orders.verdict()).collect()
    )
    assert [reason for (reason,) in actual] == expected


def test_hourly_volume_anomalies_use_four_week_median_baseline(spark):
    row_counts = [2, 4, 6, 100, 11, 4, 17]
    rows = [
        landed(JAN + timedelta(weeks=i))
        for i, count in enumerate(row_counts)
        for _ in range(count)
    ]
    hourly_df = feeds.volume_anomalies(
        make_dataframe(spark, "bronze_kafka", rows)
    ).where("baseline > 0")
    actual = collect_sorted_tuples(hourly_df, "row_count", "baseline", "verdict")
    assert actual == [(11, 5.0, "spike"), (17, 8.5, "normal"), (4, 8.5, "drop")]
