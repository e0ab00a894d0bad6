"""Test Gold full rebuilds, incremental refreshes and view visibility across sessions."""

from datetime import date

from strata.functions.times import utc
from strata.jobs import bronze, file_landing, gold
from strata.sources.naming import Naming
from strata.sources.streams import FileSource
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import make_dataframe, landed, version

DAYS = [utc(2025, 3, day) for day in range(1, 10)]


def replace_silver_orders(warehouse, *rows):
    warehouse.table("silver_orders").replace(
        make_dataframe(warehouse.spark, "silver_orders", list(rows))
    )


def test_refresh_handles_changed_order_dates_and_removed_orders(warehouse):
    unchanged = version(
        utc(2025, 2, 1), order_id="S", user_id="STEADY", order_date=date(2025, 2, 1)
    )
    replace_silver_orders(
        warehouse, unchanged, version(DAYS[0]), version(DAYS[0], user_id="GONE")
    )
    gold.refresh(warehouse, DAYS[1], DAYS[1])
    updated = version(DAYS[2], order_date=date(2025, 1, 2))
    closed = version(DAYS[0], DAYS[2])
    replace_silver_orders(
        warehouse, unchanged, closed, updated, closed | {"user_id": "GONE"}
    )
    for _ in range(2):
        refreshed = gold.refresh(warehouse, DAYS[1], DAYS[8])

    timestamp_col = "processing_timestamp"
    daily = collect_sorted_tuples(refreshed["gold_daily"], "order_date", timestamp_col)
    assert daily == [(date(2025, 1, 2), DAYS[8]), (date(2025, 2, 1), DAYS[1])]
    hourly = collect_sorted_tuples(
        refreshed["gold_hourly"], "order_date", timestamp_col
    )
    assert hourly == [(date(2025, 2, 1), DAYS[1]), (DAYS[2].date(), DAYS[8])]
    customers = collect_sorted_tuples(
        refreshed["gold_customers"], "user_id", "is_active", timestamp_col
    )
    assert customers == [("STEADY", False, DAYS[1]), ("U", False, DAYS[8])]
    for name, rebuilt_df in gold.publish(warehouse, DAYS[8]).items():
        assert_same_rows(
            refreshed[name].drop(timestamp_col), rebuilt_df.drop(timestamp_col)
        )


def test_shared_views_show_latest_published_data_in_other_sessions(spark, warehouse):
    other_session, warehouse.naming = spark.newSession(), Naming(gold="shop")
    for amounts in ([], [5.0, 7.0]):
        sales = [
            version(DAYS[0], user_id=str(n), amount=n, status="completed")
            for n in amounts
        ]
        replace_silver_orders(warehouse, *sales)
        published = gold.publish(warehouse, DAYS[1])
        for name in gold.VIEWS:
            assert_same_rows(other_session.table(f"shop.{name}"), published[name])
    ranks = collect_sorted_tuples(
        other_session.table("shop.view_ranked_customers"),
        "total_spent",
        "customer_rank",
    )
    assert ranks == [(5.0, 2), (7.0, 1)]


def test_catalog_tables_reflect_schema_evolution_and_compaction(
    spark, warehouse, tmp_path
):
    other_session, warehouse.naming = spark.newSession(), Naming(
        "raw", tables={"bronze_files": "files"}
    )
    bronze.create_tables(warehouse)
    assert (
        other_session.table("raw.files").dtypes == warehouse.read("bronze_files").dtypes
    )
    (tmp_path / "inbox").mkdir()
    for index, content in enumerate(
        ["order_id\na\n", "order_id,items\nb,2\n", "unused\n"]
    ):
        (tmp_path / "inbox" / f"{index}.csv").write_text(content)
        file_landing.land_files(
            warehouse, FileSource(f"{tmp_path}/inbox", typed_columns=True)
        )
    actual = collect_sorted_tuples(
        other_session.table("raw.files"), "order_id", "items", "unused"
    )
    assert actual == [("a", None, None), ("b", 2, None)]

    for day in DAYS[:2]:
        batch_df = make_dataframe(spark, "bronze_kafka", [landed(day, day.day)] * 2)
        warehouse.table("bronze_kafka").append(batch_df, f"load-{day.day}")
        bronze.compact_topic(warehouse, DAYS[1].date())
    assert collect_sorted_tuples(
        other_session.table("raw.bronze_kafka"), "kafka_offset"
    ) == [(1,), (2,), (2,)]
