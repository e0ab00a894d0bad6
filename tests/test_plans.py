"""Query plan tests for column and partition pruning, predicate pushdown and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from strata.functions.times import utc
from strata.jobs import marks
from strata.jobs.gold import compute_changed_hours
from strata.operators.checks import evaluate_checks
from strata.operators.skew import lookup_join
from strata.operators.timeline import Timeline, previous
from strata.plans import gold, messages, orders
from strata.queries import bronze, history, quality, reports, silver, validation
from strata.queries.snapshot import RUN_TIME, Snapshot
from strata.settings import load_settings
from tests.compare import collect_sorted_tuples
from tests.made_up import make_dataframe, landed


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def snapshot(spark, snapshots):
    return Snapshot(spark, snapshots["sample"])


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster scale: many shuffle partitions, no AQE coalescing and no auto-broadcast."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def entries(plan: str, label: str) -> list[str]:
    return re.findall(rf"(?m)^{label}: (.*)$", plan)


def test_incremental_read_prunes_partitions_before_watermark(spark, warehouse, plan_of):
    def append_and_get_unread(day: int) -> list[marks.Batch]:
        df = make_dataframe(spark, "bronze_kafka", [landed(utc(2025, 3, day))])
        warehouse.table("bronze_kafka").append(df, f"load-{day}")
        return marks.get_unread_batches(warehouse, ["bronze_kafka"])

    append_and_get_unread(1)
    marks.advance_watermarks(warehouse, append_and_get_unread(2), RUN_TIME)
    (batch,) = append_and_get_unread(3)
    partition_dates = {
        re.search("ingestion_date=(.*?)/", file)[1] for file in batch.rows.inputFiles()
    }
    assert partition_dates == {"2025-03-02", "2025-03-03"}
    assert (
        "GreaterThan(ingestion_time" in entries(plan_of(batch.rows), "PushedFilters")[0]
    )


def test_gold_prunes_columns_and_pushes_down_is_current_filter(snapshot, plan_of):
    plan = plan_of(gold.hourly(orders.current_orders(snapshot.history())))
    (read_schema,) = entries(plan, "ReadSchema")
    assert re.findall(r"(\w+):", read_schema) == [
        "amount",
        "status",
        "order_timestamp",
        "is_current",
    ]
    assert "EqualTo(is_current,true)" in entries(plan, "PushedFilters")[0]


def test_hourly_refresh_pushes_down_date_range(snapshot, plan_of):
    hourly_df, _ = compute_changed_hours(snapshot.history(), utc(2024, 12, 30))
    (pushed_filters,) = entries(plan_of(hourly_df), "PushedFilters")
    assert (
        "GreaterThanOrEqual(order_timestamp" in pushed_filters
        and "LessThan(order_timestamp" in pushed_filters
    )


def test_merge_preview_semi_joins_history_to_batch_before_aggregating(spark, snapshots):
    plan = (
        silver.merge_change_set(spark, snapshots["sample"])
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert re.search(
        r"(?s)Aggregate [^\n]*closed_versions.*Join LeftSemi", plan.toString()
    )


def test_table_checks_share_single_scan(snapshot, plan_of):
    checks = [
        check for check in load_settings().checks if check.table_name == "silver_orders"
    ]
    plan = plan_of(evaluate_checks(snapshot.history(), checks, RUN_TIME))
    assert len(entries(plan, "ReadSchema")) == 1


def test_payload_is_parsed_once(snapshot, plan_of):
    for transform in (
        messages.sent_orders,
        messages.dead_letters,
        messages.schema_drift,
    ):
        assert (
            plan_of(transform(snapshot.table("topic_messages"))).count("from_json(")
            == 1
        )


@pytest.mark.parametrize(
    "query",
    [
        bronze.feed_reconciliation,
        bronze.out_of_order_updates,
        history.history_as_of,
        history.history_as_of_join,
        history.history_change_feed,
        history.history_integrity_audit,
        quality.check_unique_keys,
        reports.active_customers_daily,
        reports.cohort_retention,
        reports.rolling_revenue,
        reports.top_customers_monthly,
        silver.merge_change_set,
        validation.quarantine_recovery,
    ],
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_plan_avoids_single_partition_broadcast_cross_join_and_python_udfs(
    spark, snapshots, plan_of, query
):
    plan = plan_of(query(spark, snapshots["sample"]))
    assert not re.search("SinglePartition|Broadcast|CartesianProduct|Python", plan)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_does_not_skew_join_or_window_partitions(spark):
    num_rows = 90_000
    df = spark.range(0, num_rows, 1, 32).selectExpr(
        "id", "if(id < 30000, -1, id div 3) AS key"
    )
    joined_df = lookup_join(
        df, spark.range(-1, num_rows).selectExpr("id AS key", "id AS tag"), ["key"]
    )
    windowed_df = (
        Timeline.per_key(df, ["key"], ["id"]).look(tag=previous(F.col("id"))).rows()
    )
    for result_df in (joined_df, windowed_df):
        partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("tag").alias("rows")
        )
        assert max(collect_sorted_tuples(partition_counts_df, "rows")) < (num_rows / 6,)
