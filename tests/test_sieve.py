"""Check that prefiltering reduces join input without changing the join result."""

import pyarrow.parquet as pq
import pytest

from strata.functions.times import utc
from strata.jobs import silver
from strata.operators import sieve
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.joins import joined_rows
from tests.made_up import make_dataframe, landed


@pytest.mark.parametrize("slots", [1, 1 << 20], ids=["overfull", "sparse"])
def test_prefilter_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(sieve, "_SLOTS", slots)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS number", "-0d AS zero")
    lookup_df = spark.range(0, 300, 10).selectExpr(
        "int(nullif(id, 0)) AS number", "0d AS zero"
    )
    candidates_df, unmatched_df = sieve.prefilter(df, lookup_df, df.columns)
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert candidates_df.join(lookup_df, df.columns, "semi").count() == 58


@pytest.mark.parametrize("slots", [1, 1 << 20], ids=["overfull", "sparse"])
def test_reapply_prefilter_reproduces_split_with_nulls_and_duplicates(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(sieve, "_SLOTS", slots)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS number")
    initial_split = sieve.prefilter(
        df, df.where("ifnull(number, 0) % 10 = 0"), df.columns
    )
    assert_same_rows(
        sieve.reapply_prefilter(df, initial_split.candidates, df.columns).others,
        initial_split.others,
    )


def test_incremental_run_joins_only_affected_orders_and_writes_zstd(spark, warehouse):
    def run_batch(day, num_orders):
        ingestion_time = utc(2025, 3, day)
        rows = [
            landed(ingestion_time, offset, order_id=f"O{offset}", amount=float(day))
            for offset in range(num_orders)
        ]
        warehouse.table("bronze_kafka").append(
            make_dataframe(spark, "bronze_kafka", rows), f"load-{day}"
        )
        silver.refine(warehouse, utc(2025, 3, day + 1))

    run_batch(1, 500)
    with joined_rows(spark) as join_row_counts:
        run_batch(3, 2)
    assert max(join_row_counts) < 10
    history_df = warehouse.read("silver_orders")
    counts = collect_sorted_tuples(history_df.groupBy("amount", "is_current").count())
    assert counts == [(1.0, False, 2), (1.0, True, 498), (3.0, True, 2)]
    footers = [
        pq.read_metadata(file.removeprefix("file://"))
        for file in history_df.inputFiles()
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
