"""Daily metrics count distinct customers without shuffling other aggregates per customer."""

from datetime import date

from strata.plans import gold, orders
from tests.compare import collect_sorted_tuples


def test_only_dates_and_ids_are_shuffled_per_customer(spark, capsys):
    orders_df = spark.range(12).selectExpr(
        "if(id < 8, DATE '2025-01-01', NULL) AS order_date",
        "if(id < 8, string(id % 3), NULL) AS user_id",
        "1.5d AS amount",
        "'completed' AS status",
    )
    daily_df = gold.daily(orders.with_money(orders_df))
    daily_df.explain()
    aggregates = [
        line.partition("Aggregate(keys=[")[2]
        for line in capsys.readouterr().out.splitlines()
    ]
    customer_aggregates = [
        agg for agg in aggregates if "user_id" in agg.partition("]")[0]
    ]
    assert customer_aggregates and all(
        "functions=[]" in agg for agg in customer_aggregates
    )
    actual = collect_sorted_tuples(
        daily_df, "order_date", "total_orders", "unique_customers", "total_revenue"
    )
    assert set(actual) == {(date(2025, 1, 1), 8, 3, 12.0), (None, 4, 0, 6.0)}
