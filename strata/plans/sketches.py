"""Approximate aggregations using mergeable sketches, where exact results are not worth a shuffle."""

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import is_finite
from strata.functions.times import whole_seconds_between, zoned_time
from strata.operators.union import union_labelled
from strata.plans import orders

# 2**14 registers: 8 KB and a standard error of 0.8%.
_HLL_PRECISION = 14
# 2**16 retained hashes: 512 KB and a standard error of 0.4%.
_THETA_PRECISION = 16
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# This many counters bounds the frequency error at about 0.02% of the row count.
_FREQUENT_ITEM_COUNTERS = 10_000

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_customer_sketches(history: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customers per order date."""
    # Hash the ids first: the sketch ignores empty strings, but an empty id counts as a customer.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION)
    by_day = orders.dated_orders(history).groupBy("order_date")
    return by_day.agg(
        F.count("*").alias("order_count"), customer_sketch.alias("customers")
    )


def unique_customers(sketches_df: DataFrame) -> DataFrame:
    """Roll up order counts and distinct customer estimates by day, week, month and overall."""
    period_starts = {
        "day": F.col("order_date"),
        "week": F.trunc("order_date", "week"),
        "month": F.trunc("order_date", "month"),
        "all": F.lit(None).cast("date"),
    }
    return (
        sketches_df.withColumns(period_starts)
        .unpivot(
            ["order_count", "customers"], list(period_starts), "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def feed_overlap(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct order ids per feed pair: in each feed, their union and their intersection."""
    sketch = F.theta_sketch_agg(orders.given_id("order_id"), _THETA_PRECISION)
    summary = F.struct(F.count("*").alias("rows"), sketch.alias("ids")).alias("summary")
    summaries_df = union_labelled({name: df.agg(summary) for name, df in feeds.items()})
    pivoted_df = summaries_df.agg(
        *(
            F.first(F.when(F.col("table_name") == name, F.col("summary")), True).alias(
                name
            )
            for name in feeds
        )
    )

    def compare_feeds(name_a: str, name_b: str) -> Column:
        a, b = F.col(name_a), F.col(name_b)
        sketches = {
            "orders_a": a["ids"],
            "orders_b": b["ids"],
            "orders_either": F.theta_union(a["ids"], b["ids"], _THETA_PRECISION),
            "orders_both": F.theta_intersection(a["ids"], b["ids"]),
        }
        return F.struct(
            F.lit(name_a).alias("table_a"),
            F.lit(name_b).alias("table_b"),
            a["rows"].alias("rows_a"),
            b["rows"].alias("rows_b"),
            *(
                F.theta_sketch_estimate(id_sketch).alias(name)
                for name, id_sketch in sketches.items()
            ),
        )

    comparisons = [compare_feeds(*pair) for pair in combinations(sorted(feeds), 2)]
    return pivoted_df.select(F.inline(F.array(*comparisons)))


def _percentiles(column_name: str) -> list[Column]:
    estimates = F.percentile_approx(
        column_name, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)]


def order_value_percentiles(history: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and status."""
    return (
        orders.dated_orders(history)
        .where(is_finite(F.col("amount")))
        .groupBy("order_month", "status")
        .agg(
            F.count("*").alias("order_count"),
            F.max("amount").alias("max_amount"),
            *_percentiles("amount"),
        )
    )


def ingestion_delay(topic_rows: DataFrame, late_seconds: int = 900) -> DataFrame:
    """Compute daily producer-to-Bronze latency percentiles, in seconds, and late row counts."""
    delay = whole_seconds_between(
        zoned_time(F.col("produced_at")), F.col("ingestion_time")
    )
    return (
        topic_rows.withColumn("delay", delay)
        .groupBy("ingestion_date")
        .agg(
            F.count("delay").alias("timed_rows"),
            F.count_if(F.col("delay") > late_seconds).alias("late_rows"),
            F.max("delay").alias("max_delay"),
            *_percentiles("delay"),
        )
        .where(F.col("timed_rows") > 0)
    )


def flooding_ids(rows: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy hitters in one pass: order and user ids that occur in at least `share` of rows.

    The threshold is 10% below `share`. That margin exceeds the sketch error, so none are missed.
    """
    threshold = share * 0.9
    # Upper bound on the number of ids that can reach the threshold, plus one slot for null.
    top_k = math.ceil(1 / (share * 0.8)) + 1

    def estimate_top_ids(name: str) -> Column:
        limits = F.lit(top_k), F.lit(
            max(_FREQUENT_ITEM_COUNTERS, math.ceil(50 / share))
        )
        return F.call_function("approx_top_k", orders.given_id(name), *limits).alias(
            name
        )

    return (
        rows.agg(F.count("*").alias("total_rows"), *map(estimate_top_ids, orders.KEY))
        .unpivot("total_rows", list(orders.KEY), "column_name", "ids")
        .select(
            "column_name",
            "total_rows",
            F.inline("ids").alias("key_value", "approx_rows"),
        )
        .where(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") >= F.col("total_rows") * threshold)
        )
        .select("column_name", "key_value", "total_rows", "approx_rows")
    )
