"""Data quality checks that report violations by day, feed or order."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import sum_or_zero
from strata.operators.union import union_all, union_labelled
from strata.plans import orders
from strata.plans.feeds import union_feed_orders

# Maximum null rate allowed for each order column in a daily load.
MAX_NULL_SHARES = {
    "order_id": 0.0,
    "user_id": 0.01,
    "amount": 0.0,
    "order_date": 0.0,
    "status": 0.0,
}

_LOAD_DAY = ("table_name", "ingestion_date")


def nulls_by_day(
    feeds: Mapping[str, DataFrame], allowed: Mapping[str, float] = MAX_NULL_SHARES
) -> DataFrame:
    """Check null rates against the `allowed` thresholds per feed, ingestion date and column."""

    def check_null_rate(name: str) -> Column:
        null_count = F.count("*") - F.count(name)
        null_rate = null_count / F.count("*")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            null_count.alias("null_count"),
            null_rate.alias("null_share"),
            (null_rate <= allowed[name]).alias("passed"),
        )

    by_day = union_feed_orders(feeds).groupBy(*_LOAD_DAY)
    return by_day.agg(F.array(*map(check_null_rate, allowed)).alias("all")).select(
        *_LOAD_DAY, F.inline("all")
    )


def values_by_day(
    feeds: Mapping[str, DataFrame], low: float = 0, high: float = 1_000_000
) -> DataFrame:
    """Check for out-of-range amounts and invalid statuses per feed and ingestion date."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    is_invalid = F.col("unaccepted")
    by_status_df = (
        union_feed_orders(feeds)
        .groupBy(*_LOAD_DAY, orders.clean_status().alias("status"))
        .agg(
            F.count("*").alias("rows"),
            F.min(amount).alias("least"),
            F.max(amount).alias("greatest"),
            F.count_if(amount < low).alias("below"),
            F.count_if(amount > high).alias("above"),
        )
        .withColumn("unaccepted", orders.validation_rules()["invalid_status"])
    )
    in_range = F.min("least").isNotNull() & (F.sum("below") + F.sum("above") == 0)
    is_non_null_invalid = is_invalid & F.col("status").isNotNull()
    frequency_sort_key = F.when(is_non_null_invalid, F.struct(-F.col("rows"), "status"))
    return by_status_df.groupBy(*_LOAD_DAY).agg(
        F.sum("rows").alias("row_count"),
        F.min("least").alias("min_amount"),
        F.max("greatest").alias("max_amount"),
        F.sum("below").alias("below_range"),
        F.sum("above").alias("above_range"),
        in_range.alias("range_passed"),
        sum_or_zero(F.when(is_invalid, F.col("rows"))).alias("unaccepted_rows"),
        F.min(frequency_sort_key)["status"].alias("top_unaccepted"),
        F.every(~is_invalid).alias("status_passed"),
    )


def repeated_order_ids(history: DataFrame) -> DataFrame:
    """Find order ids with multiple current rows, whether across users or for the same user."""
    by_key_df = (
        history.where("is_current")
        .groupBy(*orders.KEY)
        .agg(
            F.count("*").alias("rows"),
            F.min("valid_from").alias("first"),
            F.max("valid_from").alias("last"),
        )
    )
    duplicate_key_count = F.count_if(F.col("rows") > 1)
    by_order_df = by_key_df.groupBy("order_id").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("user_count"),
        duplicate_key_count.alias("repeated_keys"),
        (duplicate_key_count == 0).alias("composite_unique"),
        F.min("first").alias("first_valid_from"),
        F.max("last").alias("last_valid_from"),
    )
    return by_order_df.where(F.col("row_count") > 1)


def orphans(
    tables: Mapping[str, DataFrame], reference_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Count the ids absent from all `reference_dfs`, per table and key column.

    All tables are unioned and grouped by id, which avoids join fan-out on duplicate ids.
    """
    ids = F.map_from_arrays(
        F.lit(list(orders.KEY)), F.array(*map(orders.given_id, orders.KEY))
    )
    table, value = F.col("table_name"), F.col("value")
    labelled_df = union_labelled(
        {name: df.select(*orders.KEY) for name, df in tables.items()}
    )
    by_value_df = (
        union_all([labelled_df, *(df.select(*orders.KEY) for df in reference_dfs)])
        .select(table, F.explode(ids).alias("column_name", "value"))
        .groupBy("column_name", "value")
        .agg(
            F.bool_or(table.isNull()).alias("is_known"),
            *(F.count_if(table == name).alias(name) for name in tables),
        )
    )

    def check_integrity(table_name: str, column_name: str) -> Column:
        row_count = F.when(F.col("column_name") == column_name, F.col(table_name))
        orphan_count = F.when(value.isNotNull() & ~F.col("is_known"), row_count)
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), row_count)).alias("missing_rows"),
            sum_or_zero(orphan_count).alias("orphan_rows"),
            F.count_if(orphan_count > 0).alias("orphan_values"),
            ((sum_or_zero(row_count) > 0) & (sum_or_zero(orphan_count) == 0)).alias(
                "passed"
            ),
        )

    results = F.array(
        *(check_integrity(name, column) for name in tables for column in orders.KEY)
    )
    return by_value_df.agg(results.alias("all")).select(F.inline("all"))
