"""Customer reports: top spenders, retention and linked accounts."""

from collections.abc import Collection
from operator import add, neg

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import (
    apply_componentwise,
    money_sort_key,
    to_amount,
    total_amount,
    sum_money,
)
from strata.operators.components import connected_components
from strata.operators.skew import lookup_join
from strata.operators.timeline import Timeline, sum_before, sum_over_key
from strata.plans import orders
from strata.plans.gold import ACTIVE_DAYS

# Accounts used by many people. Sharing an order with one of them is not evidence of a link.
SHARED_ACCOUNTS = ("CU-GUEST", "")


def monthly_top(history: DataFrame, places: int) -> DataFrame:
    """Return the customers in the top `places` ranks by spend for each month. Ties share a rank."""
    total_spent = F.col("total_spent")
    spend_df = (
        orders.dated_orders(history)
        .where(orders.has_status("completed"))
        .groupBy("order_month", "user_id")
        .agg(
            F.count("*").alias("completed_orders"),
            sum_money(F.col("money")).alias("total_spent"),
        )
        .where(to_amount(total_spent) > 0)
    )
    # Spark applies the rank limit in each task first, so a full month is never shuffled to one task.
    rank = F.rank().over(
        Window.partitionBy("order_month").orderBy(money_sort_key(total_spent).desc())
    )
    top_df = spend_df.withColumn("customer_rank", rank).where(
        F.col("customer_rank") <= places
    )
    return top_df.withColumn("total_spent", to_amount(total_spent))


def concentration(history: DataFrame) -> DataFrame:
    """Rank paying customers by descending lifetime value, with decile and running revenue share."""
    money = F.col("money")
    customer_count = F.col("customers")
    by_customer = (
        orders.current_orders(history)
        .where(orders.has_status("completed"))
        .groupBy("user_id")
    )
    paying_df = by_customer.agg(sum_money(money).alias("money")).where(
        to_amount(money) > 0
    )
    sortable_df = paying_df.withColumn(
        "descending", money_sort_key(apply_componentwise(neg, money))
    )

    def build_money_struct(suffix: str) -> Column:
        return F.struct(
            *(F.col(f"{field}_{suffix}").alias(field) for field in ("cents", "vast"))
        )

    position = F.col("ahead") + 1
    running_total = to_amount(
        apply_componentwise(add, build_money_struct("ahead"), money)
    )
    decile = F.call_function(
        "div", position * 10 + (customer_count - 1), customer_count
    )
    exact_share = (F.col("cents_ahead") + money["cents"]).cast("double") / F.col(
        "cents_all"
    )
    rounded_share = running_total / to_amount(build_money_struct("all"))
    share = F.when(F.col("vast_all") == 0, exact_share).otherwise(rounded_share)
    return (
        Timeline.of_few_keys(sortable_df, [], ["descending", "user_id"])
        .look(
            ahead=sum_before(F.lit(1)),
            customers=sum_over_key(F.lit(1)),
            cents_ahead=sum_before(money["cents"]),
            cents_all=sum_over_key(money["cents"]),
            vast_ahead=sum_before(money["vast"]),
            vast_all=sum_over_key(money["vast"]),
        )
        .rows()
        .select(
            "user_id",
            to_amount(money).alias("lifetime_value"),
            position.alias("customer_position"),
            decile.cast("int").alias("decile"),
            running_total.alias("cumulative_value"),
            share.alias("cumulative_share"),
        )
    )


def daily_activity(history: DataFrame) -> DataFrame:
    """Count ordering, active, new and returning customers for each order date.

    Each order date starts an activity interval that lasts until the customer's next order date or
    until `ACTIVE_DAYS` have passed. A customer's intervals never overlap, so summing them gives an
    exact distinct count. The window processes one row per customer and day, regardless of how many
    orders an account has.
    """
    order_date = F.col("order_date")
    age = F.col("age")
    customer_window = Window.partitionBy("user_id").orderBy(order_date)
    gap_days = F.datediff(order_date, F.lag(order_date).over(customer_window))
    interval_days = F.least(
        F.datediff(F.lead(order_date).over(customer_window), order_date) - 1,
        F.lit(ACTIVE_DAYS),
    )
    intervals_df = (
        orders.dated_orders(history)
        .select("user_id", order_date)
        .distinct()
        .select(
            order_date, gap_days.alias("pause"), interval_days.alias("further_days")
        )
        .groupBy(order_date, "further_days")
        .agg(
            F.count("*").alias("ordering"),
            F.count_if(F.col("pause").isNull()).alias("new"),
            F.count_if(F.col("pause") > ACTIVE_DAYS).alias("returning"),
        )
    )

    def sum_at_interval_start(name: str):
        return F.sum(F.when(age == 0, F.col(name))).alias(f"{name}_customers")

    return (
        intervals_df.withColumn("age", F.explode(F.sequence(F.lit(0), "further_days")))
        .groupBy(F.date_add(order_date, age).alias("order_date"))
        .agg(
            sum_at_interval_start("ordering"),
            F.sum("ordering").alias("active_customers"),
            sum_at_interval_start("new"),
            sum_at_interval_start("returning"),
        )
        .where(F.col("ordering_customers").isNotNull())
    )


def cohort_retention(history: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    cohort_month = F.min("order_month").over(Window.partitionBy("user_id"))
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    cohort_metrics_df = (
        orders.dated_orders(history)
        .groupBy("user_id", "order_month")
        .agg(sum_money(F.col("earned")).alias("earned"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active"), total_amount(F.col("earned")).alias("revenue")
        )
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort_month"))
    return cohort_metrics_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        F.col("active").alias("active_customers"),
        (F.col("active") / cohort_size).alias("retention"),
        "revenue",
    )


def linked_accounts(
    history: DataFrame, shared: Collection[str] = SHARED_ACCOUNTS
) -> DataFrame:
    """Assign every account to a connected component of accounts linked by shared order IDs.

    Each account on an order is linked only to that order's minimum `user_id`, which yields the
    same components as linking all pairs.
    """
    user_id = F.col("user_id")
    personal_orders_df = history.select(*orders.KEY).where(~user_id.isin(*shared))
    leaders_df = (
        personal_orders_df.groupBy("order_id")
        .agg(F.min(user_id).alias("leader"), F.max(user_id).alias("last"))
        .where(F.col("leader") != F.col("last"))
    )
    edges_df = lookup_join(
        personal_orders_df, leaders_df, ["order_id"], "inner"
    ).select(user_id, "leader")
    components_df = connected_components(edges_df).toDF("user_id", "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return (
        history.select(user_id)
        .distinct()
        .join(
            lookup_join(components_df, group_sizes_df, ["group_id"]), "user_id", "left"
        )
        .select(
            user_id,
            F.coalesce("group_id", user_id).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
