"""Point-in-time queries and change analysis over the Silver history."""

from datetime import datetime
from operator import sub

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import apply_componentwise, to_amount, sum_money
from strata.functions.times import ceil_to_day, micros_between
from strata.operators.as_of import as_of_join
from strata.operators.history import is_valid_at
from strata.operators.ranking import exact_summary_stats
from strata.operators.timeline import Timeline, previous, sum_before, sum_over_key
from strata.operators.union import union_all
from strata.plans import orders
from strata.session import materialize


def profile(history: DataFrame) -> DataFrame:
    """Return a single row of data quality metrics across all versions."""
    return history.agg(
        F.count("*").alias("total_rows"),
        F.count_if("is_current").alias("current_rows"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("order_date").isNull()).alias("null_order_dates"),
    )


def changed_by_run(history: DataFrame, run_time: datetime) -> DataFrame:
    """Return the versions added or closed by the run at `run_time`, labelled with `action`."""
    action = F.when(F.col("valid_to") == run_time, "closed").when(
        F.col("valid_from") == run_time, "added"
    )
    written_df = history.where(F.col("processing_time") == run_time).withColumn(
        "action", action
    )
    return written_df.where(F.col("action").isNotNull())


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each order's Silver version as of `timestamp`, along with its `current_status`."""
    version = F.struct("valid_from", "valid_to", *orders.STATE)
    current_version = F.when(F.col("is_current"), F.struct("valid_from", "status"))
    return (
        history.where(is_valid_at(timestamp) | F.col("is_current"))
        .groupBy(*orders.KEY)
        .agg(
            F.max(F.when(is_valid_at(timestamp), version)).alias("then"),
            F.max(current_version)["status"].alias("current_status"),
        )
        .where(F.col("then").isNotNull())
        .select(*orders.KEY, "then.*", "current_status")
        .select(*orders.KEY, *orders.STATE, "valid_from", "valid_to", "current_status")
    )


def known_when_landed(file_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Join each file feed row to the Silver version that was valid at its ingestion time."""
    ingested_df = orders.with_clean_ids(file_rows).select(
        "file_path", "ingestion_time", *orders.KEY, F.col("status").alias("file_status")
    )
    joined_df = as_of_join(
        ingested_df, history, orders.KEY, "ingestion_time", ["amount", "status"]
    )
    fields = ("valid_from", "amount", "status")
    return joined_df.select(
        *ingested_df.columns,
        *(F.col("version")[name].alias(f"silver_{name}") for name in fields),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Summarize the frequency of each status transition and the time spent in the prior status."""
    status = F.col("status")
    transitions_df = (
        orders.VERSIONS.timeline(history, "status")
        .look(before=previous(status))
        .where(~status.eqNullSafe(F.col("before")))
        .look(since=previous(F.col("valid_from")))
        .where(F.col("since").isNotNull())
        .rows()
        .select(
            F.col("before").alias("from_status"),
            status.alias("to_status"),
            micros_between(F.col("since"), F.col("valid_from")).alias("stay"),
        )
    )
    outgoing_count = F.sum("count").over(Window.partitionBy("from_status"))
    return exact_summary_stats(
        transitions_df, ["from_status", "to_status"], "stay"
    ).select(
        "from_status",
        "to_status",
        F.col("count").alias("transitions"),
        (F.col("count") / outgoing_count).alias("share"),
        *(
            (F.col(name) / 1e6).alias(f"{name}_seconds")
            for name in ("mean", "median", "max")
        ),
    )


def midnight_snapshots(history: DataFrame) -> DataFrame:
    """Compute the order count and total amount per status at every midnight in the history.

    Each version emits a positive delta at its first midnight and a negative delta after its last,
    so the cost is independent of version duration. The running sum processes only one row per
    status and day.
    """
    start_day = F.col("first")
    end_day_exclusive = F.col("beyond")
    intervals_df = orders.with_money(history).select(
        "status",
        "money",
        F.col("valid_from").cast("date").alias("started"),
        ceil_to_day(F.col("valid_from")).alias("first"),
        ceil_to_day(F.col("valid_to")).alias("beyond"),
    )
    sign = F.col("sign")
    day = F.when(sign > 0, start_day).otherwise(
        F.greatest(start_day, end_day_exclusive)
    )
    deltas_df = materialize(
        intervals_df.withColumn("sign", F.explode(F.lit([1, -1])))
        .where((sign > 0) | end_day_exclusive.isNotNull())
        .groupBy("status", day.alias("day"))
        .agg(
            F.sum(sign).alias("orders"),
            sum_money(
                apply_componentwise(lambda component: sign * component, F.col("money"))
            ).alias("money"),
            F.max("started").alias("started"),
        )
    )
    running_window = Window.partitionBy("status").orderBy("day")
    running_total = apply_componentwise(
        lambda component: F.sum(component).over(running_window), F.col("money")
    )
    totals_df = deltas_df.withColumn(
        "last_day", deltas_df.select(F.max("started")).scalar()
    ).select(
        "status",
        "day",
        F.least(
            F.date_sub(F.lead("day").over(running_window), 1), F.col("last_day")
        ).alias("until"),
        F.sum("orders").over(running_window).alias("order_count"),
        to_amount(running_total).alias("total_amount"),
    )
    return totals_df.where(
        (F.col("order_count") > 0) & (F.col("day") <= F.col("until"))
    ).select(
        F.explode(F.sequence("day", "until")).alias("snapshot_date"),
        "status",
        "order_count",
        "total_amount",
    )


def restatements(history: DataFrame, closing_time: datetime) -> DataFrame:
    """Find dates before `closing_time` whose completed order count or revenue has since changed."""
    in_closed_period = F.col("order_date") < F.lit(closing_time).cast("date")
    sales_df = orders.with_money(history).where(
        orders.has_status("completed") & in_closed_period
    )
    was_reported = is_valid_at(closing_time)
    is_current = F.col("is_current")
    reported_total, current_total = (
        sum_money(F.when(cond, F.col("money"))) for cond in (was_reported, is_current)
    )
    daily_df = sales_df.groupBy("order_date").agg(
        F.count_if(was_reported).alias("reported_orders"),
        to_amount(reported_total).alias("reported_revenue"),
        F.count_if(is_current).alias("current_orders"),
        to_amount(current_total).alias("current_revenue"),
        to_amount(apply_componentwise(sub, current_total, reported_total)).alias(
            "revenue_change"
        ),
    )
    return daily_df.where("reported_orders != current_orders OR revenue_change != 0")


def restore_points(history: DataFrame) -> DataFrame:
    """List each timestamp at which versions opened or closed, and the impact of restoring to it."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    one = F.lit(1)
    first_seen_df = history.groupBy(*orders.KEY).agg(F.min(start).alias("changed_at"))
    # A version is reopened by restoring to any time in [valid_from, valid_to).
    has_duration = (end > start).cast("int")
    event_dfs = [
        first_seen_df.select("changed_at", one.alias("new_keys")),
        history.select(
            start.alias("changed_at"),
            one.alias("opened"),
            has_duration.alias("lasting"),
        ),
        history.where(end.isNotNull()).select(
            end.alias("changed_at"),
            one.alias("closed_versions"),
            (-has_duration).alias("lasting"),
        ),
    ]
    count_columns = ("new_keys", "opened", "closed_versions", "lasting")
    by_timestamp = union_all(event_dfs).groupBy("changed_at")
    by_timestamp = by_timestamp.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )
    opened_count = F.col("opened")
    reopened_delta = F.col("lasting")
    return (
        Timeline.of_few_keys(by_timestamp, [], ["changed_at"])
        .look(
            earlier=sum_before(opened_count),
            total=sum_over_key(opened_count),
            lasted=sum_before(reopened_delta),
        )
        .rows()
        .selectExpr(
            "changed_at",
            "new_keys",
            "opened - new_keys AS later_versions",
            "closed_versions",
            "earlier + opened AS kept_rows",
            "total - earlier - opened AS removed_rows",
            "lasted + lasting AS reopened_rows",
        )
    )
