"""Publish the Gold tables and views by full rebuild or incremental refresh from Silver."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import sum_or_zero, to_money, total_amount
from strata.operators.history import changed_after
from strata.operators.skew import lookup_join
from strata.operators.union import union_labelled
from strata.plans import gold, views
from strata.plans.orders import current_orders
from strata.session import cached, run_concurrently
from strata.sources.days import (
    collect_partition_dates,
    timestamp_range_filter,
    date_partition_filter,
)
from strata.sources.naming import quote_qualified_name
from strata.sources.warehouse import Warehouse

TABLES = ("gold_daily", "gold_customers", "gold_hourly", "date_dimension")
VIEWS = tuple(views.DEFINITIONS)

# The order count and revenue columns of each published table or view.
_CONTROL_COLUMNS = {
    "gold_daily": ("total_orders", "total_revenue"),
    "gold_customers": ("total_orders", "total_spent"),
    "gold_hourly": ("order_count", "total_revenue"),
    "date_dimension": None,
    "view_daily_orders": ("total_orders", "total_revenue"),
    "view_ranked_customers": ("total_orders", "total_spent"),
    "view_hourly_trends": ("order_count", "total_revenue"),
}


def with_computed_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a `processing_timestamp` column set to `run_time`."""
    return df.withColumn("processing_timestamp", F.lit(run_time))


def _to_utc_date(run_time: datetime) -> date:
    return run_time.astimezone(UTC).date()


def publish_daily(warehouse: Warehouse, history: DataFrame, run_time: datetime) -> None:
    """Overwrite `gold_daily` with aggregates of the current rows in `history`."""
    warehouse.table("gold_daily").replace(
        with_computed_time(gold.daily(current_orders(history)), run_time)
    )


def publish_hourly(
    warehouse: Warehouse, history: DataFrame, run_time: datetime
) -> None:
    """Overwrite `gold_hourly` with aggregates of the current rows in `history`."""
    warehouse.table("gold_hourly").replace(
        with_computed_time(gold.hourly(current_orders(history)), run_time)
    )


def publish_customers(
    warehouse: Warehouse, history: DataFrame, run_time: datetime
) -> None:
    """Overwrite `gold_customers`, evaluating activity as of the UTC date of `run_time`."""
    customers_df = gold.customers(current_orders(history), _to_utc_date(run_time))
    warehouse.table("gold_customers").replace(
        with_computed_time(customers_df, run_time)
    )


def publish_date_dimension(warehouse: Warehouse, today: date | None) -> None:
    """Overwrite `date_dimension` with the date range around `today`."""
    warehouse.table("date_dimension").replace(
        gold.build_date_dimension(warehouse.spark, today)
    )


def publish(
    warehouse: Warehouse, run_time: datetime, history: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Rebuild all Gold tables from `history` (default: Silver) and return the tables and views."""
    history = warehouse.read("silver_orders") if history is None else history
    run_concurrently(
        warehouse.spark,
        lambda: publish_daily(warehouse, history, run_time),
        lambda: publish_hourly(warehouse, history, run_time),
        lambda: publish_customers(warehouse, history, run_time),
        lambda: publish_date_dimension(warehouse, _to_utc_date(run_time)),
    )
    return register_views(warehouse)


def register_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the Gold tables and the three BI views as temp views and return them by name.

    If Gold has a database, the BI views are also created there once as persistent views. They
    reference the tables by name, so other sessions always see the latest published data.
    """
    if warehouse.naming.gold:
        qualified_names = {
            name: quote_qualified_name(warehouse.naming.of(name)) for name in TABLES
        }
        for name, sql in views.DEFINITIONS.items():
            warehouse.define_view(name, sql.format(**qualified_names))
    tables = {name: warehouse.read(name) for name in TABLES}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables | {name: views.create_temp_view(name, **tables) for name in VIEWS}


def control_totals(dfs_by_name: dict[str, DataFrame]) -> DataFrame:
    """Return row count, order count and revenue per table or view, to reconcile with Silver."""

    def compute_totals(name: str) -> DataFrame:
        agg_exprs = [F.count("*").alias("row_count")]
        if _CONTROL_COLUMNS[name]:
            order_count, revenue = map(F.col, _CONTROL_COLUMNS[name])
            agg_exprs.append(sum_or_zero(order_count).alias("order_count"))
            agg_exprs.append(total_amount(to_money(revenue)).alias("revenue"))
        return dfs_by_name[name].agg(*agg_exprs)

    return union_labelled(
        {name: compute_totals(name) for name in dfs_by_name}, "object_name"
    )


def refresh(
    warehouse: Warehouse, since: datetime, run_time: datetime
) -> dict[str, DataFrame]:
    """Incrementally refresh Gold with changes after `since` and return the tables and views.

    The tables must have been up to date at `since`. Restoring or repairing Silver rewrites
    history and requires a full rebuild with `publish`.
    """
    if any(warehouse.table(name).is_blank() for name in TABLES):
        return publish(warehouse, run_time)
    run_concurrently(
        warehouse.spark,
        lambda: refresh_daily(warehouse, since, run_time),
        lambda: refresh_hourly(warehouse, since, run_time),
        lambda: refresh_customers(warehouse, since, run_time),
        lambda: publish_date_dimension(warehouse, _to_utc_date(run_time)),
    )
    return register_views(warehouse)


def refresh_daily(warehouse: Warehouse, since: datetime, run_time: datetime) -> None:
    """Recompute `gold_daily` for order dates with a version opened or closed after `since`.

    If an order's date changed, both the old and new dates are recomputed. Dates with no current
    rows are removed.
    """
    history = warehouse.read("silver_orders")
    changed_dates = collect_partition_dates(
        history.where(changed_after(since)), "order_date"
    )
    daily_df = gold.daily(
        current_orders(
            history.where(date_partition_filter("order_date", changed_dates))
        )
    )
    warehouse.table("gold_daily").replace_days(
        with_computed_time(daily_df, run_time), changed_dates
    )


def compute_changed_hours(
    history: DataFrame, since: datetime
) -> tuple[DataFrame, set[str]]:
    """Return hourly aggregates for dates with version changes after `since`, and those dates."""
    changed_dates = collect_partition_dates(
        history.where(changed_after(since)), "date(order_timestamp)"
    )
    return (
        gold.hourly(
            current_orders(
                history.where(timestamp_range_filter("order_timestamp", changed_dates))
            )
        ),
        changed_dates,
    )


def refresh_hourly(warehouse: Warehouse, since: datetime, run_time: datetime) -> None:
    """Recompute `gold_hourly` for dates with a version opened or closed after `since`."""
    hourly_df, changed_dates = compute_changed_hours(
        warehouse.read("silver_orders"), since
    )
    warehouse.table("gold_hourly").replace_days(
        with_computed_time(hourly_df, run_time), changed_dates
    )


def refresh_customers(
    warehouse: Warehouse, since: datetime, run_time: datetime
) -> None:
    """Recompute customers with an order version opened or closed after `since`.

    Customers with no current rows are removed. Unchanged customers keep their aggregates, but
    become inactive once their last order falls outside the activity window.
    """
    history = warehouse.read("silver_orders")
    table = warehouse.table("gold_customers")
    today = _to_utc_date(run_time)
    with cached(
        history.where(changed_after(since)).select("user_id").distinct()
    ) as changed_users_df:
        affected_orders_df = lookup_join(
            current_orders(history), changed_users_df, ["user_id"], "left_semi"
        )
        recomputed_df = with_computed_time(
            gold.customers(affected_orders_df, today), run_time
        )
        unchanged_df = table.read().join(changed_users_df, "user_id", "left_anti")
        table.replace(
            unchanged_df.withColumn("is_active", gold.is_active(today)).unionByName(
                recomputed_df
            )
        )
