"""Metrics and audits for the Bronze feeds. `feeds` maps table names to DataFrames."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.times import lenient_date, minutes_between
from strata.operators.gaps import find_gaps
from strata.operators.latest import earliest_per_key
from strata.operators.series import hourly_counts
from strata.operators.timeline import Timeline, previous
from strata.operators.union import union_labelled
from strata.plans import orders
from strata.plans.messages import OFFSET_KEY
from strata.sources.catalog import ORDER_COLUMNS


def union_feed_orders(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union all feeds' orders with `table_name` and ingestion time, dropping source-specific columns."""
    columns = (*ORDER_COLUMNS, "ingestion_time", "ingestion_date")
    return union_labelled({name: df.select(*columns) for name, df in feeds.items()})


def ingestion_metrics(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and order counts, order date range and last load time per table, even if empty."""

    def compute_metrics(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", lenient_date(F.col("order_date"))).agg(
            F.count("*").alias("record_count"),
            F.count_distinct("order_id").alias("unique_orders"),
            F.min("day").alias("earliest_order"),
            F.max("day").alias("latest_order"),
            F.max("ingestion_time").alias("last_ingestion_time"),
        )

    return union_labelled({name: compute_metrics(df) for name, df in feeds.items()})


def is_unprocessed(watermark: datetime | None) -> Column:
    """Return whether a Bronze row was ingested after `watermark`; always true if it is None."""
    return F.lit(True) if watermark is None else F.col("ingestion_time") > watermark


def deduplicate_by_offset(topic_rows: DataFrame) -> DataFrame:
    """Keep the earliest ingested row for each Kafka partition and offset."""
    return earliest_per_key(topic_rows, OFFSET_KEY, ["ingestion_time"])


def compaction_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count rows before and after compaction, and the remaining orders, per ingestion date."""
    before_counts_df = before_df.groupBy("ingestion_date").agg(
        F.count("*").alias("rows_before")
    )
    after_counts_df = after_df.groupBy("ingestion_date").agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("order_id").alias("orders_after"),
    )
    rows_removed = (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    joined_df = before_counts_df.join(after_counts_df, "ingestion_date", "left").fillna(
        0
    )
    return joined_df.select(
        "ingestion_date", "rows_before", "rows_after", rows_removed, "orders_after"
    )


def distinct_api_records(api_df: DataFrame) -> DataFrame:
    """Return the distinct records per endpoint, with counts and first and last seen times."""
    return api_df.groupBy("api_source", *ORDER_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("load_id").alias("poll_count"),
        F.min("ingestion_time").alias("first_seen"),
        F.max("ingestion_time").alias("last_seen"),
    )


def offset_findings(topic_rows: DataFrame) -> DataFrame:
    """Find offset ranges missing from Bronze and offsets that were ingested more than once."""
    offset = F.col("kafka_offset")

    def format_findings(
        rows: DataFrame,
        finding: str,
        first_offset: Column,
        last_offset: Column,
        count: Column,
    ) -> DataFrame:
        return rows.select(
            "kafka_partition",
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            F.lit(finding).alias("finding"),
            count.alias("message_count"),
        )

    gaps_df = find_gaps(topic_rows, ["kafka_partition"], "kafka_offset")
    duplicates_df = topic_rows.groupBy(*OFFSET_KEY).count().where(F.col("count") > 1)
    missing_df = format_findings(
        gaps_df,
        "gap",
        gaps_df["first"],
        gaps_df["last"],
        gaps_df["last"] - gaps_df["first"] + 1,
    )
    return missing_df.unionByName(
        format_findings(duplicates_df, "repeat", offset, offset, F.col("count") - 1)
    )


def stale_periods(rows: DataFrame, limit: timedelta) -> DataFrame:
    """Find gaps longer than `limit` between consecutive loads, with the load that ended each."""
    next_load = F.col("next_load")
    loads_df = rows.groupBy(F.col("ingestion_time").alias("next_load")).count()
    stale_from = F.col("last_load") + F.lit(limit)
    return (
        Timeline.in_slices(loads_df, [], ["next_load"], next_load.cast("date"))
        .look(last_load=previous(next_load))
        .where(next_load > stale_from)
        .rows()
        .select(
            "last_load",
            "next_load",
            stale_from.alias("stale_from"),
            minutes_between(stale_from, next_load).alias("stale_minutes"),
            F.col("count").alias("catch_up_rows"),
        )
    )


def volume_anomalies(rows: DataFrame, factor: float = 2.0) -> DataFrame:
    """Compare each hour's row count with the median of the same hour in the previous four weeks."""
    weekly_lags = {f"week_{weeks_ago}": weeks_ago * 168 for weeks_ago in (1, 2, 3, 4)}
    prior_counts = F.sort_array(F.array(*weekly_lags))
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    volume_status = (
        F.when(F.zeroifnull(baseline) == 0, "unknown")
        .when(row_count > baseline * factor, "spike")
        .when(row_count < baseline / factor, "drop")
        .otherwise("normal")
    )
    return (
        hourly_counts(rows, "ingestion_time", {"row_count": 0, **weekly_lags})
        .withColumn(
            "baseline",
            F.when(
                F.col("week_4").isNotNull(), (prior_counts[1] + prior_counts[2]) / 2
            ),
        )
        .select("hour_timestamp", row_count, baseline, volume_status.alias("verdict"))
    )


def reconcile_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each order's latest valid state in every feed, and whether the feeds agree."""
    feed_names = [name.removeprefix("bronze_") for name in feeds]
    valid_df = orders.valid_orders(
        union_feed_orders(dict(zip(feed_names, feeds.values())))
    )
    record = F.struct(*orders.VALUE_PRECEDENCE)
    latest_df = valid_df.groupBy(*orders.KEY).agg(
        *(
            F.max(F.when(F.col("table_name") == feed, record)).alias(feed)
            for feed in feed_names
        )
    )
    states = [F.col(feed).dropFields("ingestion_time") for feed in feed_names]
    feed_count = sum(F.col(feed).isNotNull().cast("int") for feed in feed_names)
    all_equal = F.array_min(F.array(*states)) == F.array_max(F.array(*states))
    match_status = (
        F.when(feed_count == 1, "single").when(all_equal, "agree").otherwise("differ")
    )
    value_cols = [
        F.col(feed)[name].alias(f"{feed}_{name}")
        for feed in feed_names
        for name in ("amount", "status")
    ]
    return latest_df.select(
        *orders.KEY,
        *value_cols,
        feed_count.alias("feed_count"),
        match_status.alias("verdict"),
    )


def overwritten_by_late_rows(topic_rows: DataFrame) -> DataFrame:
    """Find orders whose last ingested state differs from their latest state by event time."""
    valid_df = orders.valid_orders(topic_rows).withColumns(
        {"time": orders.event_time(), "state": orders.VERSIONS.state}
    )
    latest_df = valid_df.groupBy(*orders.KEY).agg(
        F.max(F.struct(*orders.OFFSET_PRECEDENCE, "time", "state")).alias("kept"),
        F.max(F.struct("time", *orders.OFFSET_PRECEDENCE, "state")).alias("newest"),
    )
    field_paths = {"status": "state.status", "amount": "state.amount", "time": "time"}
    value_cols = [
        F.col(f"{struct_name}.{path}").alias(f"{struct_name}_{name}")
        for struct_name in ("kept", "newest")
        for name, path in field_paths.items()
    ]
    return latest_df.where(F.col("kept.state") != F.col("newest.state")).select(
        *orders.KEY, *value_cols
    )


def row_reconciliation(topic_rows: DataFrame, watermark: datetime | None) -> DataFrame:
    """Count Bronze rows per ingestion date by their outcome in a Silver run from `watermark`."""
    unprocessed = is_unprocessed(watermark)
    counts_df = topic_rows.groupBy("ingestion_date").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~unprocessed).alias("earlier_rows"),
        F.count_if(unprocessed & orders.verdict().isNotNull()).alias("rejected_rows"),
    )
    latest_by_date = orders.latest_valid_orders(
        topic_rows.where(unprocessed), "ingestion_date"
    ).groupBy("ingestion_date")
    latest_count = F.zeroifnull("count")
    superseded_count = (
        F.col("bronze_rows")
        - F.col("earlier_rows")
        - F.col("rejected_rows")
        - latest_count
    )
    return counts_df.join(latest_by_date.count(), "ingestion_date", "left").select(
        *counts_df.columns,
        superseded_count.alias("superseded_rows"),
        latest_count.alias("winning_rows"),
    )
