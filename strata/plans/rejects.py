"""Quarantine, summarize and repair rejected rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.json_text import UNLIMITED_SIZE_OPTIONS
from strata.operators.skew import lookup_join
from strata.plans import orders
from strata.plans.feeds import union_feed_orders
from strata.sources.catalog import RAW_ORDER_SCHEMA

_LOSSLESS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def quarantine_records(rows: DataFrame, source_table: str) -> DataFrame:
    """Return a feed's rejected rows, each with the full raw row as JSON and its error message."""
    return orders.split(rows).rejected.select(
        F.lit(source_table).alias("source_table"),
        *(name for name in orders.ARRIVAL_COLUMNS if name in rows.columns),
        F.to_json(F.struct(*rows.columns), _LOSSLESS).alias("original_data"),
        "error_message",
        F.lit("validation_error").alias("error_type"),
        F.ifnull("load_id", F.lit("unknown")).alias("bronze_load_id"),
    )


def with_repairs(quarantine_df: DataFrame) -> DataFrame:
    """Parse each quarantined row's order columns and fix two known upstream errors.

    Some producers send day-first dates, and some spell `cancelled` as `canceled`. `is_released`
    indicates whether the repaired row passes validation.
    """
    original = F.from_json("original_data", RAW_ORDER_SCHEMA, UNLIMITED_SIZE_OPTIONS)
    raw_df = quarantine_df.select("*", F.inline(F.array(original)))
    day_first_pattern = r"\A(\d\d)/(\d\d)/(\d{4})\z"
    is_misspelled = orders.clean_status() == "canceled"
    repaired_df = raw_df.withColumns(
        {
            "date_repaired": F.col("order_date").rlike(day_first_pattern),
            "status_repaired": is_misspelled,
            "order_date": F.regexp_replace("order_date", day_first_pattern, "$3-$2-$1"),
            "status": F.when(is_misspelled, "cancelled").otherwise(F.col("status")),
        }
    )
    return repaired_df.withColumn("is_released", orders.verdict().isNull())


def summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report the rejection count, rate, and first and last occurrence per feed and error."""
    by_error_df = (
        union_feed_orders(feeds)
        .groupBy("table_name", orders.verdict().alias("error_message"))
        .agg(
            F.count("*").alias("rejected_rows"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
    )
    feed_row_count = F.sum("rejected_rows").over(Window.partitionBy("table_name"))
    return (
        by_error_df.withColumn("share", F.col("rejected_rows") / feed_row_count)
        .where(F.col("error_message").isNotNull())
        .select(
            "table_name",
            "error_message",
            "rejected_rows",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def recovery(rows: DataFrame) -> DataFrame:
    """Report whether each rejected order id has a valid row at or after its last rejection.

    `user_id` is excluded from the join key because it may be the field that was missing.
    """
    ingestion_time = F.col("ingestion_time")
    is_valid = F.col("is_valid")
    validated_df = (
        orders.verdicts(rows)
        .where(F.col("order_id") != "")
        .select("order_id", ingestion_time, is_valid)
    )
    rejected_df = (
        validated_df.where(~is_valid)
        .groupBy("order_id")
        .agg(F.max(ingestion_time).alias("last_rejected_at"))
    )
    state = (
        F.when(F.col("recovered_at").isNotNull(), "recovered")
        .when(F.col("valid_rows") > 0, "stale")
        .otherwise("lost")
    )
    return (
        lookup_join(validated_df, rejected_df, ["order_id"], "inner")
        .groupBy("order_id")
        .agg(
            F.count_if(~is_valid).alias("rejected_rows"),
            F.count_if(is_valid).alias("valid_rows"),
            F.max("last_rejected_at").alias("last_rejected_at"),
            F.min(
                F.when(
                    is_valid & (ingestion_time >= F.col("last_rejected_at")),
                    ingestion_time,
                )
            ).alias("recovered_at"),
        )
        .withColumn("state", state)
    )
