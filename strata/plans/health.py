"""SLA checks for table freshness and Bronze-to-Silver processing lag."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.names import quoted_col
from strata.functions.times import minutes_between, whole_seconds_between
from strata.operators.checks import TIME_TYPES
from strata.operators.union import union_labelled
from strata.plans.feeds import is_unprocessed


@dataclass(frozen=True)
class FreshnessLimit:
    """The maximum allowed age of the latest value in a date or timestamp column."""

    sla_id: int
    table_name: str
    timestamp_column: str
    max_age_minutes: int


def obstacle(limit: FreshnessLimit, schema: StructType) -> str | None:
    """Return the reason `limit` cannot be evaluated against `schema`, or None if it can."""
    time_columns = [
        field.name for field in schema if isinstance(field.dataType, TIME_TYPES)
    ]
    if limit.timestamp_column in time_columns:
        return None
    return f"there is no date or timestamp column {limit.timestamp_column}"


def freshness(
    df: DataFrame, limits: Sequence[FreshnessLimit], now: datetime
) -> DataFrame:
    """Evaluate each of a table's freshness limits as FRESH, STALE or EMPTY in a single scan."""

    def evaluate_limit(limit: FreshnessLimit) -> Column:
        latest_time = F.max(quoted_col(limit.timestamp_column)).cast("timestamp")
        age_minutes = whole_seconds_between(latest_time, F.lit(now)) / 60
        status = F.when(age_minutes.isNull(), "EMPTY").when(
            age_minutes > limit.max_age_minutes, "STALE"
        )
        return F.struct(
            F.lit(limit.sla_id).cast("bigint").alias("sla_id"),
            F.lit(limit.table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            latest_time.alias("newest"),
            age_minutes.alias("age_minutes"),
            status.otherwise("FRESH").alias("status"),
        )

    return df.agg(F.array(*map(evaluate_limit, limits)).alias("all")).select(
        F.inline("all")
    )


def processing_lag(
    feeds: Mapping[str, DataFrame],
    watermarks: Mapping[str, datetime],
    max_lag_minutes: float,
) -> DataFrame:
    """Measure each feed's watermark lag and classify it as OK, WARN, UNPROCESSED or NO_DATA."""

    def measure_lag(name: str) -> DataFrame:
        latest_time = F.max("ingestion_time")
        watermark = F.lit(watermarks.get(name)).cast("timestamp")
        lag_minutes = minutes_between(watermark, latest_time)
        status = (
            F.when(latest_time.isNull(), "NO_DATA")
            .when(watermark.isNull(), "UNPROCESSED")
            .when(lag_minutes > max_lag_minutes, "WARN")
            .otherwise("OK")
        )
        return feeds[name].agg(
            latest_time.alias("bronze_newest"),
            watermark.alias("mark"),
            lag_minutes.alias("lag_minutes"),
            F.count_if(is_unprocessed(watermarks.get(name))).alias("unread_rows"),
            status.alias("status"),
        )

    return union_labelled({name: measure_lag(name) for name in feeds})
