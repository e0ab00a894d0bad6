"""Date partition helpers that limit reads and writes to the partitions affected by a change."""

from collections.abc import Collection
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_RANGES = 32


def value_of(folder: str) -> str:
    """Extract the partition value from a `column=value` folder name."""
    return folder.rpartition("=")[2]


def collect_partition_dates(df: DataFrame, date_expr: str) -> set[str]:
    """Collect the distinct values of a SQL date expression as partition value strings.

    Only one row per date reaches the driver, so the result stays small.
    """
    dates_df = df.select(F.expr(date_expr).alias("day")).distinct()
    values_df = dates_df.select(
        F.ifnull(F.col("day").cast("string"), F.lit(NULL_PARTITION))
    )
    return {value for (value,) in values_df.collect()}


def date_partition_filter(date_expr: str, partition_dates: Collection[str]) -> Column:
    """Build a partition pruning predicate for the dates from `collect_partition_dates`."""
    literals = ", ".join(
        f"DATE '{value}'"
        for value in sorted(partition_dates)
        if value != NULL_PARTITION
    )
    predicate = (
        f"{date_expr} IS NOT NULL AND {date_expr} IN ({literals})"
        if literals
        else "false"
    )
    return F.expr(
        f"{predicate} OR {date_expr} IS NULL"
        if NULL_PARTITION in partition_dates
        else predicate
    )


def timestamp_range_filter(
    timestamp_col: str, partition_dates: Collection[str]
) -> Column:
    """Match timestamps on `partition_dates`, using ranges that allow Parquet predicate pushdown.

    The ranges exclude the largest gaps between the dates.
    """
    dates = sorted(
        date.fromisoformat(value)
        for value in partition_dates
        if value != NULL_PARTITION
    )
    largest_gaps = sorted(pairwise(dates), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    gap_bounds = [
        day for gap in sorted(largest_gaps) if (gap[1] - gap[0]).days > 1 for day in gap
    ]
    bounds = [*dates[:1], *gap_bounds, *dates[-1:]]
    range_predicate = " OR ".join(
        f"{timestamp_col} >= TIMESTAMP '{start}' AND {timestamp_col} < TIMESTAMP '{end}' + INTERVAL 1 DAY"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(range_predicate or "false") & date_partition_filter(
        f"date({timestamp_col})", partition_dates
    )
