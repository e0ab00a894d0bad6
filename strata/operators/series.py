"""Gap-filled hourly time series."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import sum_or_zero
from strata.operators.union import union_all
from strata.session import materialize

_HOURS_PER_BLOCK = 1024


def hourly_counts(
    df: DataFrame, time_col: str, lag_hours: Mapping[str, int]
) -> DataFrame:
    """Return one row per clock hour, as `hour_timestamp`, from the min to the max of `time_col`.

    `lag_hours` maps output column names to lags in hours (0 is the hour itself). Each column holds
    the lagged hour's row count, or null if that hour precedes the series. Counts are shifted
    forward to their target hours, which avoids an unpartitioned window.
    """
    hour = F.floor(F.unix_seconds(time_col) / 3600).alias("hour")
    counts = materialize(df.where(F.col(time_col).isNotNull()).groupBy(hour).count())

    block_end = F.least(F.col("block") + (_HOURS_PER_BLOCK - 1), F.col("last"))
    hour_spine = (
        counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn(
            "block", F.explode(F.sequence("first", "last", F.lit(_HOURS_PER_BLOCK)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "block")
        .select("first", F.explode(F.sequence("block", block_end)).alias("hour"))
    )
    shifted = counts.withColumn(
        "back", F.explode(F.lit(sorted(set(lag_hours.values()))))
    )
    shifted = shifted.withColumn("hour", F.col("hour") + F.col("back"))

    def count_at_lag(lag: int):
        lagged_count = sum_or_zero(F.when(F.col("back") == lag, F.col("count")))
        return F.when(F.col("hour") - lag >= F.max("first"), lagged_count)

    return (
        union_all([hour_spine, shifted])
        .groupBy("hour")
        .agg(
            F.max("first").isNotNull().alias("in_series"),
            *(count_at_lag(lag).alias(name) for name, lag in lag_hours.items()),
        )
        .where("in_series")
        .select(
            F.timestamp_seconds(F.col("hour") * 3600).alias("hour_timestamp"),
            *lag_hours,
        )
    )
