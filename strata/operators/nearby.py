"""Aggregation of events within a time tolerance, without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import sum_or_zero
from strata.functions.times import micros
from strata.operators.union import union_all


def aggregate_nearby_events(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """For each probe, aggregate its key's events at most `tolerance` before or after `time_col`.

    Probes must be unique by key and timestamp. The result has `match_count` (the sum of the
    events' `weight_col`), `first_match` and `last_match`.

    Time buckets are as wide as a probe's range, so each range covers a suffix of one bucket and a
    prefix of the next. Running aggregates from either end of a bucket compute both parts, and each
    window partition holds only one bucket of a key.
    """
    tolerance_micros = micros(tolerance)
    ts_micros = F.unix_micros(time_col)
    bounds = probes.select(*keys, time_col, F.explode(F.lit([-1, 1])).alias("_side"))
    points = union_all(
        [
            bounds.withColumn(
                "_at", ts_micros + F.col("_side").cast("bigint") * tolerance_micros
            ),
            events.select(
                *keys,
                F.col(time_col).alias("_event"),
                weight_col,
                ts_micros.alias("_at"),
            ),
        ]
    ).withColumn(
        "_bucket", F.col("_at") - F.pmod(F.col("_at"), F.lit(2 * tolerance_micros))
    )

    bucket_window = Window.partitionBy(*keys, "_bucket")
    suffix = bucket_window.orderBy(F.desc("_at"))
    prefix = bucket_window.orderBy("_at")

    def apply_window(aggregate: Column) -> Column:
        return F.when(F.col("_side") < 0, aggregate.over(suffix)).otherwise(
            aggregate.over(prefix)
        )

    partial_aggs = points.select(
        *keys,
        time_col,
        apply_window(F.sum(weight_col)).alias("_count"),
        apply_window(F.min("_event")).alias("_first"),
        apply_window(F.max("_event")).alias("_last"),
    )
    return (
        partial_aggs.where(F.col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(
            sum_or_zero(F.col("_count")).alias("match_count"),
            F.min("_first").alias("first_match"),
            F.max("_last").alias("last_match"),
        )
    )
