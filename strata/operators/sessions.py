"""Sessionization: a key's events share a session until inactivity exceeds the session gap.

Events are pre-aggregated into spans, which are then merged. A session is itself a span, so stored
sessions can be merged in the same way with the spans of new or late-arriving events.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import micros, micros_between


def build_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Build one span per key and tumbling window of length `gap`, with the additive `aggs`.

    Events in the same window always share a session. Even a hot key yields one row per window,
    and partial aggregation reduces it before the shuffle.
    """
    ts_micros = F.unix_micros(time_col)
    return (
        events.groupBy(
            *keys, (ts_micros - F.pmod(ts_micros, F.lit(micros(gap)))).alias("_period")
        )
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        .drop("_period")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that are at most `gap` apart, summing their remaining columns."""
    sum_cols = [
        col
        for col in spans.columns
        if col not in (*keys, "session_start", "session_end")
    ]
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", micros_between(prev_end, F.col("session_start")) > micros(gap)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(col).alias(col) for col in sum_cols),
        )
        .drop("_session")
    )
