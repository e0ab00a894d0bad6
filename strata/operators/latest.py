"""Deduplication by key, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    # The remaining columns break ties, so the result is deterministic across task retries.
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    deduped = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *tiebreakers)).alias("_row")
    )
    return deduped.select(*keys, "_row.*").select(*df.columns)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the `order_by` columns."""
    return _pick_per_key(df, keys, order_by, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the `order_by` columns."""
    return _pick_per_key(df, keys, order_by, F.min)
