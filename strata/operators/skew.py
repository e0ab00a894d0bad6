"""Hot key detection and skew-aware joins that avoid shuffling hot keys.

Hot keys are detected from a sample. The sample only selects the execution strategy for a key. All
strategies are exact, so a misclassified key affects performance but never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Set to a row count to treat every key of at least that size as hot, regardless of its share.
HOT_KEY_ROWS_SETTING = "spark.strata.hotKeyRows"

_MIN_HOT_KEY_ROWS = 20_000
_SAMPLE_ROWS_PER_HOT_KEY = 50
# Any key outside this many largest keys holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def _hot_key_thresholds(spark: SparkSession) -> tuple[int, float]:
    """Return the minimum row count and minimum share of all rows for a key to be hot."""
    configured_rows = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    if configured_rows:
        return int(configured_rows), 0.0
    half_partition_share = 0.5 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _MIN_HOT_KEY_ROWS, half_partition_share


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on `keys` that matches the hot keys of `df`, or None if there are none.

    A key is hot if it alone would fill half of a shuffle partition.
    """
    min_rows, min_share = _hot_key_thresholds(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / min_rows)
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    key_counts = dict(
        df.select(*keys)
        .sample(fraction, seed=1)
        .selectExpr(f"{hash_expr} AS digest")
        .rollup("digest")
        .count()
        .where(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    sample_size = key_counts.pop(None, 0)
    hot_hashes = [
        f"{value}L"
        for value, count in key_counts.items()
        if count >= sample_size * min_share
    ]
    return F.expr(f"{hash_expr} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key.

    The lookup rows for hot keys (at most `_MAX_HOT_KEYS`) are broadcast, so hot keys are not
    shuffled. All other rows use a regular join. `how` must be inner, left, left_semi or left_anti,
    and the join keys must have the same types on both sides. Pass `row_count`, if known, to skip
    sampling when `df` is too small to contain a hot key.
    """
    join_keys = list(keys)
    min_rows, _ = _hot_key_thresholds(df.sparkSession)
    skip_sampling = row_count is not None and row_count < min_rows
    is_hot = None if skip_sampling else hot_key_condition(df, join_keys)
    if is_hot is None:
        return df.join(lookup_df, join_keys, how)
    hot_joined_df = df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot)), join_keys, how
    )
    return df.where(~is_hot).join(lookup_df, join_keys, how).unionByName(hot_joined_df)


def repartition_small_scan(
    df: DataFrame, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer input splits than that.

    Intended for data that is small on disk but expensive to parse. Large tables are not shuffled.
    For a stream, pass a batch read of the same files as `scan_df`.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    return df.repartition(parallelism) if num_splits < parallelism else df
