"""Exact ranks and medians for datasets too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.timeline import Timeline, sum_before, sum_over_key

_BANDS_PER_DOUBLING = 128
_SALTS = 256


def descending_rank_sql(table: str, value_col: str, id_col: str, rank_col: str) -> str:
    """Build SQL that adds `rank_col`: 1 plus the number of rows with a greater `value_col`.

    Values must be positive. They are ranked within narrow logarithmic bands, each offset by the
    row count of the higher bands. Only the band counts go to a single partition: about 425 per
    power of ten. Ties are counted and joined with a salt derived from `id_col`, so a frequent
    value does not cause skew.
    """
    return f"""
        WITH salted AS (SELECT *, pmod(xxhash64({id_col}), {_SALTS}) AS salt FROM {table}),
        ties AS (
            SELECT {value_col} AS tied, salt, count(*) AS size,
                   floor(log2({value_col}) * {_BANDS_PER_DOUBLING}) AS band
            FROM salted GROUP BY {value_col}, salt),
        bands AS (
            SELECT band, sum(sum(size)) OVER (ORDER BY band DESC) - sum(size) AS in_higher_bands
            FROM ties GROUP BY band),
        ranks AS (
            SELECT tied, salt, 1 + in_higher_bands
                   + sum(size) OVER (PARTITION BY band ORDER BY tied DESC)
                   - sum(size) OVER (PARTITION BY band ORDER BY tied DESC
                                     RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS place
            FROM ties JOIN bands USING (band))
        SELECT salted.* EXCEPT (salt), place AS {rank_col}
        FROM salted JOIN ranks ON salted.{value_col} = tied AND salted.salt = ranks.salt"""


def rank_descending(
    df: DataFrame, value_col: str, id_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col` to `df`, as computed by `descending_rank_sql`."""
    return df.sparkSession.sql(
        descending_rank_sql("{rows}", value_col, id_col, rank_col), rows=df
    )


def exact_summary_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `count`, `mean`, `median` and `max` of an integer column, grouped by non-null `keys`.

    Spark's exact percentile holds all values of a group in one buffer. This instead counts the
    distinct values, sorts them across tasks and finds the one or two middle values by running count.
    """
    value = F.col(value_col)
    frequency = F.col("_rows")
    rows_before = F.col("_before")
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    is_middle_value = F.col("_all").between(
        rows_before * 2, (rows_before + frequency) * 2
    )
    exact_sum = F.sum(value.cast("decimal(19,0)") * frequency)
    return (
        Timeline.of_few_keys(value_counts, keys, [value_col])
        .look(_before=sum_before(frequency), _all=sum_over_key(frequency))
        .rows()
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("count"),
            (exact_sum.cast("double") / F.sum(frequency)).alias("mean"),
            F.avg(F.when(is_middle_value, value)).alias("median"),
            F.max(value).alias("max"),
        )
    )
