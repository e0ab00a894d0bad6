"""Point-in-time (as-of) join that avoids a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.skew import lookup_join
from strata.operators.timeline import (
    Timeline,
    max_before,
    previous,
    sum_before,
    sum_over_key,
)
from strata.operators.union import union_all
from strata.session import materialize

# Sentinel end time for open versions, in epoch microseconds (about 146,000 years after 1970).
_MAX_TIME = 1 << 62


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add a `version` struct with the matching version's `valid_from` and `columns`, or null.

    A version matches if it has the row's key and its validity interval contains `time_col`. If
    several match, the one with the latest start is used. A sweep over versions and timestamps in
    time order resolves every timestamp unless versions overlap. A fallback search handles only
    the timestamps past the end of the latest version but still inside an older one.
    """
    intervals = versions.dropna(subset=list(keys)).select(
        *keys,
        F.unix_micros("valid_from").alias("_at"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(_MAX_TIME)).alias("_end"),
        F.struct("valid_from", *columns).alias("version"),
    )
    probes = df.withColumn("_at", F.unix_micros(time_col))
    covered = materialize(
        _sweep_intervals(probes.select(*keys, "_at").dropna(), intervals, keys)
    )

    matches = covered.where(F.col("version").isNotNull())
    unresolved = covered.where(F.col("version").isNull()).drop("version")
    if not unresolved.isEmpty():
        matches = matches.unionByName(_search_intervals(unresolved, intervals, keys))
    return lookup_join(probes, matches, [*keys, "_at"]).select(*df.columns, "version")


def _sweep_intervals(
    times: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's distinct timestamps that fall inside any of its intervals.

    `version` is the most recently started version if it contains the timestamp, otherwise null.
    """
    events = union_all([intervals, times]).withColumn(
        "_is_time", F.col("version").isNull()
    )
    interval = F.when(~F.col("_is_time"), F.struct("_end", "version"))
    match = F.when(F.col("_latest._end") > F.col("_at"), F.col("_latest.version"))

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "_at", "_is_time").agg(
            F.max("_end").alias("_end"), F.max_by("version", "_end").alias("version")
        )

    return (
        Timeline.per_key(events, keys, ["_at", "_is_time"], condense=deduplicate)
        .look(_latest=previous(interval), _reach=max_before(F.col("_end")))
        .where(F.col("_is_time") & (F.col("_reach") > F.col("_at")))
        .rows()
        .select(*keys, "_at", match.alias("version"))
    )


def _index_times(
    times: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Index each timestamp and interval bound by the number of earlier timestamps for its key."""
    candidates = lookup_join(
        intervals, times.select(*keys).distinct(), keys, "left_semi"
    )
    bounds = candidates.where("_at < _end").withColumn(
        "_at", F.explode(F.array("_at", "_end"))
    )
    events = union_all([bounds.drop("_end"), times]).withColumn(
        "_is_time", F.col("version").isNull()
    )
    time_indicator = F.col("_is_time").cast("int")
    return (
        Timeline.per_key(events, keys, ["_at", "_is_time", "version"])
        .look(_no=sum_before(time_indicator), _times=sum_over_key(time_indicator))
        .rows()
    )


def _search_intervals(
    times: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the latest-starting version containing each timestamp, even if intervals overlap.

    As in a segment tree, a key's timestamps are indexed and grouped into cells of size 1, 2, 4, ...
    An interval decomposes into at most two cells per level, and a timestamp belongs to one cell
    per level. Keeping only the latest version per cell turns the range join into a many-to-one
    equi-join.
    """

    def explode_levels(size: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))

    def get_cell_id(index: Column) -> Column:
        return F.call_function("shiftright", index, F.col("_level"))

    indexed = materialize(_index_times(times, intervals, keys))
    low = F.col("_low")
    high = F.col("_high")
    cell_keys = [*keys, "_level", "_cell"]
    start = -get_cell_id(-low)
    stop = get_cell_id(high)
    boundary_cells = F.array(
        F.when(start % 2 != 0, start), F.when(stop % 2 != 0, stop - 1)
    )
    latest_per_cell = (
        indexed.where(~F.col("_is_time"))
        .groupBy(*keys, "version")
        .agg(F.min("_no").alias("_low"), F.max("_no").alias("_high"))
        .withColumn("_level", explode_levels(high - low))
        .where(start < stop)
        .withColumn("_cell", F.explode(boundary_cells))
        .where(F.col("_cell").isNotNull())
        .groupBy(*cell_keys)
        .agg(F.max("version").alias("version"))
    )
    probes = (
        indexed.where("_is_time")
        .withColumn("_level", explode_levels(F.col("_times")))
        .select(*keys, "_at", "_level", get_cell_id(F.col("_no")).alias("_cell"))
    )
    matches = lookup_join(probes, latest_per_cell, cell_keys, "inner")
    return matches.groupBy(*keys, "_at").agg(F.max("version").alias("version"))
