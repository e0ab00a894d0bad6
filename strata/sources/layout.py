"""Table schemas and partition layouts."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.days import NULL_PARTITION, date_partition_filter, value_of
from strata.sources.folders import Location

# Partition path prefixes for history tables.
CURRENT = "is_current=true/"
CLOSED = "is_current=false/"


@dataclass(frozen=True)
class Layout:
    """A table's schema and optional date partition column.

    `is_summary` marks tables with a few rows per day or per run, regardless of input size.
    `is_history` stores each date's current and closed record versions in separate partitions.
    `derived` maps derived columns to the SQL expressions that compute them on write.
    """

    columns: str
    partition_by: str | None = None
    is_summary: bool = False
    is_history: bool = False
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def partitioning(self) -> list[str]:
        """The partition columns. An unpartitioned table has a single partition named ''."""
        return ["is_current"] * self.is_history + [self.partition_by] * bool(
            self.partition_by
        )

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add any derived columns that are missing from `df`."""
        missing_cols = self.derived.keys() - df.columns
        return df.withColumns(
            {name: F.expr(self.derived[name]) for name in missing_cols}
        )

    def partitions_below(self, folder: Location, *outer_cols: str) -> list[str]:
        """List the partition paths under `folder`, with `outer_cols` as leading partition levels."""
        levels = [f"{name}=*" for name in (*outer_cols, *self.partitioning)]
        return folder.names("/".join(levels), len(levels)) if levels else [""]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition names for `df`. The number of dates bounds the result size."""
        levels = [
            f"'{name}=' || ifnull(string({name}), '{NULL_PARTITION}')"
            for name in self.partitioning
        ]
        partitions_df = self.with_derived(df).select(*self.partitioning).distinct()
        return {
            name
            for (name,) in partitions_df.select(
                F.concat_ws("/", *map(F.expr, levels))
            ).collect()
        }

    def partitions_on(self, dates: Collection[str]) -> set[str]:
        """Return all partition names for the given dates."""
        prefixes = (CURRENT, CLOSED) if self.is_history else ("",)
        return {
            f"{prefix}{self.partition_by}={day}" for prefix in prefixes for day in dates
        }

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a predicate that matches rows in the given partitions."""

        def build_date_filter(prefix: str) -> Column:
            return date_partition_filter(
                self.partition_by,
                [value_of(p) for p in partitions if p.startswith(prefix)],
            )

        if self.is_history:
            return F.when(F.col("is_current"), build_date_filter(CURRENT)).otherwise(
                build_date_filter(CLOSED)
            )
        return build_date_filter("") if self.partition_by else F.lit(bool(partitions))

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that each table partition's file count scales with its size."""
        date_col = self.partition_by
        if date_col is None:
            return df.repartition(1) if self.is_summary else df
        if self.is_summary:
            # Spark would use one task for so little data, but there are many files to write. Use
            # unix_date, as a shuffle on the plain date is optimized away after aggregating by it.
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            return df.repartition(parallelism, F.unix_date(date_col))
        # Derived columns are cheaper to recompute than to shuffle.
        pruned_df = self.with_derived(df).drop(*self.derived.keys() - {date_col})
        return pruned_df.hint("rebalance", *self.partitioning)
