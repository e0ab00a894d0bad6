"""Skew-aware ordered windows that spread a hot key across multiple tasks.

Regular keys use a plain window. Hot keys are split into consecutive slices. Each slice is windowed
independently, then combined with values carried over from the other slices through a summary with
one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.operators.skew import hot_key_condition
from strata.operators.union import union_all
from strata.session import materialize

_SLICE = "_slice"
_SLICE_NO = "_slice_no"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over the rows of a key that can be evaluated slice by slice.

    `gather` evaluates it over a window, `summarize` aggregates a slice to the single value that
    other slices need, and `combine` merges the slice-local result with the carried-over value.
    """

    value: Column
    gather: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column) -> WindowFunction:
    """Return the last non-null `value` among the preceding rows."""
    return WindowFunction(
        value,
        lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda column, sort_key: F.max_by(column, F.when(column.isNotNull(), sort_key)),
        F.coalesce,
    )


def following(value: Column) -> WindowFunction:
    """Return the `value` of the next row. `value` must never be null."""
    return WindowFunction(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def sum_before(value: Column) -> WindowFunction:
    """Return the sum of `value` over the preceding rows, or 0 for the first row."""
    return WindowFunction(
        value,
        lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda column, _: F.sum(column),
        lambda local, carried: local + carried,
    )


def sum_over_key(value: Column) -> WindowFunction:
    """Return the sum of `value` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowFunction(
        value,
        lambda column, window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda column, _: F.sum(column),
        lambda _local, carried: carried,
    )


def max_before(value: Column) -> WindowFunction:
    """Return the maximum `value` among the preceding rows."""
    return WindowFunction(
        value,
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def _with_slice(df: DataFrame, keys: Sequence[str], slice_no: Column) -> DataFrame:
    return df.withColumn(_SLICE, F.struct(*keys, slice_no.alias(_SLICE_NO)))


def _slice_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them stable across both reads.
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(_with_slice(partitioned_df, keys, F.spark_partition_id()))


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted ascending by `order`, which must be unique per key."""

    parts: tuple[DataFrame, ...]
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def per_key(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Timeline:
        """Build one timeline per key, slicing only the hot keys.

        `condense` is an aggregation that returns one row per key and `order`. For regular keys it
        shares the window's shuffle; hot keys are aggregated before they are sliced.
        """
        is_hot = hot_key_condition(df, keys)
        regular_df = df if is_hot is None else df.where(~is_hot)
        parts = [condense(regular_df.repartition(*keys)) if condense else regular_df]
        if is_hot is not None:
            hot_df = condense(df.where(is_hot)) if condense else df.where(is_hot)
            parts.append(_slice_by_range(hot_df, keys, order))
        return cls(tuple(parts), keys, order)

    @classmethod
    def of_few_keys(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Build timelines treating every key as hot. Empty `keys` gives one global ordering."""
        return cls((_slice_by_range(df, keys, order),), keys, order)

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_no: Column
    ) -> Timeline:
        """Slice by `slice_no`, which must be non-decreasing in `order`. Triggers no Spark job."""
        return cls((_with_slice(df, keys, slice_no),), keys, order)

    def look(self, **functions: WindowFunction) -> Timeline:
        """Add one column per window function, named after its keyword."""
        return replace(
            self, parts=tuple(self._look(part, functions) for part in self.parts)
        )

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Subsequent window functions see only the remaining rows."""
        return replace(self, parts=tuple(part.where(condition) for part in self.parts))

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        return union_all(part.drop(_SLICE) for part in self.parts)

    def _look(
        self, part: DataFrame, functions: Mapping[str, WindowFunction]
    ) -> DataFrame:
        is_sliced = _SLICE in part.columns
        window = Window.partitionBy(*([_SLICE] if is_sliced else self.keys)).orderBy(
            *self.order
        )
        windowed_df = part.withColumns(
            {name: fn.gather(fn.value, window) for name, fn in functions.items()}
        )
        if not is_sliced:
            return windowed_df
        combined = {
            name: fn.combine(F.col(name), F.col("_carried")[name])
            for name, fn in functions.items()
        }
        return (
            windowed_df.join(self._carried(part, functions), _SLICE)
            .withColumns(combined)
            .drop("_carried")
        )

    def _carried(
        self, part: DataFrame, functions: Mapping[str, WindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_df = part.groupBy(_SLICE).agg(
            *(
                fn.summarize(fn.value, sort_key).alias(name)
                for name, fn in functions.items()
            )
        )
        slice_id = F.col(_SLICE)
        summary_window = Window.partitionBy(
            *(slice_id[key] for key in self.keys)
        ).orderBy(slice_id[_SLICE_NO])
        carried = [
            fn.gather(F.col(name), summary_window).alias(name)
            for name, fn in functions.items()
        ]
        return summary_df.select(_SLICE, F.struct(*carried).alias("_carried"))
