"""Declarative data quality checks. All checks on a table are evaluated in one aggregation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from strata.functions.names import quoted_col
from strata.functions.times import whole_seconds_between

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# Default thresholds for checks that do not set their own.
DEFAULT_NULL_SHARE = 0.0
DEFAULT_MAX_AGE_HOURS = 24.0


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. Each check kind reads only its own settings."""

    rule_id: int
    table_name: str
    check_kind: str
    column_name: str
    current_only: bool | None = None
    threshold: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    max_age_hours: float | None = None

    @property
    def name(self) -> str:
        """The label under which results are stored."""
        return f"{self.check_kind}:{self.column_name}"


class _Metric(NamedTuple):
    """The aggregate expressions for one check and a description of its metric."""

    measured: Column
    passed: Column
    meaning: str


def _not_null(check: Check, value: Column, rows: Column, _now: datetime) -> _Metric:
    limit = DEFAULT_NULL_SHARE if check.threshold is None else check.threshold
    null_rate = F.try_divide(rows - F.count(value), rows)
    return _Metric(
        null_rate, null_rate <= limit, f"share of nulls, allowed up to {limit}"
    )


def _unique(_check: Check, value: Column, rows: Column, _now: datetime) -> _Metric:
    distinct_count = F.count_distinct(value)
    return _Metric(
        distinct_count, distinct_count == rows, "distinct values, expected one per row"
    )


def _range(check: Check, value: Column, _rows: Column, _now: datetime) -> _Metric:
    low = float("-inf") if check.min_value is None else check.min_value
    high = float("inf") if check.max_value is None else check.max_value
    non_nan_value = F.when(~F.isnan(value), value)
    violation_count = F.sum((~non_nan_value.between(low, high)).cast("int"))
    return _Metric(
        violation_count, violation_count == 0, f"values outside {low} to {high}"
    )


def _freshness(check: Check, value: Column, _rows: Column, now: datetime) -> _Metric:
    limit = (
        DEFAULT_MAX_AGE_HOURS if check.max_age_hours is None else check.max_age_hours
    )
    hours = whole_seconds_between(F.max(value), F.lit(now)) / 3600
    return _Metric(
        hours, hours <= limit, f"hours since the newest value, allowed up to {limit}"
    )


class _CheckKind(NamedTuple):
    gauge: Callable[[Check, Column, Column, datetime], _Metric]
    column_types: tuple[type, ...]


CHECK_KINDS = {
    "not_null": _CheckKind(_not_null, (DataType,)),
    "unique": _CheckKind(_unique, (AtomicType,)),
    "range": _CheckKind(_range, (NumericType,)),
    "freshness": _CheckKind(_freshness, TIME_TYPES),
}


def obstacle(check: Check, schema: StructType) -> str | None:
    """Return the reason `check` is incompatible with `schema`, or None if it can run."""
    if check.column_name not in schema.names:
        return f"there is no column {check.column_name}"
    column_type = schema[check.column_name].dataType
    if not isinstance(column_type, CHECK_KINDS[check.check_kind].column_types):
        return f"a {check.check_kind} check does not suit type {column_type.simpleString()}"
    if check.current_only and "is_current" not in schema.names:
        return "the table has no current and closed versions"
    return None


def _result_struct(check: Check, now: datetime) -> Column:
    in_scope = F.col("is_current") if check.current_only else F.lit(True)
    value = F.when(in_scope, quoted_col(check.column_name))
    row_count = F.count_if(in_scope)
    metric = CHECK_KINDS[check.check_kind].gauge(check, value, row_count, now)
    measured = F.when(row_count > 0, metric.measured.cast("double"))
    message = F.concat(F.lit(f"{metric.meaning}: "), measured.cast("string"))
    return F.struct(
        F.lit(check.rule_id).cast("bigint").alias("rule_id"),
        F.lit(check.table_name).alias("table_name"),
        F.lit(check.name).alias("check_name"),
        row_count.alias("row_count"),
        measured.alias("measured"),
        (measured.isNotNull() & metric.passed).alias("passed"),
        F.coalesce(message, F.lit("there is nothing to measure")).alias("message"),
    )


def evaluate_checks(
    rows: DataFrame, checks: Sequence[Check], now: datetime
) -> DataFrame:
    """Return one result row per check from a single scan. A check with no data to measure fails."""
    if all(check.current_only for check in checks):
        # An explicit filter is needed for the scan to skip the files of closed versions.
        rows = rows.where("is_current")
    results = F.array(*(_result_struct(check, now) for check in checks))
    return rows.agg(results.alias("results")).select(F.inline("results"))
