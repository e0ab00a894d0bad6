"""Row validation against an ordered set of named rules.

A rule is a predicate that is true when a row violates it. A single expression classifies each row,
so every row is either valid or rejected, and none is dropped.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


class ValidationResult(NamedTuple):
    """Valid and rejected rows. Each input row appears in exactly one of the two."""

    valid: DataFrame
    rejected: DataFrame


def _violation_columns(rules: Rules) -> list[Column]:
    return [F.when(is_violated, name) for name, is_violated in rules.items()]


def first_violation(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null for a valid row."""
    return F.coalesce(*_violation_columns(rules))


def all_violations(rules: Rules) -> Column:
    """Return the names of all rules a row violates, in rule order."""
    return F.array_compact(F.array(*_violation_columns(rules)))


def split(df: DataFrame, rules: Rules) -> ValidationResult:
    """Split `df` into valid and rejected rows, adding `error_message` to the rejected rows."""
    violation = first_violation(rules)
    rejected_df = df.where(violation.isNotNull()).withColumn("error_message", violation)
    return ValidationResult(df.where(violation.isNull()), rejected_df)
