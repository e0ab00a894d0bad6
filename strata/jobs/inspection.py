"""Evaluate rules per table, isolating errors so one bad table or rule does not block the rest."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.jobs.failures import JOB_ERRORS, summarize_error
from strata.session import map_concurrently

log = logging.getLogger(__name__)

Rule = TypeVar("Rule")
ReadTable = Callable[[str], DataFrame]


def evaluate_table_rules(
    spark: SparkSession,
    read_table: ReadTable,
    rules: Iterable[Rule],
    validate_rule: Callable[[Rule, StructType], str | None],
    evaluate_rules: Callable[[DataFrame, Sequence[Rule]], DataFrame],
    build_error_result: Callable[[Rule, str], dict],
) -> list[dict]:
    """Return one result record per rule, grouping by `table_name` to read each table once.

    `evaluate_rules` returns one row per rule for a single table. If `validate_rule` returns an
    error message or the table cannot be read, `build_error_result` builds the record from the
    rule and the reason.
    """
    rules_by_table = defaultdict(list)
    for rule in rules:
        rules_by_table[rule.table_name].append(rule)

    def evaluate_table(table_name: str) -> list[dict]:
        try:
            df = read_table(table_name)
            validations = [
                (rule, validate_rule(rule, df.schema))
                for rule in rules_by_table[table_name]
            ]
            valid_rules = [rule for rule, reason in validations if reason is None]
            results = (
                evaluate_rules(df, valid_rules).toArrow().to_pylist()
                if valid_rules
                else []
            )
        except JOB_ERRORS as error:
            log.error("cannot inspect %s: %s", table_name, summarize_error(error))
            return [
                build_error_result(rule, summarize_error(error))
                for rule in rules_by_table[table_name]
            ]
        return results + [
            build_error_result(rule, reason) for rule, reason in validations if reason
        ]

    return [
        record
        for records in map_concurrently(spark, evaluate_table, rules_by_table)
        for record in records
    ]
