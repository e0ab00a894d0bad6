"""Data quality gate: run all checks, store results and send alerts before reporting failures."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.jobs.failures import Alert, Notify, log_alert
from strata.jobs.inspection import ReadTable, evaluate_table_rules
from strata.operators.checks import CHECK_KINDS, Check, evaluate_checks, obstacle
from strata.session import create_small_df
from strata.sources.warehouse import Warehouse, batch_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """The stored `results` of one run and a message for each failed check."""

    results: DataFrame
    failures: list[str]


def _build_error_result(check: Check, reason: str) -> dict:
    identifiers = {
        "rule_id": check.rule_id,
        "table_name": check.table_name,
        "check_name": check.name,
    }
    return identifiers | {"passed": False, "message": reason}


def _filter_supported_checks(checks: Iterable[Check]) -> Iterable[Check]:
    for check in checks:
        if check.check_kind in CHECK_KINDS:
            yield check
        else:
            log.warning(
                "rule %s is skipped: unknown kind %r", check.rule_id, check.check_kind
            )


def run_checks(
    warehouse: Warehouse,
    checks: Iterable[Check],
    run_time: datetime,
    notify: Notify = log_alert,
    read: ReadTable | None = None,
) -> QualityReport:
    """Evaluate all checks and append their results to `quality_results`.

    Tables are read from the warehouse unless a custom `read` function is provided.
    """
    records = evaluate_table_rules(
        warehouse.spark,
        read or warehouse.read,
        _filter_supported_checks(checks),
        obstacle,
        lambda df, table_checks: evaluate_checks(df, table_checks, run_time),
        _build_error_result,
    )
    table = warehouse.table("quality_results")
    results_df = create_small_df(warehouse.spark, records, table.schema())
    table.append(
        results_df.withColumn("checked_at", F.lit(run_time)), batch_name(run_time)
    )

    failures = [
        "check {check_name} failed on {table_name}: {message}".format(**record)
        for record in records
        if not record["passed"]
    ]
    for failure in failures:
        notify(Alert("CRITICAL", failure))
    return QualityReport(table.read_batch(batch_name(run_time)), failures)


def results_history(warehouse: Warehouse) -> DataFrame:
    """Return all stored check results, newest first."""
    return warehouse.read("quality_results").orderBy(F.desc("checked_at"), "rule_id")
