"""Job failure handling: send alerts and report failed runs to the scheduler."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from http.client import HTTPException
from typing import NamedTuple
from urllib.request import Request, urlopen

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from strata.session import map_concurrently
from strata.sources.secrets import is_set
from strata.sources.warehouse import MissingTableError

log = logging.getLogger(__name__)

# Errors that can be isolated to one table or source, so the others can still be processed.
JOB_ERRORS = (MissingTableError, PySparkException, Py4JJavaError, OSError, ValueError)

_WEBHOOK_TIMEOUT_SECONDS = 10


class RunFailedError(RuntimeError):
    """Raised when a job completed and stored its results but detected failures."""


class Alert(NamedTuple):
    """A notification with a severity of INFO, WARNING or CRITICAL."""

    severity: str
    text: str

    def __str__(self) -> str:
        return f"[{self.severity}] {self.text}"


Notify = Callable[[Alert], None]


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting the stack trace Spark appends."""
    return str(error).strip().partition("\n")[0]


def run_steps_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], object]]
) -> list[str]:
    """Run named steps concurrently, isolating failures, and return one message per failed step."""

    def run_step(name: str) -> str | None:
        try:
            steps[name]()
        except JOB_ERRORS as error:
            log.error("%s failed: %s", name, error)
            return f"{name}: {summarize_error(error)}"
        return None

    return [failure for failure in map_concurrently(spark, run_step, steps) if failure]


def raise_or_log_failures(failures: Sequence[str], strict: bool = True) -> None:
    """Raise `RunFailedError` if there are `failures`, or only log them if `strict` is False."""
    if failures and strict:
        raise RunFailedError("; ".join(failures))
    if failures:
        log.error("the run failed: %s", "; ".join(failures))


def log_alert(alert: Alert) -> None:
    """Write an alert to the log."""
    log.warning("%s", alert)


def make_notifier(webhook_url: str | None) -> Notify:
    """Return a notifier that logs each alert and posts it to the webhook, if one is set.

    A failed delivery never fails the job.
    """

    def notify(alert: Alert) -> None:
        log_alert(alert)
        payload = json.dumps({"text": str(alert)}).encode()
        try:
            request = Request(
                webhook_url, payload, {"Content-Type": "application/json"}
            )
            urlopen(request, timeout=_WEBHOOK_TIMEOUT_SECONDS).close()
        except (OSError, HTTPException, ValueError) as error:
            # Log only the error type: the message would leak the secret webhook URL.
            log.error("alert was not delivered: %s", type(error).__name__)

    return notify if is_set(webhook_url) else log_alert
