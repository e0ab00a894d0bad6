"""Run the jobs of a warehouse. A job that finds something wrong exits with status 1."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from strata.functions.times import now
from strata.jobs import (
    api_landing,
    backfill,
    bronze,
    file_landing,
    gold,
    learning,
    monitoring,
    quality,
    quarantine,
    reports,
    silver,
    topic_landing,
    workflow,
)
from strata.jobs.failures import RunFailedError, raise_or_log_failures, make_notifier
from strata.plans import versions
from strata.session import start_session, tidy_scratch
from strata.settings import Settings, load_settings
from strata.sources.secrets import MissingSettingError, require_settings
from strata.sources.warehouse import MissingTableError, Warehouse
from strata.streaming import (
    daily,
    dedupe,
    feed_match,
    history,
    sessions,
    stuck_orders,
    windows,
)
from strata.streaming.runner import DEFAULT_TRIGGER_INTERVAL

log = logging.getLogger("strata")

_Command = Callable[[Warehouse, Settings, Namespace], None]

_HISTORY_READERS = {
    "checks": quality.results_history,
    "health": monitoring.metrics_history,
}

# Each streaming job with the Bronze tables that it follows.
_STREAMS = {
    "history": (history.maintain_history, "bronze_kafka"),
    "daily": (daily.maintain_daily, "bronze_kafka"),
    "hourly": (windows.count_hourly_updates, "bronze_kafka"),
    "reject-rate": (windows.watch_reject_rate, "bronze_kafka"),
    "dedupe": (dedupe.drop_repeats, "bronze_kafka"),
    "sessions": (sessions.maintain_sessions, "bronze_kafka"),
    "stuck-orders": (stuck_orders.watch_pending, "bronze_kafka"),
    "feed-match": (feed_match.match_feeds, "bronze_files", "bronze_kafka"),
}


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.to:
        rows.write.parquet(options.to)
    else:
        rows.show(options.rows, truncate=False)


def _run(warehouse: Warehouse, settings: Settings, _options: Namespace) -> None:
    """Set up, land, refine, publish, check and monitor."""
    report = workflow.run_all(warehouse, settings)
    print(report.health)
    raise_or_log_failures(report.failures)


def _setup(warehouse: Warehouse, _settings: Settings, _options: Namespace) -> None:
    """Declare the Bronze tables, log what they hold, and offer all tables under their names."""
    bronze.create_tables(warehouse)
    warehouse.create(*warehouse.names())
    bronze.log_metrics(warehouse, now()).show(truncate=False)


def _land_topic(warehouse: Warehouse, settings: Settings, options: Namespace) -> None:
    """Land the order topic."""
    messages = topic_landing.open_topic(warehouse.spark, settings)
    topic_landing.land_topic(warehouse, messages, options.every).awaitTermination()


def _land_topics(warehouse: Warehouse, settings: Settings, options: Namespace) -> None:
    """Land the further topics, each in its own table."""
    raise_or_log_failures(
        topic_landing.land_topics(
            warehouse, settings.topics, settings.broker, options.every
        )
    )


def _dead_letters(warehouse: Warehouse, settings: Settings, options: Namespace) -> None:
    """Set the topic's faulty messages aside."""
    messages = topic_landing.open_topic(warehouse.spark, settings)
    topic_landing.collect_dead_letters(
        warehouse, messages, options.every
    ).awaitTermination()


def _land_api(warehouse: Warehouse, settings: Settings, _options: Namespace) -> None:
    """Poll the endpoints and land their orders."""
    report = api_landing.poll_and_land(warehouse, settings.endpoints, now())
    report.endpoints().show(len(settings.endpoints), truncate=False)
    raise_or_log_failures(report.failures())


def _land_files(warehouse: Warehouse, settings: Settings, _options: Namespace) -> None:
    """Land the new files of every file source."""
    raise_or_log_failures(file_landing.land_sources(warehouse, settings.file_sources))


def _silver(warehouse: Warehouse, settings: Settings, options: Namespace) -> None:
    """Refine unread Bronze rows into the order history."""
    run = silver.reprocess if options.reprocess else silver.refine
    run(warehouse, now(), settings.silver_feeds)


def _restore(warehouse: Warehouse, _settings: Settings, options: Namespace) -> None:
    """Roll the order history back to an earlier time."""
    replaced = silver.restore(warehouse, options.moment, now())
    print(f"The state before the restore is version {replaced} of silver_orders.")


def _repair(warehouse: Warehouse, _settings: Settings, _options: Namespace) -> None:
    """Close the gaps and overlaps of the order history."""
    silver.repair(warehouse, now())


def _redrive(warehouse: Warehouse, settings: Settings, _options: Namespace) -> None:
    """Release the quarantined rows that can be repaired, and merge them into the history."""
    quarantine.redrive(warehouse)
    silver.replay_released(warehouse, now(), settings.silver_feeds)


def _backfill(warehouse: Warehouse, _settings: Settings, _options: Namespace) -> None:
    """Build a history with every change of every order from all of Bronze."""
    backfill.rebuild_history(warehouse, warehouse.read("bronze_kafka"))


def _sort_out(warehouse: Warehouse, _settings: Settings, _options: Namespace) -> None:
    """Write the topic's valid and rejected rows as two tables."""
    bronze.sort_out(warehouse)


def _compact(warehouse: Warehouse, _settings: Settings, _options: Namespace) -> None:
    """Rewrite small files into large ones, and the topic and API feeds without their repeats."""
    bronze.compact_topic(warehouse, (now() - bronze.MAX_LOAD_DURATION).date())
    bronze.compact_api(warehouse)
    bronze.compact_appends(warehouse)


def _gold(warehouse: Warehouse, settings: Settings, options: Namespace) -> None:
    """Publish the Gold tables and the BI views."""
    if options.since:
        published = gold.refresh(warehouse, options.since, now())
    else:
        published = gold.publish(warehouse, now())
    gold.control_totals(published).show(truncate=False)


def _check(warehouse: Warehouse, settings: Settings, _options: Namespace) -> None:
    """Run the quality gate."""
    report = quality.run_checks(
        warehouse, settings.checks, now(), make_notifier(settings.alert_webhook)
    )
    report.results.show(len(settings.checks), truncate=False)
    raise_or_log_failures(report.failures)


def _monitor(warehouse: Warehouse, settings: Settings, _options: Namespace) -> None:
    """Report on freshness and lag."""
    print(
        monitoring.monitor(
            warehouse, settings, now(), make_notifier(settings.alert_webhook)
        )
    )


def _history(warehouse: Warehouse, _settings: Settings, options: Namespace) -> None:
    """Show the stored check results or health metrics, newest first."""
    _write_or_show(_HISTORY_READERS[options.name](warehouse), options)


def _stream(warehouse: Warehouse, settings: Settings, options: Namespace) -> None:
    """Run one of the streaming jobs over Bronze."""
    job, *tables = _STREAMS[options.name]
    if job is windows.watch_reject_rate:
        job = partial(job, notify=make_notifier(settings.alert_webhook))
    streams = [warehouse.table(name).stream() for name in tables]
    job(warehouse, *streams, every=options.every).awaitTermination()


def _overdue(warehouse: Warehouse, _settings: Settings, options: Namespace) -> None:
    """List the orders that the stream stuck-orders has found pending for too long."""
    _write_or_show(stuck_orders.find_overdue_orders(warehouse), options)


def _report(warehouse: Warehouse, _settings: Settings, options: Namespace) -> None:
    """Run one of the reports."""
    _write_or_show(reports.REPORTS[options.name](warehouse), options)


def _as_of(warehouse: Warehouse, _settings: Settings, options: Namespace) -> None:
    """Show every order as Silver knew it at a past moment."""
    _write_or_show(
        versions.as_of(warehouse.read("silver_orders"), options.moment), options
    )


def _restated(warehouse: Warehouse, _settings: Settings, options: Namespace) -> None:
    """Show the days whose revenue has changed since a closing."""
    _write_or_show(
        versions.restatements(warehouse.read("silver_orders"), options.moment), options
    )


def _learn(warehouse: Warehouse, _settings: Settings, options: Namespace) -> None:
    """Train a model on the orders before a day, and publish what it predicts."""
    match options.name:
        case "segments":
            learning.train_customer_segments(warehouse, options.day - timedelta(1))
        case "churn":
            learning.score_churn(warehouse, options.day, timedelta(31), now())
        case "failure-risk":
            learning.score_failure_risk(warehouse, options.day, now())
        case "forecast":
            learning.forecast_volume(
                warehouse, options.day - timedelta(364), options.day, now()
            )


def _sql(warehouse: Warehouse, _settings: Settings, options: Namespace) -> None:
    """Run a SQL query over the tables and views."""
    warehouse.register()
    if set(gold.TABLES) <= set(warehouse.names()):
        gold.register_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.query), options)


def _unused(warehouse: Warehouse, _settings: Settings, _options: Namespace) -> None:
    """List the folders whose rows have been replaced or compacted."""
    for path in warehouse.unused_paths():
        print(path)


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_parent_parsers() -> tuple[ArgumentParser, ArgumentParser, ArgumentParser]:
    """The options of commands that stream, that deliver rows, and that look at a past moment."""
    streams, delivers, looks_back = (ArgumentParser(add_help=False) for _ in range(3))
    streams.add_argument(
        "--every",
        nargs="?",
        const=DEFAULT_TRIGGER_INTERVAL,
        type=lambda seconds: timedelta(seconds=float(seconds)),
        metavar="SECONDS",
        help=f"stay on and look for new rows at this interval (default {DEFAULT_TRIGGER_INTERVAL.seconds})",
    )
    delivers.add_argument("--rows", type=int, default=50, help="how many rows to show")
    delivers.add_argument(
        "--to", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    looks_back.add_argument("moment", type=_instant, help="ISO 8601, UTC by default")
    return streams, delivers, looks_back


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="strata", description=__doc__)
    parser.add_argument(
        "--settings", required=True, help="the TOML file of this deployment"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    streams, delivers, looks_back = _build_parent_parsers()

    def command(job: _Command, *shared: ArgumentParser) -> ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        return added

    command(_run)
    command(_setup)
    command(_land_topic, streams)
    command(_land_topics, streams)
    command(_dead_letters, streams)
    command(_land_api)
    command(_land_files)
    command(_silver).add_argument(
        "--reprocess", action="store_true", help="drop the marks first"
    )
    command(_gold).add_argument(
        "--since", type=_instant, help="recompute only later changes"
    )
    command(_check)
    command(_monitor)
    command(_stream, streams).add_argument("name", choices=_STREAMS)
    learn = command(_learn)
    learn.add_argument(
        "name", choices=("segments", "churn", "failure-risk", "forecast")
    )
    learn.add_argument(
        "day", type=date.fromisoformat, help="the first day not to learn from"
    )

    command(_report, delivers).add_argument("name", choices=reports.REPORTS)
    command(_history, delivers).add_argument("name", choices=_HISTORY_READERS)
    command(_sql, delivers).add_argument("query")
    command(_overdue, delivers)
    command(_as_of, delivers, looks_back)
    command(_restated, delivers, looks_back)

    command(_restore, looks_back)
    for job in (_repair, _redrive, _backfill, _sort_out, _compact, _unused):
        command(job)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = load_settings(options.settings)
    try:
        require_settings({"warehouse": settings.warehouse})
        spark = start_session()
        with tidy_scratch(spark):
            warehouse = Warehouse(spark, settings.warehouse, naming=settings.naming)
            options.job(warehouse, settings, options)
    except (RunFailedError, MissingSettingError, MissingTableError) as failure:
        log.error("%s", failure)
        return 1
    return 0
