"""Streaming deduplication of events that are produced or ingested more than once.

Duplicates can arrive arbitrarily far apart, so `dropDuplicates` would have to keep a copy of every
event in the state store indefinitely. This job deduplicates against the output table instead.
Duplicates share a sent date, so each batch lists and reads only its own date partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.times import strict_date
from strata.operators.latest import earliest_per_key
from strata.plans.orders import OFFSET_PRECEDENCE
from strata.session import cached
from strata.sources.catalog import ORDER_COLUMNS
from strata.sources.days import collect_partition_dates
from strata.sources.tables import AppendTable
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream

_EVENT_COLUMNS = (*ORDER_COLUMNS, "produced_at")
_DATE_COLUMNS = ("produced_at", "order_date")


def unseen_events(events: DataFrame, table: AppendTable) -> DataFrame:
    """Return the `events` not in `table`. Both are deduplicated, so the join has no hot keys."""
    # A struct join key is null-safe: null equals null and NaN equals NaN.
    join_key = F.struct(*_EVENT_COLUMNS).alias("event")
    dates = collect_partition_dates(events, "sent_date")
    existing = table.read_days(lambda day: day in dates)
    return (
        events.select("*", join_key)
        .join(existing.select(join_key), "event", "anti")
        .drop("event")
    )


def drop_repeats(
    warehouse: Warehouse, topic_rows: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate the stream and append new events to `distinct_events`."""
    table = warehouse.table("distinct_events")
    table.create()
    sent_date = F.coalesce(
        *(strict_date(F.left(name, F.lit(10))) for name in _DATE_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        events = earliest_per_key(
            batch_df, _EVENT_COLUMNS, OFFSET_PRECEDENCE
        ).withColumn("sent_date", sent_date)
        with cached(events):
            table.append(unseen_events(events, table), batch_name, many_days=True)

    stream = topic_rows.select(*_EVENT_COLUMNS, *OFFSET_PRECEDENCE)
    return run_stream(warehouse, "distinct_events", stream, process_batch, every)
