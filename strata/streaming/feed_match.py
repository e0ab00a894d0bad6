"""Streaming reconciliation of the file feed against the topic feed.

A stream-stream join would produce every pair of an order's rows and delay unmatched rows until the
watermark passes. Instead, this job records when each feed observed an order and recomputes only the
matches a batch can affect, based on its order keys and ingestion times.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.jobs.writes import apply_diff
from strata.operators.nearby import aggregate_nearby_events
from strata.operators.skew import lookup_join
from strata.plans import orders
from strata.plans.feeds import union_feed_orders
from strata.sources.tables import AppendTable, VersionedTable
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream

MATCH_TOLERANCE = timedelta(hours=24)


def matches(observations: DataFrame, distance: timedelta) -> DataFrame:
    """For each file feed observation, count the same order's topic rows within `distance`."""
    time_col = "ingestion_time"
    file_events = (
        observations.where(F.col("file_rows") > 0)
        .select(*orders.KEY, time_col)
        .distinct()
    )
    topic_events = observations.where(F.col("topic_rows") > 0)
    matched = aggregate_nearby_events(
        file_events, topic_events, orders.KEY, time_col, "topic_rows", distance
    )
    return matched.withColumnRenamed(time_col, "file_time")


def _recount_matches(
    matches_table: VersionedTable,
    observations_table: AppendTable,
    batch_name: str,
    distance: timedelta,
) -> None:
    """Recompute matches for a batch's orders, starting from the earliest date it can affect."""
    batch_df = observations_table.read_batch(batch_name)
    time_col = F.col("ingestion_time")
    (start_date,) = batch_df.agg(
        (F.min(time_col) - F.lit(distance)).cast("date")
    ).first()
    if start_date is None:
        return
    start_time = F.lit(start_date).cast("timestamp")
    batch_keys = batch_df.select(*orders.KEY).distinct()
    key_cols = list(orders.KEY)
    recent = observations_table.read(
        from_day=start_date - timedelta(math.ceil(distance / timedelta(1)))
    )
    observations = lookup_join(
        recent.where(time_col >= start_time - F.lit(distance)),
        batch_keys,
        key_cols,
        "left_semi",
    )
    existing = (
        matches_table.read()
        .where(F.col("file_date") >= start_date)
        .join(batch_keys, key_cols, "semi")
    )
    recomputed = matches(observations, distance).where(F.col("file_time") >= start_time)
    apply_diff(
        matches_table, existing, recomputed, [*key_cols, "file_time"], batch_name
    )


def match_feeds(
    warehouse: Warehouse,
    file_rows: DataFrame,
    topic_rows: DataFrame,
    every: timedelta | None = None,
    distance: timedelta = MATCH_TOLERANCE,
) -> StreamingQuery:
    """Incrementally update `feed_matches`, regardless of which feed delivers an order first."""
    observations_table = warehouse.table("feed_sightings")
    matches_table = warehouse.table("feed_matches")
    matches_table.create()
    combined = orders.with_clean_ids(
        union_feed_orders({"file": file_rows, "topic": topic_rows})
    )
    keyed = combined.where((F.col("order_id") != "") & F.col("user_id").isNotNull())

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts = [
            F.count_if(batch_df.feed == feed).alias(f"{feed}_rows")
            for feed in ("file", "topic")
        ]
        observations = batch_df.groupBy(*orders.KEY, "ingestion_time").agg(*counts)
        observations_table.append(observations, batch_name, many_days=True)
        if matches_table.is_blank():
            matches_table.replace(
                matches(observations_table.read(), distance), batch_name
            )
        else:
            _recount_matches(matches_table, observations_table, batch_name, distance)

    stream = keyed.select(
        F.col("table_name").alias("feed"), *orders.KEY, "ingestion_time"
    )
    return run_stream(warehouse, "feed_matches", stream, process_batch, every)
