"""Ingest Kafka order topics into Bronze with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.times import now
from strata.jobs.failures import run_steps_concurrently
from strata.operators.skew import repartition_small_scan
from strata.plans.lineage import with_lineage
from strata.plans.messages import dead_letters, sent_orders
from strata.settings import Settings
from strata.sources.broker import Broker, Topic
from strata.sources.catalog import APPEND_TABLES
from strata.sources.secrets import require_settings
from strata.sources.streams import parquet_stream
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream

MAIN_TOPIC = Topic("orders", "bronze_kafka", stream="land_topic")


def recorded_topic(spark: SparkSession, path: str) -> DataFrame:
    """Stream recorded messages from Parquet files with the `topic_messages` schema."""
    static_df = spark.read.schema(APPEND_TABLES["topic_messages"].columns).parquet(path)
    return repartition_small_scan(
        parquet_stream(spark, path, static_df.schema), static_df
    )


def open_topic(spark: SparkSession, settings: Settings) -> DataFrame:
    """Stream the configured broker's topic, or its recording if no broker is configured."""
    if settings.broker is not None:
        return settings.broker.messages(spark)
    require_settings({"broker or recorded_topic": settings.recorded_topic})
    return recorded_topic(spark, settings.recorded_topic)


def land_topic(
    warehouse: Warehouse,
    messages_df: DataFrame,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = now,
    load_id: str | None = None,
    topic: Topic = MAIN_TOPIC,
) -> StreamingQuery:
    """Append every new message to the topic's table, even if its payload is malformed.

    Drains the topic and stops, unless `every` sets a trigger interval. `load_id` labels a replay.
    """
    bronze_table = warehouse.table(topic.table, like="bronze_topics")
    bronze_table.create()
    orders_df = sent_orders(messages_df)
    if "topic" in bronze_table.schema().names:
        orders_df = orders_df.withColumn("topic", F.lit(topic.name))

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not bronze_table.holds(batch_id):
            bronze_table.append(
                with_lineage(batch_df, "kafka", clock(), load_id), batch_id
            )

    return run_stream(warehouse, topic.stream, orders_df, write_batch, every)


def land_topics(
    warehouse: Warehouse,
    topics: Sequence[Topic],
    broker: Broker | None = None,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = now,
    load_id: str | None = None,
) -> list[str]:
    """Ingest topics concurrently from separate checkpoints. Return an error per failed topic."""
    for names in (
        {topic.table for topic in topics},
        {topic.stream for topic in topics},
    ):
        if len(names) < len(topics):
            raise ValueError("each topic needs a table and a stream name of its own")

    def start_stream(label: str, topic: Topic) -> None:
        if topic.recorded or broker is None:
            require_settings({f"broker or a recording of {topic.name}": topic.recorded})
            messages_df = recorded_topic(warehouse.spark, topic.recorded)
        else:
            messages_df = replace(broker, topic=topic.name).messages(warehouse.spark)
        query = land_topic(warehouse, messages_df, every, clock, load_id, topic)
        await_steps[label] = query.awaitTermination

    # Start all streams before awaiting any of them.
    await_steps: dict[str, Callable[[], object]] = {}
    topics_by_label = {
        f"topic {topic.name} into {topic.table}": topic for topic in topics
    }
    start_steps = {
        label: partial(start_stream, label, topic)
        for label, topic in topics_by_label.items()
    }
    return run_steps_concurrently(
        warehouse.spark, start_steps
    ) + run_steps_concurrently(warehouse.spark, await_steps)


def collect_dead_letters(
    warehouse: Warehouse, messages_df: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Append malformed messages to `dead_letters`, preserving their raw bytes.

    Runs as a separate stream so that its stricter parsing never blocks ingestion.
    """
    table = warehouse.table("dead_letters")
    table.create()
    return run_stream(
        warehouse, "dead_letters", dead_letters(messages_df), table.append, every
    )
