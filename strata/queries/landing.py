"""Bronze ingestion queries for Kafka messages, API responses and order files."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import now, utc
from strata.jobs import api_landing, file_landing, topic_landing
from strata.jobs.failures import raise_or_log_failures
from strata.jobs.widening import get_added_columns
from strata.operators.skew import repartition_small_scan
from strata.operators.union import union_all, union_labelled
from strata.plans import file_copies, file_schema, messages, polls
from strata.plans.messages import OFFSET_KEY
from strata.plans.sent_columns import ORDER_FIELDS, column_usage
from strata.queries.snapshot import Snapshot
from strata.session import map_concurrently, scratch_path
from strata.sources.archive import archived_path, deliver_files
from strata.sources.broker import Broker, Topic
from strata.sources.catalog import ORDER_COLUMNS
from strata.sources.endpoints import Endpoint
from strata.sources.streams import FileSource
from strata.sources.tables import AppendTable
from strata.sources.warehouse import batch_name

_TOPIC_RESTART = utc(2025, 4, 11)
_API_RESTART = utc(2025, 4, 11)
_FILES_RESTART = utc(2025, 4, 13)

# Folders are relative to the landing folder.
FILE_SOURCES = (
    FileSource("csv", "csv", "bronze_files"),
    FileSource("json", "json", "bronze_json_files"),
)


def _recorded_topic(snapshot: Snapshot) -> DataFrame:
    return topic_landing.recorded_topic(snapshot.spark, snapshot.path("topic_messages"))


def land_topic_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the recorded topic into Bronze as one raw row per message, with lineage columns."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    topic_landing.land_topic(warehouse, _recorded_topic(snapshot))
    lineage_cols = (
        "source_system",
        "load_id",
        "ingestion_time",
        "ingestion_date",
        "processing_time",
    )
    return warehouse.read("bronze_kafka").select(
        *OFFSET_KEY, *ORDER_COLUMNS, "produced_at", *lineage_cols
    )


def _landed_offsets(bronze_df: DataFrame, *group_cols: str) -> DataFrame:
    return bronze_df.groupBy(*group_cols, "kafka_partition").agg(
        F.count("*").alias("row_count"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count("order_id").alias("with_order_id"),
    )


def land_topic_restart(
    spark: SparkSession, folder: str, *, restart_time: datetime = _TOPIC_RESTART
) -> DataFrame:
    """Run topic ingestion three times as messages arrive, and count the rows ingested per run.

    The first run reads messages before `restart_time`, the second reads the rest, and the third
    has no new input.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    topic_path = scratch_path(spark, "topic")
    before_restart = F.col("broker_time") < restart_time
    for run_no, batch_filter in enumerate([before_restart, ~before_restart, None], 1):
        if batch_filter is not None:
            snapshot.table("topic_messages").where(batch_filter).write.parquet(
                topic_path, mode="append"
            )
        stream_df = topic_landing.recorded_topic(spark, topic_path)
        topic_landing.land_topic(warehouse, stream_df, load_id=str(run_no))
    bronze_df = warehouse.read("bronze_kafka").withColumn(
        "run_no", F.col("load_id").cast("int")
    )
    return _landed_offsets(bronze_df, "run_no")


def land_many_topics(
    spark: SparkSession, folder: str, *, restart_time: datetime = _TOPIC_RESTART
) -> DataFrame:
    """Ingest two topics into separate tables, adding the second topic on the second run.

    Even partitions of the recording form the `east` topic, and odd partitions form `west`.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    messages_df = snapshot.table("topic_messages")
    east, west = (
        Topic(name, f"bronze_{name}", recorded=scratch_path(spark, name))
        for name in ("east", "west")
    )
    before_restart = F.col("broker_time") < restart_time
    is_even = F.col("kafka_partition") % 2 == 0
    for run_no, (batch_filter, topics) in enumerate(
        [(before_restart, [east]), (~before_restart, [east, west])], 1
    ):
        for topic, partition_filter in ((east, is_even), (west, ~is_even)):
            messages_df.where(batch_filter & partition_filter).write.parquet(
                topic.recorded, mode="append"
            )
        raise_or_log_failures(
            topic_landing.land_topics(warehouse, topics, load_id=str(run_no))
        )
    bronze_df = union_labelled(
        {topic.table: warehouse.read(topic.table) for topic in (east, west)}
    )
    run_no = F.col("load_id").cast("int").alias("run_no")
    return bronze_df.select(
        "table_name", *OFFSET_KEY, "topic", run_no, *ORDER_COLUMNS, "produced_at"
    )


def land_live_topic(
    spark: SparkSession, folder: str, *, broker: Broker | None = None
) -> DataFrame:
    """Run streaming ingestion until it catches up, and return offset statistics per partition.

    Reads from `broker` if given (credentials are required), otherwise from the recorded topic.
    `skipped_offsets` counts the offsets that were no longer available to read.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    stream_df = broker.messages(spark) if broker else _recorded_topic(snapshot)
    query = topic_landing.land_topic(warehouse, stream_df, every=timedelta(0))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    offset_span = F.col("last_offset") - F.col("first_offset") + 1
    offsets_df = _landed_offsets(warehouse.read("bronze_kafka"))
    return offsets_df.withColumn("skipped_offsets", offset_span - F.col("row_count"))


def topic_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write messages that would parse to nulls to the dead-letter table, with their raw payload."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    topic_landing.collect_dead_letters(warehouse, _recorded_topic(snapshot))
    dead_letters_df = warehouse.read("dead_letters")
    return dead_letters_df.withColumn("payload_bytes", F.length("payload")).drop(
        "payload"
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fields and JSON types sent by producers with the declared payload schema."""
    return messages.schema_drift(
        repartition_small_scan(Snapshot(spark, folder).table("topic_messages"))
    )


def topic_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return consumer lag per partition: the number of messages not yet ingested into Bronze."""
    snapshot = Snapshot(spark, folder)
    return messages.backlog(
        snapshot.table("topic_messages"), snapshot.table("bronze_kafka")
    )


def land_api_orders(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Ingest orders from all successful API responses, and log endpoints with failed polls."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    report = api_landing.land_responses(warehouse, snapshot.responses(), now())
    raise_or_log_failures(report.failures(), strict)
    lineage_cols = ("api_source", "api_fetched_at", "load_id", "source_system")
    return warehouse.read("bronze_api").select(
        "poll_id",
        "record_no",
        *ORDER_COLUMNS,
        *lineage_cols,
        "ingestion_time",
        "ingestion_date",
    )


def _typed_usage(table: AppendTable, *group_cols: str) -> DataFrame:
    columns = {"amount": ORDER_FIELDS["amount"], **get_added_columns(table)}
    return column_usage(table.read(), columns, *group_cols)


def land_api_typed_fields(
    spark: SparkSession, folder: str, *, restart_time: datetime = _API_RESTART
) -> DataFrame:
    """Ingest each endpoint into its own table in two runs, adding a typed column per new field.

    Returns the number of populated, rescued and missing values per endpoint and column.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    responses_df = snapshot.responses()
    endpoint_rows = (
        snapshot.table("api_responses").select("endpoint").distinct().collect()
    )
    endpoints = [Endpoint(name, url="", typed_fields=True) for (name,) in endpoint_rows]
    before_restart = F.col("fetched_at") < restart_time
    for batch_filter in (before_restart, ~before_restart):
        run_time = now()
        warehouse.table("api_responses").append(
            responses_df.where(batch_filter), batch_name(run_time)
        )
        raise_or_log_failures(
            api_landing.land_pending_responses(
                warehouse, endpoints, run_time
            ).failures(),
            strict=False,
        )

    tables = {endpoint.name: endpoint.table for endpoint in endpoints} or {
        "": "bronze_api"
    }
    usage_by_endpoint = {
        name: _typed_usage(warehouse.table(table)) for name, table in tables.items()
    }
    missing_rows = F.expr("row_count - filled_rows - rescued_rows").alias(
        "missing_rows"
    )
    return (
        union_labelled(usage_by_endpoint, "endpoint")
        .where(F.col("row_count") > 0)
        .select(
            "endpoint",
            "column_name",
            "data_type",
            "filled_rows",
            "rescued_rows",
            missing_rows,
        )
    )


def api_poll_outcomes(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Classify polls as failed, empty or non-empty. With `strict`, raise if any poll failed."""
    snapshot = Snapshot(spark, folder)
    classified_df = polls.classify_responses(snapshot.responses())
    report = api_landing.record_outcomes(
        snapshot.warehouse(), classified_df, batch_name(now())
    )
    raise_or_log_failures(report.failures(), strict)
    return polls.with_endpoint_status(report.outcomes)


def api_outage_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each endpoint's periods of consecutive failed polls, with their recovery times."""
    snapshot = Snapshot(spark, folder)
    classified_df = polls.classify_responses(snapshot.responses())
    report = api_landing.record_outcomes(
        snapshot.warehouse(), classified_df, batch_name(now())
    )
    return polls.outages(report.outcomes)


def _with_archived_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", archived_path(F.col("file_path")))


def land_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage archived CSV files and stream them into Bronze, rescuing schema mismatches."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    source = FileSource(scratch_path(spark, "landing"))
    deliver_files(snapshot.files("csv"), source.folder)
    file_landing.land_files(warehouse, source)
    return _with_archived_path(warehouse.read(source.table)).select(
        "file_path",
        *ORDER_COLUMNS,
        F.col("rescued_data").isNotNull().alias("rescued"),
        "rescued_data",
        "source_system",
        "ingestion_time",
        "ingestion_date",
    )


def _land_csv_in_two_runs(
    snapshot: Snapshot, restart_time: datetime, typed: bool
) -> Iterator[AppendTable]:
    """Ingest the CSV files in two runs split at `restart_time`, yielding the table after each."""
    warehouse = snapshot.warehouse()
    before_restart = F.col("modified_at") < restart_time
    source = FileSource(scratch_path(snapshot.spark, "landing"), typed_columns=typed)
    for batch_filter in (before_restart, ~before_restart):
        deliver_files(snapshot.files("csv").where(batch_filter), source.folder)
        file_landing.land_files(warehouse, source)
        yield warehouse.table(source.table)


def land_files_new_columns(
    spark: SparkSession, folder: str, *, restart_time: datetime = _FILES_RESTART
) -> DataFrame:
    """Ingest the CSV files in two runs, and report on each column added by schema evolution."""
    runs = _land_csv_in_two_runs(Snapshot(spark, folder), restart_time, typed=False)
    first_run_cols = list(get_added_columns(next(runs)))
    table = next(runs)
    return column_usage(table.read(), get_added_columns(table)).select(
        "column_name",
        F.when(F.col("column_name").isin(first_run_cols), 1)
        .otherwise(2)
        .alias("first_run"),
        "filled_rows",
        F.expr("row_count - filled_rows").alias("null_rows"),
    )


def land_files_typed_columns(
    spark: SparkSession, folder: str, *, restart_time: datetime = _FILES_RESTART
) -> DataFrame:
    """Ingest the CSV files in two runs, adding typed columns and rescuing type mismatches.

    Returns the count and sum of stored values and the count of rescued values per file and column.
    """
    _, table = _land_csv_in_two_runs(Snapshot(spark, folder), restart_time, typed=True)
    usage_df = _typed_usage(table, "file_path").where("filled_rows + rescued_rows > 0")
    return _with_archived_path(usage_df).drop("row_count")


def land_file_sources(
    spark: SparkSession,
    folder: str,
    *,
    sources: tuple[FileSource, ...] = FILE_SOURCES,
    strict: bool = False,
) -> DataFrame:
    """Ingest each configured source into its own table, and return row counts per archived file."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.warehouse()
    landing_path = scratch_path(spark, "landing")
    resolved_sources = [
        replace(source, folder=f"{landing_path}/{source.folder}") for source in sources
    ]
    map_concurrently(
        spark,
        lambda src: deliver_files(snapshot.files(src.file_format), src.folder),
        resolved_sources,
    )
    raise_or_log_failures(
        file_landing.land_sources(warehouse, resolved_sources), strict
    )

    def count_rows_per_file(source: FileSource) -> DataFrame:
        grouped_by_file = warehouse.table(source.table).read().groupBy("file_path")
        counts_df = grouped_by_file.agg(
            F.count("*").alias("row_count"),
            F.count("order_id").alias("with_order_id"),
            F.count("amount").alias("with_amount"),
        )
        archived_df = snapshot.files(source.file_format).select(
            "file_path", "file_format"
        )
        return archived_df.join(
            _with_archived_path(counts_df), "file_path", "left"
        ).fillna(0)

    return union_all(map(count_rows_per_file, resolved_sources))


def file_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the columns and types of the CSV feed from a full scan of all files."""
    return file_schema.infer_columns(Snapshot(spark, folder).files("csv"))


def landing_file_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return byte-identical duplicates of earlier files, with their duplicated record counts."""
    return file_copies.copies(Snapshot(spark, folder).table("landing_files"))
