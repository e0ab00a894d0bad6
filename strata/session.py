"""Spark session setup, shared scratch storage, and caching and materialization helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.sources.folders import StagingFolder, Location

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8
# A thread-local Spark property, inherited by the worker threads of `map_concurrently`.
_SCRATCH_PROPERTY = "strata.scratch"

# Static configs, which Spark only accepts at session startup.
_START_OPTIONS = {
    # A run generates more classes than the default cache size of 100, forcing recompiles every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of an expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "strata",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a configured Spark session. If `master` is omitted, spark-submit determines it."""
    spark_conf = _START_OPTIONS | dict(options or {})
    builder = SparkSession.builder.appName(app_name).config(map=spark_conf)
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the two configs required for correct results, and tuning defaults where unset."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # With partial results enabled, the JSON parser continues past a syntax error inside a field.
    spark.conf.set("spark.sql.json.enablePartialResults", "false")
    tuning_defaults = {
        # The default encoding has no statistics, so timestamp filters could not skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Order rows compress so well that the 4 MB default puts 200,000 of them in one task.
        "spark.sql.files.openCostInBytes": "1m",
        # A task that writes files to many date partitions is slow, even with little data.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Use one listing task per core instead of one per partition directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 8)
        ),
    }
    for key, value in tuning_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    return f"{scratch_dir or shared_folder(spark)}/strata/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context, and delete it on exit.

    DataFrames materialized inside the context cannot be read after it exits.
    """
    sc = spark.sparkContext
    previous_scratch_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    with StagingFolder(Location(spark, shared_folder(spark))) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir.path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_PROPERTY, previous_scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached_and_counted(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache and count `rows` within the context. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows, rows.count()
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context.

    The cache is populated eagerly, so Spark has size statistics and can broadcast a small batch
    when joining it to a large table instead of shuffling the table.
    """
    with cached_and_counted(rows):
        yield rows


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as config entries. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
