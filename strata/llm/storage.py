"""Materialize intermediate results to shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_path, tidy_scratch
from strata.sources.folders import StagingFolder, Location

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to shared storage, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch data."""
    path = scratch_path(spark, "result")
    with tidy_scratch(spark):
        return materialize(compute(), path)


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[Location]:
    """Yield a hidden staging folder and rename it to `path` on success. Never overwrites."""
    target = Location(spark, str(path))
    if target.exists():
        raise FileExistsError(f"{target.path} exists already")
    with StagingFolder(target / "..") as staging:
        yield staging / "content"
        (staging / "content").rename(target)


def publish_atomically(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> None:
    """Like `materialize_result`, but publish the result atomically to a new `path`."""
    with new_folder(spark, path) as folder, tidy_scratch(spark):
        materialize(compute(), folder.path)
