"""Streaming readers for stored tables and landing folders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from strata.sources.folders import Location

# Cap the micro-batch size so that progress through a backlog is checkpointed incrementally.
_BATCH_BYTES = 512 << 30
_BATCH_FILES = 10_000


@dataclass(frozen=True)
class FileSource:
    """A landing folder for files of one format, and its target Bronze table.

    New columns default to strings. With `typed_columns`, each gets the narrowest type that fits
    all its values in the batch where it first appears. Later mismatches go to rescued data.
    """

    folder: str
    file_format: str = "csv"
    table: str = "bronze_files"
    typed_columns: bool = False


def parquet_stream(
    spark: SparkSession, path: str, schema: str | StructType, **options: object
) -> DataFrame:
    """Read a Parquet file, or a folder that receives new files, as a stream."""
    if Location(spark, path).is_file():
        # The file stream source accepts a folder or a glob, but not a plain file path.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=_BATCH_BYTES, **options
    )
    return reader.parquet(path)


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path, relative to `folder`."""
    prefix_pattern = (
        rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{Location(spark, folder).depth()}}}/"
    )
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _file_stream_reader(spark: SparkSession) -> DataStreamReader:
    # Files arrive with their original modification times; by default Spark skips week-old files.
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the non-empty lines of all files under `folder`.

    Large files are split across tasks. `file_path` is relative to the folder and `block` is the
    starting byte offset of the split that contains the `line`.
    """
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return (
        _file_stream_reader(spark)
        .load(folder, "text", lineSep="\n", maxBytesPerTrigger=_BATCH_BYTES)
        .where(~value.isin("", "\r"))
        .select(
            relative_file_path(spark, folder).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            line.alias("line"),
        )
    )


def path_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `path` of each non-empty file under `folder` without opening the files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = _file_stream_reader(spark).load(
        folder, "binaryFile", schema, maxFilesPerTrigger=_BATCH_FILES
    )
    return files_df.where(F.col("length") > 0).select("path")
