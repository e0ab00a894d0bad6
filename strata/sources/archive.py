"""Restore archived files to a landing directory for a backfill or a test run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.folders import Location

# Suffixes that make Spark treat a file as compressed or still being copied.
_RESERVED_SUFFIXES = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
    "_COPYING_",
)
# Escaped names can exceed the file system's length limit, so long ones are split into subdirectories.
_MAX_NAME_LENGTH = 200
_CONTINUATION_MARKER = "~/~"


def escape_path(path: Column) -> Column:
    """Escape an archived path to prevent path traversal and ensure Spark reads the file as text.

    Ordinary paths are unchanged. `archived_path` reverses the escaping.
    """
    escaped = F.regexp_replace(F.url_encode(path), r"(?<=.)(?<!%2F)%2F(?=.)", "/")
    for hidden_prefix, replacement in ((r"\.", "%2E"), ("_", "%5F")):
        escaped = F.regexp_replace(escaped, rf"(?<![^/]){hidden_prefix}", replacement)
    escaped = F.regexp_replace(
        escaped, rf"(?i)\.(?=(?:{'|'.join(_RESERVED_SUFFIXES)})\z)", "%2E"
    )
    return F.regexp_replace(
        escaped, rf"[^/]{{{_MAX_NAME_LENGTH}}}(?=[^/])", f"$0{_CONTINUATION_MARKER}"
    )


def archived_path(path: Column) -> Column:
    """Return the original archive path of a file written by `deliver_files`."""
    return F.url_decode(F.replace(path, F.lit(_CONTINUATION_MARKER)))


def deliver_files(files_df: DataFrame, landing_dir: str) -> None:
    """Write each row's `content`, unchanged, to its `file_path` under `landing_dir`.

    Files are written on the executors, and task retries are idempotent. Start ingestion
    only after this function returns.
    """
    target = Location(files_df.sparkSession, landing_dir)
    target.make_folder()
    # Hadoop and pyarrow use different URI schemes for S3.
    target_uri = target.uri().replace("s3a://", "s3://", 1)

    # Self-contained, so that executors need only pyarrow to run it.
    def write_files(batches):
        import pyarrow
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                output_path = f"{root}/{path}"
                fs.create_dir(output_path.rpartition("/")[0])
                with fs.open_output_stream(output_path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield pyarrow.record_batch({"files": [batch.num_rows]})

    escaped_df = files_df.select(
        escape_path(F.col("file_path")).alias("path"), "content"
    )
    escaped_df.mapInArrow(write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()
