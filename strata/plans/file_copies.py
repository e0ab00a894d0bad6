"""Detection of files redelivered under a different name, whose rows are ingested twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.csv_text import split_lines
from strata.operators.skew import lookup_join
from strata.session import materialize


def copies(files_df: DataFrame) -> DataFrame:
    """Return archived files that are byte-identical to an earlier file, with its `original_path`.

    Files without records are excluded because they match each other but add no duplicate rows.
    """
    header_lines = (F.col("file_format") == "csv").cast("int")
    fingerprints_df = materialize(
        files_df.select(
            "file_path",
            "modified_at",
            (F.size(split_lines(F.col("content"))) - header_lines).alias(
                "record_count"
            ),
            F.sha2("content", 256).alias("digest"),
        )
    ).where(F.col("record_count") > 0)
    original_path = F.min(F.struct("modified_at", "file_path"))["file_path"].alias(
        "original_path"
    )
    originals_df = fingerprints_df.groupBy("digest").agg(original_path)
    return (
        lookup_join(fingerprints_df, originals_df, ["digest"], "inner")
        .where(F.col("file_path") != F.col("original_path"))
        .drop("digest")
    )
