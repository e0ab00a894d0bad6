"""Schema inference for the CSV feed, based on every cell of every file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import csv_text
from strata.functions.cells import infer_column_types


def _lines_with_headers(files_df: DataFrame) -> DataFrame:
    """Return each line with its header `names`, repartitioned to spread each file across tasks."""
    # Use a generator so the header is parsed once per file; a plain expression would run per line.
    header_names = F.explode(F.array(csv_text.split_cells(F.get("lines", 0))))
    return (
        files_df.withColumns(
            {
                "file": F.hash("file_path"),
                "lines": csv_text.split_lines(files_df.content),
            }
        )
        .withColumn("names", header_names)
        .select("file", "names", F.posexplode("lines").alias("n", "line"))
        .repartition("file", "n")
        .select("names", "line", (F.col("n") == 0).alias("is_header"))
    )


def infer_columns(files_df: DataFrame) -> DataFrame:
    """Return each column of the archived CSV files with its inferred type and supporting evidence."""
    is_header = F.col("is_header")
    cell = F.col("cell")
    # A header emits each distinct name once with a null cell, so a file counts once per column.
    name_cell_pairs = F.arrays_zip(
        F.when(is_header, F.array_distinct("names"))
        .otherwise(F.col("names"))
        .alias("column_name"),
        F.when(is_header, F.array())
        .otherwise(csv_text.split_cells(F.col("line")))
        .alias("cell"),
    )
    cells_df = _lines_with_headers(files_df).select(
        is_header, F.inline(name_cell_pairs)
    )
    file_count = F.count_if(is_header).alias("file_count")
    return infer_column_types(
        cells_df.withColumn("kind", csv_text.cell_kind(cell)), file_count
    )
