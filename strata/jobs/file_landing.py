"""Ingest order files into Bronze, evolving the table schema when files add new columns."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.times import now
from strata.jobs.failures import run_steps_concurrently
from strata.jobs.widening import find_new_column_names, infer_type_mapping, widen
from strata.operators.union import union_all
from strata.plans import order_files
from strata.plans.lineage import with_lineage
from strata.plans.sent_columns import SourceColumns, json_cells
from strata.session import cached, cached_and_counted
from strata.sources.streams import (
    FileSource,
    line_stream,
    relative_file_path,
    path_stream,
)
from strata.sources.tables import AppendTable
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream

_LINES_PER_TASK = 1_000_000


def _evolve_schema_for_batch(
    table: AppendTable,
    source: FileSource,
    column_names_df: DataFrame,
    get_cells: Callable[[], DataFrame],
) -> SourceColumns:
    """Add a batch's new columns to the table, calling `get_cells` only to infer their types."""
    new_columns = find_new_column_names(
        table, (name for (name,) in column_names_df.distinct().collect())
    )
    inferred_types = (
        infer_type_mapping(get_cells()) if new_columns and source.typed_columns else {}
    )
    return widen(
        table, {name: inferred_types.get(name, "string") for name in new_columns}
    )


@contextmanager
def _materialize_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch so its files are read once, and coalesce it based on its line count.

    The partition count determines the number of tasks and of Bronze output files.
    """
    with cached_and_counted(lines) as (_, line_count):
        parallelism = lines.sparkSession.sparkContext.defaultParallelism
        yield lines.coalesce(max(parallelism, line_count // _LINES_PER_TASK))


@contextmanager
def _parse_csv_rows(
    table: AppendTable, source: FileSource, lines: DataFrame
) -> Iterator[DataFrame]:
    with (
        _materialize_lines(order_files.with_line_position(lines)) as indexed_lines_df,
        cached(order_files.csv_headers(indexed_lines_df)) as headers_df,
    ):
        column_names_df = headers_df.select(F.explode("names"))
        columns = _evolve_schema_for_batch(
            table,
            source,
            column_names_df,
            lambda: order_files.csv_cells(indexed_lines_df, headers_df),
        )
        yield order_files.csv_rows(indexed_lines_df, headers_df, columns)


@contextmanager
def _parse_json_rows(
    table: AppendTable, source: FileSource, lines: DataFrame
) -> Iterator[DataFrame]:
    with _materialize_lines(order_files.json_objects(lines)) as objects_df:
        column_names_df = objects_df.select(F.explode("fields.key"))
        columns = _evolve_schema_for_batch(
            table, source, column_names_df, lambda: json_cells(objects_df)
        )
        yield order_files.json_rows(objects_df, columns)


@contextmanager
def _read_typed_rows(
    table: AppendTable, source: FileSource, files: DataFrame
) -> Iterator[DataFrame]:
    # Collecting is safe because `path_stream` limits the number of files per batch.
    # Escape the paths so Spark does not interpret them as glob patterns.
    paths = sorted(
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in files.collect()
    )
    file_path = relative_file_path(table.spark, source.folder)
    dfs = []
    for df in _read_grouped_by_schema(table.spark, source.file_format, paths):
        declared_types = {
            field.name: order_files.bronze_type(field.dataType) for field in df.schema
        }
        column_types = (
            declared_types
            if source.typed_columns
            else dict.fromkeys(declared_types, "string")
        )
        dfs.append(order_files.typed_rows(df, file_path, widen(table, column_types)))
    yield union_all(dfs) if dfs else table.no_rows()


def _read_grouped_by_schema(
    spark: SparkSession, file_format: str, paths: Sequence[str]
) -> list[DataFrame]:
    """Read files in groups with compatible schemas, bisecting `paths` when a schema merge fails."""
    try:
        return (
            [spark.read.load(list(paths), file_format, mergeSchema=True)]
            if paths
            else []
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    halves = paths[: len(paths) // 2], paths[len(paths) // 2 :]
    return [
        df
        for half in halves
        for df in _read_grouped_by_schema(spark, file_format, half)
    ]


# Maps each file format to its stream reader and micro-batch parser.
_FORMATS = {
    "csv": (line_stream, _parse_csv_rows),
    "json": (line_stream, _parse_json_rows),
    "parquet": (path_stream, _read_typed_rows),
    "orc": (path_stream, _read_typed_rows),
}


def land_files(
    warehouse: Warehouse,
    source: FileSource,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = now,
) -> StreamingQuery:
    """Append all records from new files in `source` to its Bronze table."""
    if source.file_format not in _FORMATS:
        raise ValueError(
            f"file format {source.file_format!r} is none of {sorted(_FORMATS)}"
        )
    read_stream, parse_batch = _FORMATS[source.file_format]
    table = warehouse.table(source.table, like="bronze_files")
    table.create()

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not table.holds(batch_id):
            with parse_batch(table, source, batch_df) as parsed_df:
                table.append(with_lineage(parsed_df, "cloud_files", clock()), batch_id)

    stream_df = read_stream(warehouse.spark, source.folder)
    return run_stream(warehouse, f"land_{source.table}", stream_df, write_batch, every)


def land_sources(
    warehouse: Warehouse,
    sources: Iterable[FileSource],
    clock: Callable[[], datetime] = now,
) -> list[str]:
    """Ingest all sources concurrently, isolating failures, and return one message per failure."""
    sources = list(sources)
    if len({source.table for source in sources}) < len(sources):
        raise ValueError("each file source needs a table of its own")
    ingest = partial(land_files, warehouse, clock=clock)
    steps = {
        f"{source.folder} into {source.table}": partial(ingest, source)
        for source in sources
    }
    return run_steps_concurrently(warehouse.spark, steps)
