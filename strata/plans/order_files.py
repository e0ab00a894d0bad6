"""Convert order file contents to Bronze rows, preserving data that does not match the schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, IntegralType, NumericType

from strata.functions import cells, csv_text, json_text
from strata.functions.names import quoted_col
from strata.operators.skew import lookup_join
from strata.plans.sent_columns import SourceColumns, project_columns, rescued
from strata.sources.catalog import ORDER_COLUMNS


def with_line_position(lines_df: DataFrame) -> DataFrame:
    """Return the lines of a `line_stream` batch with `place`, their sort key within the file."""
    # One task reads each block sequentially, so line ids are stable across task retries.
    position = F.struct("block", F.monotonically_increasing_id().alias("line_id"))
    return lines_df.select("file_path", "line", position.alias("place"))


def csv_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's first line into column `names`, with its position as `header_place`."""
    headers_df = lines_df.groupBy("file_path").agg(
        F.min(F.struct("place", "line")).alias("first")
    )
    names = csv_text.split_cells(F.col("first.line")).alias("names")
    return headers_df.select(
        "file_path", F.col("first.place").alias("header_place"), names
    )


def _body_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    body_df = lookup_join(lines_df, headers_df, ["file_path"], "inner").where(
        "place != header_place"
    )
    return body_df.withColumn("cells", csv_text.split_cells(F.col("line")))


def csv_cells(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return the `column_name` and inferred `kind` of every non-header cell."""
    cells_df = _body_lines(lines_df, headers_df).select(
        F.inline(F.arrays_zip("names", "cells"))
    )
    kind = cells.CSV.kind(F.col("cells"))
    return cells_df.select(F.col("names").alias("column_name"), kind.alias("kind"))


def _column_mappings(headers_df: DataFrame, known_names: Sequence[str]) -> DataFrame:
    """Compute each file's `width`, known column `indexes` and unmapped (`unclaimed`) columns."""
    names = F.col("names")
    indexes = F.transform(
        F.lit(known_names), lambda name: F.array_position(names, name).cast("int") - 1
    )
    unmapped = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(names) - 1), indexes),
        lambda i: F.struct(
            i.alias("index"), F.concat_ws(":", i + 1, names[i]).alias("label")
        ),
    )
    mapping_columns = {
        "width": F.size(names),
        "indexes": indexes,
        "unclaimed": unmapped,
    }
    return headers_df.withColumns(mapping_columns).drop("names")


def csv_rows(
    lines_df: DataFrame, headers_df: DataFrame, columns: SourceColumns
) -> DataFrame:
    """Convert each non-header CSV line to a Bronze row.

    Cells that do not match their column type or exceed the header width go to `rescued_data`.
    Cells with an empty or duplicate column name go to `extra_fields`, keyed by `position:name`.
    """
    values, width = F.col("cells"), F.col("width")
    cells_by_name = {
        name: csv_text.get_cell(values, F.col("indexes")[i])
        for i, name in enumerate(columns)
    }
    surplus = F.when(F.size(values) > width, F.slice(values, width + 1, F.size(values)))
    extra_entries = F.transform(
        "unclaimed", lambda x: F.struct(x["label"], F.get(values, x["index"]))
    )
    return _body_lines(lines_df, _column_mappings(headers_df, list(columns))).select(
        "file_path",
        *project_columns(columns, cells.CSV, cells_by_name.get),
        rescued(columns, cells.CSV, cells_by_name.get, surplus_cells=surplus),
        F.when(F.size("unclaimed") > 0, F.map_from_entries(extra_entries)).alias(
            "extra_fields"
        ),
    )


def json_objects(lines_df: DataFrame) -> DataFrame:
    """Parse each JSON line into key-value `fields`; `all_fields` flags a complete parse."""
    line = F.col("line")
    order = F.array(json_text.parse_object(line, ORDER_COLUMNS))
    fields = F.coalesce(
        "fields", F.get(json_text.structs_to_fields(order, ORDER_COLUMNS), 0)
    )
    parsed_df = lines_df.withColumn("fields", json_text.parse_fields(line))
    return parsed_df.withColumns(
        {"all_fields": F.col("fields").isNotNull(), "fields": fields}
    )


def json_rows(objects_df: DataFrame, columns: SourceColumns) -> DataFrame:
    """Convert each JSON line to a Bronze row.

    Type mismatches and lines that could not be fully parsed go to `rescued_data`.
    """
    fields = F.col("fields")
    cells_by_name = {name: json_text.get_field(fields, name) for name in columns}
    return objects_df.select(
        "file_path",
        *project_columns(columns, cells.JSON, cells_by_name.get),
        rescued(
            columns,
            cells.JSON,
            cells_by_name.get,
            line=F.when(~F.col("all_fields"), F.col("line")),
        ),
        json_text.fields_to_text_map(
            json_text.get_unknown_fields(fields, columns)
        ).alias("extra_fields"),
    )


def bronze_type(source_type: DataType) -> str:
    """Map a type from a file's schema to the corresponding Bronze column type."""
    if isinstance(source_type, NumericType):
        return "bigint" if isinstance(source_type, IntegralType) else "double"
    return (
        source_type.simpleString()
        if source_type.simpleString() in ("boolean", "date")
        else "string"
    )


def typed_rows(
    records_df: DataFrame, file_path: Column, columns: SourceColumns
) -> DataFrame:
    """Convert each record from a self-describing format, such as Parquet, to a Bronze row.

    A value whose type differs from its column's is parsed from its string form (JSON if nested).
    Values that still cannot be converted go to `rescued_data`.
    """
    source_types = {field.name: field.dataType for field in records_df.schema}

    def to_string(name: str) -> Column:
        if name not in source_types:
            return F.lit(None).cast("string")
        value = quoted_col(name)
        return (
            value.cast("string")
            if isinstance(source_types[name], AtomicType)
            else F.to_json(value)
        )

    def can_cast_directly(name: str) -> bool:
        source_type = bronze_type(source_types[name])
        target_type = columns[name].data_type
        return source_type == target_type != "string" or (source_type, target_type) == (
            "bigint",
            "double",
        )

    cast_columns = {
        name: columns[name]
        for name in source_types
        if name in columns and can_cast_directly(name)
    }
    parsed_columns = {
        name: column for name, column in columns.items() if name not in cast_columns
    }
    extra_entries = [
        item
        for name in source_types
        if name not in columns
        for item in (F.lit(name), to_string(name))
    ]
    return records_df.select(
        file_path.alias("file_path"),
        *(
            quoted_col(source_name).cast(dtype).alias(name)
            for source_name, (name, dtype) in cast_columns.items()
        ),
        *project_columns(parsed_columns, cells.CSV, to_string),
        rescued(parsed_columns, cells.CSV, to_string),
        (F.create_map(*extra_entries) if extra_entries else F.lit(None)).alias(
            "extra_fields"
        ),
    )
