"""Map source fields to Bronze columns and capture type mismatches as rescued data."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cells, json_text
from strata.sources.catalog import ORDER_COLUMNS


class SourceColumn(NamedTuple):
    """The name and type of the Bronze column that a source field maps to."""

    name: str
    data_type: str = "string"


# Keyed by source field name.
SourceColumns = Mapping[str, SourceColumn]

ORDER_FIELDS: SourceColumns = {
    name: SourceColumn(name, "double" if name == "amount" else "string")
    for name in ORDER_COLUMNS
}


def project_columns(
    columns: SourceColumns,
    cell_format: cells.CellFormat,
    get_cell: Callable[[str], Column],
) -> list[Column]:
    """Convert each source field to its Bronze column type and name."""
    return [
        cell_format.typed(get_cell(source_name), data_type).alias(name)
        for source_name, (name, data_type) in columns.items()
    ]


def rescued(
    columns: SourceColumns,
    cell_format: cells.CellFormat,
    get_cell: Callable[[str], Column],
    **extras: Column,
) -> Column:
    """Build `rescued_data` as JSON from type mismatches and `extras`, or null if there are none."""
    mismatches = [
        cell_format.misfit(get_cell(source_name), data_type).alias(source_name)
        for source_name, (_, data_type) in columns.items()
        if data_type != "string"
    ]
    if not mismatches and not extras:
        return F.lit(None).alias("rescued_data")
    rescued_json = F.to_json(
        F.struct(*mismatches, *(value.alias(name) for name, value in extras.items()))
    )
    has_rescued_data = F.coalesce(
        *(F.when(value.isNotNull(), True) for value in (*mismatches, *extras.values()))
    )
    return F.when(has_rescued_data, rescued_json).alias("rescued_data")


def json_cells(records_df: DataFrame) -> DataFrame:
    """Return the `column_name` and inferred `kind` of every field outside the order schema."""
    unknown_fields_df = records_df.select(
        F.inline(json_text.get_unknown_fields(F.col("fields"), ORDER_COLUMNS))
    )
    kind = cells.JSON.kind(F.col("value"))
    return unknown_fields_df.select(
        F.col("key").alias("column_name"), kind.alias("kind")
    )


def column_usage(bronze_df: DataFrame, columns: SourceColumns, *keys: str) -> DataFrame:
    """Compute row, non-null and rescued counts and a total for each column, grouped by `keys`.

    `total` is the sum for numeric columns, the count of true values for booleans, otherwise null.
    """
    stored_types = dict(bronze_df.dtypes)
    sum_types = {"bigint": "decimal(19,0)", "double": "double", "boolean": "int"}

    def build_stats(source_name: str, name: str) -> Column:
        data_type = stored_types[name]
        is_rescued = F.lit(data_type != "string") & F.array_contains(
            "_rescued", source_name
        )
        total = (
            F.sum(F.col(name).cast(sum_types[data_type]))
            if data_type in sum_types
            else None
        )
        metrics = (
            F.count("*"),
            F.count(name),
            F.count_if(is_rescued),
            F.lit(total).cast("double"),
        )
        return F.struct(F.lit(source_name), F.lit(data_type), *metrics)

    stats_schema = (
        "column_name string, data_type string, row_count bigint, filled_rows bigint, "
        "rescued_rows bigint, total double"
    )
    column_stats = F.array(
        *(
            build_stats(source_name, column.name)
            for source_name, column in columns.items()
        )
    )
    rescued_map = F.from_json(
        "rescued_data", "map<string,string>", json_text.UNLIMITED_SIZE_OPTIONS
    )
    return (
        bronze_df.withColumn("_rescued", F.map_keys(rescued_map))
        .groupBy(*keys)
        .agg(column_stats.cast(f"array<struct<{stats_schema}>>").alias("usage"))
        .select(*keys, F.inline("usage"))
    )
