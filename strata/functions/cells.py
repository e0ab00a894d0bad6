"""Type inference and casting for columns added by upstream producers.

A cell is the text of a CSV cell or a JSON value. Its kind is integer, decimal, boolean, date or
text, and null for an empty cell or a JSON null.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import csv_text, json_text
from strata.functions.times import strict_date

CELL_TYPES = ("integer", "decimal", "boolean", "date", "text")


class CellFormat(NamedTuple):
    """Format-specific functions that infer a cell's `kind` and read it as `text` or a `number`."""

    kind: Callable[[Column], Column]
    text: Callable[[Column], Column]
    number: Callable[[Column], Column]

    def typed(self, cell: Column, data_type: str) -> Column:
        """Cast the cell to `data_type`, returning null on a type mismatch."""
        match data_type:
            case "string":
                return self.text(cell)
            case "double":
                return self.number(cell)
            case "date":
                return strict_date(self.text(cell))
        matches_type = (
            self.kind(cell) == {"bigint": "integer", "boolean": "boolean"}[data_type]
        )
        return F.when(matches_type, self.text(cell).try_cast(data_type))

    def misfit(self, cell: Column, data_type: str) -> Column:
        """Return the cell's text if it cannot be cast to `data_type`, otherwise null."""
        return F.when(self.typed(cell, data_type).isNull(), self.text(cell))


def _infer_json_type(value: Column) -> Column:
    literal = json_text.as_literal(value)
    return (
        F.when(literal.rlike(csv_text.INTEGER_PATTERN), "integer")
        .when(literal.isin("true", "false"), "boolean")
        .when(literal.isNotNull(), "decimal")
        .when(value.isNotNull(), "text")
    )


CSV = CellFormat(csv_text.cell_kind, lambda cell: cell, csv_text.decimal_number)
JSON = CellFormat(_infer_json_type, json_text.as_text, json_text.as_number)


def infer_column_types(cells_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `extra_aggs`, counts by `kind` and the narrowest common type per `column_name`."""
    counts = {kind: F.count_if(F.col("kind") == kind) for kind in CELL_TYPES}
    total = sum(counts.values())
    inferred_type = (
        F.when(total == 0, "string")
        .when(counts["integer"] == total, "bigint")
        .when(counts["integer"] + counts["decimal"] == total, "double")
        .when(counts["boolean"] == total, "boolean")
        .when(counts["date"] == total, "date")
        .otherwise("string")
    )
    count_aggs = [count.alias(f"{kind}_cells") for kind, count in counts.items()]
    grouped = cells_df.where(F.col("column_name") != "").groupBy("column_name")
    return grouped.agg(*extra_aggs, *count_aggs, inferred_type.alias("inferred_type"))
