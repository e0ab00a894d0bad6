"""CSV parsing for files with differing schemas.

Spark's CSV reader applies one schema to all files by position. Order files list their columns in
any order and gain new ones over time, so lines are split into cells and matched to the header of
their own file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.times import strict_date

INTEGER_PATTERN = r"\A-?\d{1,18}\z"

# Possessive quantifiers keep matching linear in the length of a cell.
_QUOTED_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"?'
_CELL_PATTERN = rf",((?:{_QUOTED_PATTERN})?[^,]*+)"


def split_lines(content: Column) -> Column:
    """Split file content into non-empty lines, stripping the byte-order mark and line endings."""
    return F.array_remove(F.split(content, r"\A\uFEFF|\r?\n|\r\z"), "")


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(cell, rf"\A{_QUOTED_PATTERN}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into cells. An unterminated quote extends to the end of the line."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def get_cell(cells: Column, index: Column) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(cells, index), F.lit(""))


def decimal_number(cell: Column) -> Column:
    """Parse a cell such as 12 or -3.50 as a double, returning null for any other text."""
    return F.when(cell.rlike(r"\A-?\d+(?:\.\d+)?\z"), cell.try_cast("double"))


def cell_kind(cell: Column) -> Column:
    """Classify a cell as integer, decimal, boolean, date or text, or return null if it is empty."""
    # Checking the first character lets most text cells skip the regex matches.
    numeric_kind = (
        F.when(strict_date(cell).isNotNull(), "date")
        .when(cell.rlike(r"\A-?\d+\.\d+\z"), "decimal")
        .when(cell.rlike(INTEGER_PATTERN), "integer")
        .otherwise("text")
    )
    return (
        F.when(cell.substr(1, 1).between("-", "9"), numeric_kind)
        .when(F.lower(cell).isin("true", "false"), "boolean")
        .when(cell != "", "text")
    )
