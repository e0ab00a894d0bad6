"""Identifier quoting for column and table names that come from settings or data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))
