"""Register tables in the Spark catalog so that sessions can query them without this library.

Each table is registered as a view over its live Parquet folders. Every write repoints the view
at the new folders, so readers see each live row exactly once and need no refresh.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from strata.functions.names import quoted
from strata.sources.catalog import LAYERS
from strata.sources.compacted import CompactedTable
from strata.sources.days import value_of
from strata.sources.tables import AppendTable, VersionedTable


@dataclass(frozen=True)
class Naming:
    """The database for each registered layer, with table name overrides in `tables`."""

    bronze: str = ""
    silver: str = ""
    gold: str = ""
    monitoring: str = ""
    tables: Mapping[str, str] = field(default_factory=dict)

    def of(self, table: str) -> tuple[str, str] | None:
        """Return (database, name) for a table or view, or None if its layer has no database."""
        layer = next(
            (layer for layer, names in LAYERS.items() if table in names), "bronze"
        )
        database = getattr(self, layer)
        return (database, self.tables.get(table, table)) if database else None


def quote_qualified_name(name: tuple[str, str]) -> str:
    """Format a (database, name) pair as a quoted SQL identifier."""
    return ".".join(map(quoted, name))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def define_view(
    spark: SparkSession, root: str, name: tuple[str, str], query: str, replace: bool
) -> None:
    """Create a view, with its database under `root`. `replace` atomically updates an existing view."""
    database_location = _sql_literal(f"{root}/_databases/{name[0]}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name[0])} LOCATION {database_location}"
    )
    if not spark.catalog.tableExists(quote_qualified_name(name)):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {quote_qualified_name(name)} AS {query}")
    elif replace:
        spark.sql(f"ALTER VIEW {quote_qualified_name(name)} AS {query}")


def _select_sql(table: AppendTable | VersionedTable, folders: list[str]) -> str:
    """Build a query over the given table folders that matches the table's schema and column order."""
    schema, source, available_cols = table.schema(), "(SELECT 1) WHERE false", []
    if folders:
        base_path = _sql_literal(table.folder.path)
        schema_evolved = any("sent_as" in column.metadata for column in schema)
        path_glob = quoted(
            f"{table.folder.path}/{{{','.join(name.rstrip('/') for name in folders)}}}"
        )
        source = f"parquet.{path_glob} WITH (basePath = {base_path}, mergeSchema = '{schema_evolved}')"
        # A source header may have added a column that no data file contains yet.
        available_cols = (
            table.spark.sql(f"SELECT * FROM {source}").columns
            if schema_evolved
            else schema.names
        )
    select_exprs = (
        f"CAST({quoted(name) if name in available_cols else 'NULL'} AS {column.dataType.simpleString()}) "
        f"AS {quoted(name)}"
        for name, column in zip(schema.names, schema)
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source}"


def live_rows_sql(table: AppendTable | VersionedTable) -> str:
    """Build a query for the table's committed rows, excluding those since overwritten."""
    if isinstance(table, VersionedTable):
        return _select_sql(table, table.folders(table.version()))
    if isinstance(table, CompactedTable) and (cutoff := table.compacted_until()):
        partitions = table.layout.partitions_below(table.folder)
        uncompacted_sql = _select_sql(
            table, [name for name in partitions if value_of(name) >= cutoff]
        )
        return f"{live_rows_sql(table.compact)} UNION ALL {uncompacted_sql}"
    return _select_sql(table, ["*=*"] if table.folder.names("*=*") else [])
