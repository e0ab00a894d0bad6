"""Warehouse that stores catalog tables and streaming checkpoints under one root directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.session import configure
from strata.sources.catalog import APPEND_TABLES, COMPACTED_TABLES, VERSIONED_TABLES
from strata.sources.compacted import CompactedTable
from strata.sources.folders import Location
from strata.sources.naming import Naming, define_view, live_rows_sql
from strata.sources.tables import AppendTable, VersionedTable


class MissingTableError(LookupError):
    """Raised when a requested table does not exist."""


def batch_name(run_time: datetime) -> str:
    """Return a deterministic batch name for `run_time`, so a rerun gets the same name."""
    return f"{run_time.astimezone(UTC):run-%Y%m%dT%H%M%S-%f}"


class Warehouse:
    """Provides access to the tables stored under `root`.

    `seeds` supplies initial rows for tables, for example from an export. Seeds are read-only, so a
    job can be tested on production data in an isolated warehouse without copying that data first.
    If `naming` is given, the data written to the tables is also exposed in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, DataFrame] | None = None,
        naming: Naming = Naming(),
    ):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.naming = naming
        self._seeds = dict(seeds or {})
        self._versioned: dict[str, VersionedTable] = {}
        self._offered: dict[str, str] = {}

    def table(
        self, name: str, like: str = "bronze_files"
    ) -> AppendTable | VersionedTable:
        """Return the named table. Names not in the catalog use the layout of Bronze table `like`."""
        if not (name.isascii() and name.isidentifier()) or name.startswith("_"):
            raise MissingTableError(f"{name!r} is not a table name")
        layout = VERSIONED_TABLES.get(name) or APPEND_TABLES.get(
            name, APPEND_TABLES[like]
        )
        on_change = partial(self.offer, name)
        table_args = (
            self.spark,
            f"{self.root}/{name}",
            layout,
            self._seeds.get(name),
            on_change,
        )
        if name in COMPACTED_TABLES:
            return CompactedTable(self.table(COMPACTED_TABLES[name]), *table_args)
        if name not in VERSIONED_TABLES:
            return AppendTable(*table_args)
        if name not in self._versioned:
            self._versioned[name] = VersionedTable(*table_args)
        return self._versioned[name]

    def create(self, *names: str) -> None:
        """Create the named tables if they do not exist."""
        for name in names:
            self.table(name).create()

    def read(self, name: str) -> DataFrame:
        """Read a table, raising `MissingTableError` if it does not exist."""
        table = self.table(name)
        if not table.exists():
            raise MissingTableError(f"there is no table {name}")
        return table.read()

    def names(self) -> list[str]:
        """Return the sorted names of all stored and seeded tables."""
        return sorted(
            {*Location(self.spark, self.root).names("[a-zA-Z]*"), *self._seeds}
        )

    def store_seeds(self) -> None:
        """Write the seeds of versioned tables with no version yet, so other readers can see them."""
        for table in map(self.table, self._seeds.keys() & VERSIONED_TABLES.keys()):
            if not table.version():
                table.replace(table.read())

    def offer(self, name: str) -> None:
        """Refresh the table's Spark catalog view, if configured, to point at its current data."""
        if self.naming.of(name):
            self.define_view(name, live_rows_sql(self.table(name)), replace=True)

    def define_view(self, name: str, query: str, replace: bool = False) -> None:
        """Define the Spark catalog view for `name`, which must have a catalog name configured."""
        if self._offered.get(name) != query:
            define_view(self.spark, self.root, self.naming.of(name), query, replace)
            self._offered[name] = query

    def register(self) -> None:
        """Register the current snapshot of each table as a temp view for `spark.sql`."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def unused_paths(self) -> list[str]:
        """Return the directories whose data has been replaced or compacted."""
        tables = (
            self.table(name)
            for name in self.names()
            if name in VERSIONED_TABLES | COMPACTED_TABLES
        )
        return [path for table in tables for path in table.unused_paths()]

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which is separate from all tables and schemas."""
        return f"{self.root}/_progress/{stream_name}"
