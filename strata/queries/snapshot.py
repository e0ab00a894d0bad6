"""A read-only snapshot of the order tables, and default timestamps for queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.times import utc
from strata.operators.skew import repartition_small_scan
from strata.session import configure, scratch_path
from strata.sources.catalog import APPEND_TABLES, FEEDS, VERSIONED_TABLES
from strata.sources.naming import Naming
from strata.sources.warehouse import MissingTableError, Warehouse

# The last monthly close of the year covered by Silver.
CLOSING_TIME = utc(2024, 12, 1)
# The Gold run at the end of that year.
GOLD_TIME = utc(2024, 12, 31, 23, 59, 59)
# The Silver run after the last Bronze load.
RUN_TIME = utc(2025, 4, 1)
# The ingestion run after the last raw message.
LANDING_TIME = utc(2025, 4, 22)


class Snapshot:
    """A directory with one Parquet file or directory named `<table>.parquet` per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a snapshot table."""
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its catalog schema, minus derived columns. Missing columns are null."""
        layout = (APPEND_TABLES | VERSIONED_TABLES)[name]
        return (
            self.spark.read.schema(layout.columns)
            .parquet(self.path(name))
            .drop(*layout.derived)
        )

    def history(self) -> DataFrame:
        """Return all order versions in Silver."""
        return self.table("silver_orders")

    def feeds(self) -> dict[str, DataFrame]:
        """Return the three Bronze tables, keyed by name."""
        return {name: self.table(name) for name in FEEDS}

    def files(self, file_format: str) -> DataFrame:
        """Return the archived landing files of the given format."""
        return repartition_small_scan(
            self.table("landing_files").where(F.col("file_format") == file_format)
        )

    def responses(self) -> DataFrame:
        """Return the recorded API responses from the order endpoints."""
        return repartition_small_scan(self.table("api_responses"))

    def reader(self, *table_names: str) -> Callable[[str], DataFrame]:
        """Return a function that reads only the named tables, using their stored schemas."""

        def read_table(name: str) -> DataFrame:
            if name not in table_names:
                raise MissingTableError(f"there is no table {name}")
            return self.spark.read.parquet(self.path(name))

        return read_table

    def warehouse(
        self, *table_names: str, naming: Naming = Naming(), **derived_tables: DataFrame
    ) -> Warehouse:
        """Create a new warehouse seeded with the named tables and `derived_tables`."""
        seed_tables = {name: self.table(name) for name in table_names} | derived_tables
        return Warehouse(
            self.spark, scratch_path(self.spark, "warehouse"), seed_tables, naming
        )
