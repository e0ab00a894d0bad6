"""Parquet tables with atomic commits, so that an interrupted job leaves no partial writes.

Spark's `overwrite` deletes before it writes, and its `append` duplicates rows when a job is
retried. Here every write goes to a hidden staging folder and is committed by a rename, so the file
system must support atomic renames, as it must for Spark's streaming checkpoints. Committed files
are never modified or deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strata.functions.names import quoted
from strata.session import create_small_df
from strata.sources.days import NULL_PARTITION, date_partition_filter, value_of
from strata.sources.folders import StagingFolder, Location
from strata.sources.layout import Layout
from strata.sources.streams import parquet_stream


class Table:
    """A Parquet folder with a declared schema. `seed` holds the table's pre-existing rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        seed: DataFrame | None = None,
        on_change: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.layout = layout
        self._seed, self._on_change = seed, on_change

    def exists(self) -> bool:
        """Return whether the table has been created or seeded."""
        return self._seed is not None or bool(self._declarations())

    def create(self) -> None:
        """Create the table if needed, leaving existing columns and rows unchanged."""
        self.widen([])
        self._on_change()

    def schema(self) -> StructType:
        """Return the current schema, including columns added by schema evolution."""
        schema_files = self._declarations()
        if not schema_files:
            return StructType.fromDDL(self.layout.columns)
        return StructType.fromJson(
            json.loads((self.folder / schema_files[-1]).read_text())
        )

    def widen(self, fields: Sequence[StructField]) -> None:
        """Add columns to the schema. The new columns are null for existing rows."""
        schema_version = len(self._declarations())
        if fields or not schema_version:
            new_schema = StructType([*self.schema(), *fields])
            (self.folder / f"_schema-{schema_version:06d}.json").write_text(
                new_schema.json()
            )

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_small_df(self.spark, [], self.schema())

    def _declarations(self) -> list[str]:
        return self.folder.names("_schema-*.json")

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.no_rows()
        schema = self.schema()
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(*(f"{self.folder.path}/{name}" for name in folders))
        return df.selectExpr(*map(quoted, schema.names))

    def _with_seed(self, df: DataFrame) -> DataFrame:
        return df if self._seed is None else self._conformed(self._seed).unionByName(df)

    def _conformed(self, df: DataFrame) -> DataFrame:
        schema = self.schema()
        unexpected_cols = set(df.columns) - set(schema.names)
        if unexpected_cols:
            raise ValueError(
                f"{self.folder.path} has no columns {sorted(unexpected_cols)}"
            )
        return self.layout.with_derived(df).to(schema)

    def _write(self, df: DataFrame, staging: StagingFolder) -> None:
        self.widen([])
        # Spark's default codec, Snappy, does not compress hexadecimal keys.
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        writer = self._conformed(df).write
        writer.parquet(
            staging.path, partitionBy=self.layout.partitioning, compression=codec
        )


class AppendTable(Table):
    """An append-only table of named batches, readable by any Parquet reader or file stream."""

    def read(self, from_day: date | None = None) -> DataFrame:
        """Read all rows. With `from_day`, prune earlier partitions without listing their files."""
        if from_day is None:
            return self._with_seed(self._scan([""] if self.folder.exists() else []))
        return self._with_seed(self.read_days(lambda day: day >= from_day.isoformat()))

    def read_days(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the appended rows whose partition date satisfies `predicate`."""
        partitions = self.layout.partitions_below(self.folder)
        return self._scan([name for name in partitions if predicate(value_of(name))])

    def stream(self) -> DataFrame:
        """Stream the appended rows. The stream can start before the first batch is written."""
        self.create()
        # Bypass partition discovery, because Spark only infers partition columns at stream start.
        df = parquet_stream(
            self.spark, self.folder.path, self.schema(), recursiveFileLookup=True
        )
        date_col = self.layout.partition_by
        if date_col is None:
            return df
        path_suffix = F.substring_index("_metadata.file_path", f"/{date_col}=", -1)
        return df.withColumn(
            date_col, F.substring_index(path_suffix, "/", 1).try_cast("date")
        )

    def batches(self, pattern: str = "*") -> set[str]:
        """Return the batch names that match the glob `pattern`."""
        return set(map(value_of, self.folder.names(self._batch_pattern(pattern))))

    def holds(self, batch: str) -> bool:
        """Return whether a batch with this name has been appended."""
        return bool(self.batches(batch))

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows of one batch."""
        return self._scan([self._batch_pattern(batch)] if self.holds(batch) else [])

    def read_first_day(self, batch: str) -> DataFrame:
        """Read the earliest date partition of a batch, ignoring the null partition."""
        batch_folders = self.folder.names(self._batch_pattern(batch), 2)
        dated_folders = [name for name in batch_folders if NULL_PARTITION not in name]
        # Years beyond 9999 are written with a plus sign, which sorts before the digits.
        return self._scan(
            sorted(dated_folders, key=lambda name: ("=+" in name, name))[:1]
        )

    def read_others(self, batch: str, from_day: date) -> DataFrame:
        """Like `read`, but exclude the rows of `batch`."""
        path_parts = (
            name.split("/") for name in self.folder.names(self._batch_pattern("*"), 2)
        )
        recent_loads = (
            (day, load)
            for day, load in path_parts
            if value_of(day) >= from_day.isoformat()
        )
        other_folders = [
            f"{day}/{load}" for day, load in recent_loads if value_of(load) != batch
        ]
        return self._with_seed(self._scan(other_folders))

    def append(self, df: DataFrame, batch: str, many_days: bool = False) -> None:
        """Append `df` unless the batch already exists, so that retries are idempotent.

        In a partitioned table, a batch is one load for a single date. With `many_days` it is
        committed one partition at a time, and a retry with the same rows adds the missing ones.
        """
        if not many_days and self.holds(batch):
            return
        with StagingFolder(self.folder) as staging:
            needs_repartition = many_days or self.layout.is_summary
            self._write(self.layout.arranged(df) if needs_repartition else df, staging)
            partitions = self._days_to_add(staging)
            if len(partitions) > 1 and not many_days:
                raise ValueError(f"batch {batch} spans several days: {partitions}")
            for partition in partitions:
                if not (target := self.folder / partition / f"batch={batch}").exists():
                    (staging / partition).rename(target)
        self._on_change()

    def _days_to_add(self, staging: StagingFolder) -> list[str]:
        return self.layout.partitions_below(staging)

    def _batch_pattern(self, batch: str) -> str:
        return "/".join(
            [*(f"{name}=*" for name in self.layout.partitioning), f"batch={batch}"]
        )


class VersionedTable(Table):
    """A table that can overwrite or append to any number of partitions in one atomic commit.

    Each write creates a `version=N` folder. Its manifest maps every partition to the first and
    last version that hold its rows. Version 0 is the seed. Earlier versions remain readable.
    """

    _last_read: tuple[list[str], DataFrame] | None = None

    def version(self) -> int:
        """Return the latest version number."""
        return max(
            (int(value_of(name)) for name in self.folder.names("version=*")), default=0
        )

    def is_blank(self) -> bool:
        """Return whether the table has neither a seed nor a committed version."""
        return self._seed is None and self.version() == 0

    def last_batch(self) -> str | None:
        """Return the last committed batch name, which streams use to detect replays."""
        return self._note(self.version())["batch"]

    def read(
        self, version: int | None = None, within: Collection[str] = ("",)
    ) -> DataFrame:
        """Read a snapshot of the latest or the given version. Later writes do not affect it.

        Partitions that match none of the prefixes in `within` may be pruned.
        """
        version = self.version() if version is None else version
        if not version:
            return self._with_seed(self.no_rows())
        # Committed folders are immutable, so their file listing can be reused.
        folders = self.folders(version, within)
        cached_scan = self._last_read
        if cached_scan is None or cached_scan[0] != folders:
            cached_scan = self._last_read = folders, self._scan(folders)
        return cached_scan[1]

    def folders(self, version: int, within: Collection[str] = ("",)) -> list[str]:
        """Return the folders that make up a version."""
        all_ranges = self._note(version)["partitions"]
        prefixes = tuple(within)
        version_ranges = {
            name: bounds
            for name, bounds in all_ranges.items()
            if name.startswith(prefixes)
        }
        if version_ranges == all_ranges and {
            first for first, _ in version_ranges.values()
        } == {version}:
            return [_version_folder(version)]
        if all(first == last for first, last in version_ranges.values()):
            return [
                f"{_version_folder(first)}/{name}"
                for name, (first, _) in version_ranges.items()
            ]
        return [
            name for name, is_live in self._written(version_ranges).items() if is_live
        ]

    def unused_paths(self) -> list[str]:
        """Return the folders that only earlier versions need, which can be archived or deleted."""
        versions = self.folder.names("version=*")
        live_flags = self._written(self._note(self.version())["partitions"])
        live_versions = {
            name.partition("/")[0] for name, is_live in live_flags.items() if is_live
        }
        unused = {*versions[:-1]} - live_versions
        unused |= {
            name
            for name in live_flags
            if not live_flags[name] and name.partition("/")[0] in live_versions
        }
        return [f"{self.folder.path}/{name}" for name in sorted(unused)]

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._publish(df, None, batch)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append `df` without rewriting existing rows."""
        self.write(df, (), batch)

    def replace_days(
        self, df: DataFrame, dates: Collection[str], batch: str | None = None
    ) -> None:
        """Overwrite only the partitions for `dates` with the matching rows of `df`."""
        if dates or not self.version():
            filtered_df = self._conformed(df).where(
                date_partition_filter(self.layout.partition_by, dates)
            )
            self.write(filtered_df, self.layout.partitions_on(dates), batch)

    def write(
        self, df: DataFrame, drop_partitions: Collection[str], batch: str | None = None
    ) -> None:
        """Drop the existing rows in `drop_partitions` and append `df` in one atomic commit."""
        if self._seed is not None and not self.version():
            retained_seed_df = self._conformed(self._seed).where(
                ~self.layout.in_partitions(drop_partitions)
            )
            df = retained_seed_df.unionByName(self._conformed(df))
        self._publish(df, drop_partitions, batch)

    def _publish(
        self, df: DataFrame, drop_partitions: Collection[str] | None, batch: str | None
    ) -> None:
        new_version = self.version() + 1
        manifest = self._note(new_version - 1)
        old_ranges = manifest["partitions"]
        new_ranges = (
            {}
            if drop_partitions is None
            else {
                name: old_ranges[name]
                for name in old_ranges.keys() - {*drop_partitions}
            }
        )
        with StagingFolder(self.folder) as staging:
            self._write(self.layout.arranged(df), staging)
            for name in self.layout.partitions_below(staging):
                new_ranges[name] = [new_ranges.get(name, [new_version])[0], new_version]
            manifest = {"partitions": new_ranges, "batch": batch or manifest["batch"]}
            (staging / "_note.json").write_text(json.dumps(manifest))
            staging.rename(self.folder / _version_folder(new_version))
        self._on_change()

    def _note(self, version: int) -> dict:
        if not version:
            return {"partitions": {}, "batch": None}
        return json.loads(
            (self.folder / f"{_version_folder(version)}/_note.json").read_text()
        )

    def _written(self, version_ranges: dict[str, list[int]]) -> dict[str, bool]:
        """Map each partition folder of every version to whether it is in its live version range."""
        live_flags = {}
        for name in self.layout.partitions_below(self.folder, "version"):
            version, _, partition = name.partition("/")
            first, last = version_ranges.get(partition, (0, 0))
            live_flags[name] = first <= int(value_of(version)) <= last
        return live_flags


def _version_folder(version: int) -> str:
    return f"version={version:08d}"
