"""A Bronze table whose completed date partitions are compacted into fewer files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.days import value_of
from strata.sources.folders import StagingFolder
from strata.sources.tables import AppendTable, VersionedTable


class CompactedTable(AppendTable):
    """An append table that serves batch reads of dates before `compacted_until` from `compact`.

    Streams keep reading the original loads, so compaction never gives them duplicate rows.
    """

    def __init__(self, compact: VersionedTable, *args):
        super().__init__(*args)
        self.compact = compact

    def compacted_until(self) -> str:
        """Return the first uncompacted date, or an empty string before the first compaction."""
        return self.compact.last_batch() or ""

    def loads(self, from_day: date | None = None) -> DataFrame:
        """Read the rows that have not been compacted."""
        if not (cutoff := self.compacted_until()):
            return super().read(from_day)
        start_date = max(date.fromisoformat(cutoff), from_day or date.min)
        return (
            super()
            .read(start_date)
            .where(F.col(self.layout.partition_by) >= start_date)
        )

    def read(self, from_day: date | None = None) -> DataFrame:
        """Read all rows. With `from_day`, skip file listing for loads of earlier dates."""
        if (from_day or date.min).isoformat() >= self.compacted_until():
            return self.loads(from_day)
        return self.compact.read().unionByName(self.loads(from_day))

    def unused_paths(self) -> list[str]:
        """Return the original partition paths of compacted dates. Only lagging streams need them."""
        partitions = self.layout.partitions_below(self.folder)
        cutoff = self.compacted_until()
        return [
            f"{self.folder.path}/{name}"
            for name in partitions
            if value_of(name) < cutoff
        ]

    def _days_to_add(self, staging: StagingFolder) -> list[str]:
        partitions = super()._days_to_add(staging)
        if partitions and value_of(partitions[0]) < self.compacted_until():
            raise ValueError(
                f"{partitions[0]} is compacted, so no reader would see a further load"
            )
        return partitions
