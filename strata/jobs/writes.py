"""Idempotent partial updates to versioned tables."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sieve import PrefilterResult, prefilter
from strata.operators.skew import lookup_join
from strata.operators.union import union_all
from strata.session import cached
from strata.sources.days import collect_partition_dates
from strata.sources.layout import CURRENT
from strata.sources.tables import VersionedTable


def current_versions(history: VersionedTable) -> DataFrame:
    """Read the current rows of a history table without listing the files of closed versions."""
    return history.read(within=[CURRENT]).where("is_current")


def filter_new_rows(
    table: VersionedTable,
    df: DataFrame,
    existing_filter: Column | None = None,
    key_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the rows of `df` not yet in `table`, matching on `key_columns` (default: all columns).

    `existing_filter` restricts the stored rows to possible duplicates. These only exist on a
    rerun, so the anti join is normally skipped.
    """
    if table.is_blank():
        return df
    existing_df = (
        table.read() if existing_filter is None else table.read().where(existing_filter)
    )
    if existing_df.isEmpty():
        return df
    join_key = F.struct(*key_columns or df.columns).alias("_row")
    existing_keys_df = existing_df.select(join_key).distinct()
    return lookup_join(
        df.select("*", join_key), existing_keys_df, ["_row"], "left_anti"
    ).drop("_row")


def overwrite_changed_partitions(
    table: VersionedTable, df: DataFrame, changed: DataFrame
) -> None:
    """Overwrite `table` with `df`, writing only the date partitions that contain `changed` rows."""
    if table.layout.partition_by and table.version():
        table.replace_days(
            df, collect_partition_dates(changed, table.layout.partition_by)
        )
    else:
        table.replace(df)


def delete_and_insert(
    table: VersionedTable,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    key_columns: Sequence[str],
    batch_id: str | None = None,
    current: PrefilterResult | None = None,
) -> None:
    """Delete the stored rows that match `deletes_df` on `key_columns`, and insert `inserts_df`.

    Only the affected partitions are written. Closed versions are appended to their partition,
    unless it also has a delete. Both DataFrames are read several times, so they should be cached.
    To save a scan, pass the already prefiltered current versions of a history table as `current`.
    Its candidates must include every current version being deleted.
    """
    layout = table.layout
    delete_keys_df = deletes_df.select(*key_columns)

    def prefilter_partitions(partitions: set[str]) -> Iterator[PrefilterResult]:
        reused_partitions = (
            {name for name in partitions if name.startswith(CURRENT)}
            if current
            else set()
        )
        if reused_partitions:
            partition_filter = layout.in_partitions(reused_partitions)
            yield PrefilterResult(
                *(layout.with_derived(df).where(partition_filter) for df in current)
            )
        if unread_partitions := partitions - reused_partitions:
            yield prefilter(
                table.read(within=unread_partitions), delete_keys_df, key_columns
            )

    def apply_changes(*prefiltered: PrefilterResult) -> DataFrame:
        retained_dfs = [
            part.candidates.join(delete_keys_df, list(key_columns), "anti")
            for part in prefiltered
        ]
        return union_all(
            [
                *retained_dfs,
                *(part.others for part in prefiltered),
                layout.with_derived(inserts_df),
            ]
        )

    if not (layout.partition_by and table.version()):
        table.replace(
            apply_changes(prefilter(table.read(), delete_keys_df, key_columns)),
            batch_id,
        )
        return
    current_inserts_df = (
        inserts_df.where("is_current") if layout.is_history else inserts_df
    )
    affected_partitions = layout.partitions_of(
        union_all(map(layout.with_derived, (deletes_df, current_inserts_df)))
    )
    if affected_partitions or not inserts_df.isEmpty():
        table.write(
            apply_changes(*prefilter_partitions(affected_partitions)),
            affected_partitions,
            batch_id,
        )


def apply_diff(
    table: VersionedTable,
    old_df: DataFrame,
    new_df: DataFrame,
    key_columns: Sequence[str],
    batch_id: str | None = None,
    extra_inserts_df: DataFrame | None = None,
    current: PrefilterResult | None = None,
) -> None:
    """Replace the stored rows `old_df` with `new_df`, writing only where they differ.

    `extra_inserts_df` holds additional rows known not to equal any old row, so they skip the diff.
    See `delete_and_insert` for `current`.
    """
    sign = F.col("_sign")
    signed_df = old_df.select(*new_df.columns, F.lit(-1).alias("_sign")).union(
        new_df.select("*", F.lit(1))
    )
    net_counts_df = signed_df.groupBy(*new_df.columns).agg(F.sum(sign).alias("_sign"))
    with cached(net_counts_df.where(sign != 0)) as diff_df:
        deletes_df, inserts_df = (
            diff_df.where(condition).drop("_sign") for condition in (sign < 0, sign > 0)
        )
        if extra_inserts_df is not None:
            inserts_df = inserts_df.unionByName(extra_inserts_df)
        delete_and_insert(table, deletes_df, inserts_df, key_columns, batch_id, current)


def upsert(
    table: VersionedTable,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    batch_id: str | None = None,
) -> None:
    """Upsert `updates_df` into an unpartitioned table, matching on `key_columns`."""
    with cached(updates_df):
        delete_and_insert(table, updates_df, updates_df, key_columns, batch_id)


def consolidate(table: VersionedTable) -> None:
    """Compact each partition that has been appended to back into a single folder."""
    folder_counts = Counter(
        name.partition("/")[2] for name in table.folders(table.version())
    )
    if fragmented_partitions := [
        partition for partition, count in folder_counts.items() if count > 1
    ]:
        table.write(table.read(within=fragmented_partitions), fragmented_partitions)
