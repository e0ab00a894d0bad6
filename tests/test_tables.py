"""Tests that table writes are atomic and committed data is immutable."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from strata.jobs.writes import consolidate, filter_new_rows, apply_diff
from strata.session import create_small_df
from strata.sources.days import collect_partition_dates
from strata.sources.layout import Layout
from strata.sources.tables import AppendTable, VersionedTable
from strata.sources.warehouse import MissingTableError
from tests.compare import collect_sorted_tuples
from tests.restarts import stopped

LAYOUT = Layout("name string, day date, size int", "day")
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def rows(spark):
    def build_df(*values):
        records = [dict(zip(("name", "day", "size"), row)) for row in values]
        return create_small_df(spark, records, LAYOUT.columns)

    return build_df


@pytest.fixture
def appended(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "table"), LAYOUT)


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), LAYOUT)


def list_written_partitions(table: VersionedTable) -> list[str]:
    return table.folder.names(f"version={table.version():08d}/day=*")


def test_append_is_idempotent_and_readable_as_plain_parquet(spark, appended, rows):
    appended.append(rows(("a", MONDAY, 1)), "first")
    appended.append(rows(("a", TUESDAY, 1)), "first")
    appended.append(rows(("b", TUESDAY, 2)), "second")
    assert collect_sorted_tuples(appended.read()) == [
        ("a", MONDAY, 1),
        ("b", TUESDAY, 2),
    ]
    assert collect_sorted_tuples(appended.read_batch("second")) == [("b", TUESDAY, 2)]
    assert collect_sorted_tuples(appended.read(from_day=TUESDAY)) == [("b", TUESDAY, 2)]
    assert spark.read.parquet(appended.folder.path).count() == 2


def test_append_rejects_multi_day_batch_by_default(appended, rows):
    with pytest.raises(ValueError, match="several days"):
        appended.append(rows(("a", MONDAY, 1), ("b", TUESDAY, 2)), "both")
    assert collect_sorted_tuples(appended.read()) == []


def test_new_columns_require_explicit_schema_evolution(appended, rows):
    appended.append(rows(("a", MONDAY, 1)), "narrow")
    extended_df = rows(("b", MONDAY, 2)).withColumn("note", F.lit("x"))
    with pytest.raises(ValueError, match="note"):
        appended.append(extended_df, "wide")
    appended.widen([StructField("note", StringType())])
    appended.append(extended_df, "wide")
    assert collect_sorted_tuples(appended.read(), "name", "note") == [
        ("a", None),
        ("b", "x"),
    ]


def test_failed_write_leaves_table_unchanged(versioned, rows):
    versioned.replace(rows(("a", MONDAY, 1)))
    files_before = set(Path(versioned.folder.path).rglob("*.parquet"))
    with pytest.raises(Exception, match="broken"):
        versioned.replace(versioned.read().withColumn("name", F.raise_error("broken")))
    assert set(Path(versioned.folder.path).rglob("*.parquet")) == files_before
    assert collect_sorted_tuples(versioned.read()) == [("a", MONDAY, 1)]


def test_partition_overwrite_preserves_other_partitions_and_previous_versions(
    versioned, rows
):
    initial_rows = [("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3)]
    versioned.replace(rows(*initial_rows))
    partition_dates = collect_partition_dates(
        rows(("", TUESDAY, 0), ("", None, 0)), "day"
    )
    versioned.replace_days(rows(("d", TUESDAY, 4)), partition_dates)
    assert collect_sorted_tuples(versioned.read()) == [
        ("a", MONDAY, 1),
        ("d", TUESDAY, 4),
    ]
    assert list_written_partitions(versioned) == ["day=2025-01-07"]
    versioned.replace_days(rows(), {str(MONDAY)})
    assert collect_sorted_tuples(versioned.read()) == [("d", TUESDAY, 4)]
    assert collect_sorted_tuples(versioned.read(version=1)) == initial_rows


def unused(table: VersionedTable) -> list[str]:
    return [
        path.removeprefix(f"{table.folder.path}/version=0000000")
        for path in table.unused_paths()
    ]


def test_overwritten_partition_is_immediately_reported_unused(versioned, rows):
    versioned.replace(rows(("a", MONDAY, 1), ("b", TUESDAY, 2)))
    versioned.replace_days(rows(("c", MONDAY, 3)), {str(MONDAY)})
    assert unused(versioned) == ["1/day=2025-01-06"]
    versioned.replace_days(rows(), {str(TUESDAY)})
    assert unused(versioned) == ["1"]
    assert collect_sorted_tuples(versioned.read()) == [("c", MONDAY, 3)]


def test_appends_keep_manifest_size_constant_and_can_be_compacted(versioned, rows):
    monday_rows = [("a", MONDAY, size) for size in range(3)]
    for row in [("b", TUESDAY, 0), *monday_rows]:
        versioned.append(rows(row))
    manifest_sizes = {
        manifest.stat().st_size
        for manifest in Path(versioned.folder.path).glob("*[234]/_note.json")
    }
    assert len(manifest_sizes) == 1 and unused(versioned) == []
    consolidate(versioned)
    assert unused(versioned) == ["2", "3", "4"]
    assert collect_sorted_tuples(versioned.read()) == [*monday_rows, ("b", TUESDAY, 0)]


def test_retry_completes_interrupted_multi_day_batch(appended, rows):
    input_rows = [("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", None, 3)]
    with stopped("after", "table"):
        appended.append(rows(*input_rows), "all", many_days=True)
    appended.append(rows(*input_rows), "all", many_days=True)
    assert collect_sorted_tuples(appended.read()) == input_rows


def test_read_first_day_returns_earliest_partition_of_batch(appended, rows):
    appended.append(rows(("other", date(2024, 1, 1), 0)), "other")
    base_df = rows(("a", TUESDAY, 1), ("b", MONDAY, 2), ("c", None, 3))
    far_future_df = base_df.selectExpr("name", "DATE '+10000-01-01'", "size")
    appended.append(base_df.union(far_future_df), "load", many_days=True)
    assert collect_sorted_tuples(appended.read_first_day("load")) == [("b", MONDAY, 2)]
    assert collect_sorted_tuples(appended.read_first_day("absent")) == []


def test_seed_data_is_version_zero(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), LAYOUT, seed=rows(("a", MONDAY, 1)))
    table.append(rows(("b", MONDAY, 2)))
    table.append(rows(("c", MONDAY, 3)))
    assert [table.read(version).count() for version in (0, 1, 2)] == [1, 2, 3]


def test_apply_diff_moves_and_deletes_keys_and_writes_only_changed_partitions(
    versioned, rows
):
    sunday = date(2025, 1, 5)
    unchanged_rows = [("same", sunday, size) for size in range(6)]
    versioned.replace(
        rows(
            ("moved", MONDAY, 1),
            ("gone", MONDAY, 1),
            ("kept", MONDAY, 1),
            *unchanged_rows,
        )
    )
    for _ in range(2):
        existing_df = versioned.read().where("name != 'kept'")
        apply_diff(
            versioned,
            existing_df,
            rows(("moved", TUESDAY, 1), *unchanged_rows),
            ["name", "size"],
        )
    assert collect_sorted_tuples(versioned.read()) == [
        ("kept", MONDAY, 1),
        ("moved", TUESDAY, 1),
        *unchanged_rows,
    ]
    assert list_written_partitions(versioned) == ["day=2025-01-06", "day=2025-01-07"]
    assert versioned.version() == 2


def test_filter_new_rows_is_null_safe(versioned, rows, either_route):
    versioned.replace(rows(("a", None, None)))
    new_df = filter_new_rows(
        versioned, rows(*[("a", None, None), ("b", None, None)] * 6)
    )
    assert collect_sorted_tuples(new_df) == [("b", None, None)] * 6


@pytest.mark.parametrize("name", ["gold_daily", "unknown", "../elsewhere", "_progress"])
def test_reading_missing_table_raises(warehouse, name):
    with pytest.raises(MissingTableError):
        warehouse.read(name)
