"""Quarantine rejected rows and release those that can be repaired."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.json_text import UNLIMITED_SIZE_OPTIONS
from strata.jobs.marks import Batch
from strata.jobs.writes import filter_new_rows
from strata.operators.union import union_all
from strata.plans import orders, rejects
from strata.plans.feeds import is_unprocessed
from strata.session import cached
from strata.sources.warehouse import Warehouse


def _records(batch: Batch) -> DataFrame:
    candidates_df = batch.rows if batch.invalid is None else batch.invalid
    return rejects.quarantine_records(candidates_df, batch.feed)


def store_rejects(
    warehouse: Warehouse, batches: Sequence[Batch], run_time: datetime
) -> None:
    """Append the batches' invalid rows to `quarantine`, skipping rows already stored.

    Duplicates of a row belong to the same load and are written together, so a restart or rerun
    quarantines each rejected row exactly once, even if its batch has grown since.
    """
    table = warehouse.table("quarantine")
    table.create()
    if not batches:
        return
    rejected_df = union_all(map(_records, batches))
    source_col = F.col("source_table")
    batch_filters = [
        (source_col == batch.feed) & is_unprocessed(batch.mark) for batch in batches
    ]
    # Ignore null fields when comparing rows, since schema evolution adds them to existing rows.
    fields = F.map_entries(
        F.from_json("original_data", "map<string,string>", UNLIMITED_SIZE_OPTIONS)
    )
    non_null_fields = F.filter(fields, lambda field: field["value"].isNotNull())
    new_df = filter_new_rows(
        table, rejected_df, reduce(or_, batch_filters), [source_col, non_null_fields]
    )
    table.append(new_df.withColumn("quarantine_timestamp", F.lit(run_time)))


def redrive(warehouse: Warehouse) -> None:
    """Move quarantined rows that pass validation after repair to `released_orders`.

    Rows are appended there before being removed from quarantine, so a failure between the two
    writes loses no data.
    """
    quarantine_table = warehouse.table("quarantine")
    released_table = warehouse.table("released_orders")
    quarantined_df = quarantine_table.read()
    with cached(rejects.with_repairs(quarantined_df)) as repaired_df:
        valid_df = orders.clean_orders(repaired_df.where("is_released"))
        new_df = filter_new_rows(
            released_table,
            valid_df.select(*released_table.no_rows().drop("replayed").columns),
        )
        released_table.append(new_df.withColumn("replayed", F.lit(False)))
        quarantine_table.replace(
            repaired_df.where(~F.col("is_released")).select(*quarantined_df.columns)
        )
