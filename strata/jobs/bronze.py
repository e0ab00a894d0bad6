"""Create, profile, validate and compact the Bronze tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.jobs.writes import consolidate
from strata.operators.validation import ValidationResult
from strata.plans import feeds, orders
from strata.plans.messages import OFFSET_KEY
from strata.session import map_concurrently
from strata.sources.catalog import FEEDS, VERSIONED_TABLES
from strata.sources.warehouse import Warehouse, batch_name

# An ingestion date is complete once no load that started on it can still be running.
MAX_LOAD_DURATION = timedelta(hours=24)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing Bronze tables, leaving existing tables and rows unchanged."""
    warehouse.create(*FEEDS)


def log_metrics(
    warehouse: Warehouse, run_time: datetime, table_names: Sequence[str] = FEEDS
) -> DataFrame:
    """Append metrics for each Bronze table to `ingestion_metrics` and return the new rows."""
    metrics_df = feeds.ingestion_metrics(
        {name: warehouse.read(name) for name in table_names}
    )
    metrics_table = warehouse.table("ingestion_metrics")
    metrics_table.append(
        metrics_df.withColumn("metric_time", F.lit(run_time)), batch_name(run_time)
    )
    return metrics_table.read_batch(batch_name(run_time))


def sort_out(warehouse: Warehouse) -> ValidationResult:
    """Write each Kafka row to either `valid_rows` or `rejected_rows` and return both tables."""
    valid_df, rejected_df = orders.split(warehouse.read("bronze_kafka"))
    outputs = {"valid_rows": valid_df, "rejected_rows": rejected_df}

    def write_output(name: str) -> DataFrame:
        table = warehouse.table(name)
        table.replace(outputs[name].select(*table.schema().names))
        return table.read()

    return ValidationResult(*map_concurrently(warehouse.spark, write_output, outputs))


def compact_topic(warehouse: Warehouse, until: date) -> DataFrame:
    """Deduplicate and compact Kafka rows ingested before `until` and return a per-date report.

    Ingestion writes one directory per load. Compaction sizes each date's file count to its data
    volume, and all batch readers use the compacted files. Each date is compacted only once and
    must not receive any further loads.
    """
    bronze_table = warehouse.table("bronze_kafka")
    eligible_df = bronze_table.loads().where(F.col("ingestion_date") < until)
    if until.isoformat() > bronze_table.compacted_until():
        compacted_keys_df = bronze_table.compact.read().select(*OFFSET_KEY)
        new_df = feeds.deduplicate_by_offset(eligible_df).join(
            compacted_keys_df, list(OFFSET_KEY), "anti"
        )
        bronze_table.compact.append(new_df, until.isoformat())
    warehouse.offer("bronze_kafka")
    return feeds.compaction_report(eligible_df, bronze_table.compact.read())


def compact_appends(warehouse: Warehouse) -> None:
    """Compact the small directories appended to tables such as closed history and quarantine."""
    tables = [
        warehouse.table(name) for name in warehouse.names() if name in VERSIONED_TABLES
    ]
    map_concurrently(warehouse.spark, consolidate, tables)


def compact_api(warehouse: Warehouse) -> DataFrame:
    """Deduplicate records from overlapping polls into `bronze_api_compact` and return it."""
    compact_table = warehouse.table("bronze_api_compact")
    compact_table.replace(feeds.distinct_api_records(warehouse.read("bronze_api")))
    return compact_table.read()
