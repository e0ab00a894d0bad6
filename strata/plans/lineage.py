"""Lineage columns that record when and from which source a row was ingested into Bronze."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_lineage(
    df: DataFrame,
    source_system: str,
    ingestion_time: datetime,
    load_id: Column | str | None = None,
) -> DataFrame:
    """Add lineage columns. A load's rows share one ingestion time, so Silver reads it in full."""
    return df.withColumns(
        {
            "ingestion_time": F.lit(ingestion_time),
            "ingestion_date": F.lit(ingestion_time.astimezone(UTC).date()),
            "source_system": F.lit(source_system),
            "processing_time": F.lit(ingestion_time),
            "load_id": F.lit(load_id).cast("string"),
        }
    )
