"""Runner for checkpointed `foreachBatch` streaming queries."""

import json
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.session import tidy_scratch
from strata.sources.folders import Location
from strata.sources.warehouse import Warehouse

DEFAULT_TRIGGER_INTERVAL = timedelta(seconds=30)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    on_batch: Callable[[DataFrame, str], None],
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch of `stream` to `on_batch`, resuming from the last checkpoint.

    By default, process all available data and return the terminated query. With `trigger_interval`,
    poll for new rows at that interval and return the active query.

    `on_batch` also receives a batch name. After a restart, Spark may replay the last batch under
    the same name, which lets writers detect the replay and stay idempotent.
    """
    checkpoint_dir = warehouse.progress_folder(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset if the checkpoint is lost, so the batch name includes the query ID.
        query_id = json.loads(
            Location(warehouse.spark, f"{checkpoint_dir}/metadata").read_text()
        )["id"]
        with tidy_scratch(warehouse.spark):
            on_batch(batch_df, f"stream-{query_id[:13]}-{batch_id:08d}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if trigger_interval is not None:
        interval = f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        return writer.trigger(processingTime=interval).start(
            checkpointLocation=checkpoint_dir
        )
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_dir)
    query.awaitTermination()
    return query
