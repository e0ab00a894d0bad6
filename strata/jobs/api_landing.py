"""Ingestion of order API responses into Bronze."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.jobs import widening
from strata.operators.union import union_all
from strata.plans import polls
from strata.plans.lineage import with_lineage
from strata.plans.sent_columns import json_cells
from strata.session import cached, map_concurrently
from strata.sources.endpoints import SHARED_TABLE, Answer, Endpoint, ask, poll
from strata.sources.warehouse import Warehouse, batch_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollReport:
    """Report on the stored poll `outcomes` of a single run."""

    outcomes: DataFrame

    def endpoints(self) -> DataFrame:
        """Return the status, poll count and record count for each endpoint."""
        return polls.endpoint_report(self.outcomes)

    def failures(self) -> list[str]:
        """Return a message for each endpoint with a failed poll. Any message means the run failed."""
        return sorted(
            f"endpoint {row.endpoint}: {row.failed_polls} of {row.polls} polls failed"
            for row in self.endpoints().where(~F.col("endpoint_ok")).collect()
        )


def record_outcomes(
    warehouse: Warehouse, classified_df: DataFrame, batch: str
) -> PollReport:
    """Append the outcome of every classified poll to `api_polls`."""
    table = warehouse.table("api_polls")
    table.append(classified_df.select(*table.schema().names), batch)
    return PollReport(table.read_batch(batch))


def land_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    run_time: datetime,
    endpoints: Sequence[Endpoint] = (),
    batch: str | None = None,
) -> PollReport:
    """Append orders from successful polls to each endpoint's table, defaulting to `bronze_api`.

    Failed polls write no orders, do not block other polls, and are listed in the report. Outcomes
    are written last, so they also serve as the commit marker for the `batch`.
    """
    batch = batch or batch_name(run_time)
    routes = (
        F.when(F.col("endpoint") == endpoint.name, endpoint.table)
        for endpoint in endpoints
    )
    target_table = F.coalesce(*routes, F.lit(SHARED_TABLE))
    typed_tables = {endpoint.table for endpoint in endpoints if endpoint.typed_fields}
    load_id = F.concat(F.lit("api_"), "api_fetched_at")

    def append_orders(table_name: str) -> None:
        table = warehouse.table(table_name, like=SHARED_TABLE)
        if table.holds(batch):
            return
        records_df = polls.records(classified_df.where(target_table == table_name))
        column_types = {}
        if table_name in typed_tables:
            column_types = widening.infer_type_mapping(
                json_cells(records_df).where(F.col("kind").isNotNull())
            )
        orders_df = polls.extract_orders(
            records_df, widening.widen(table, column_types)
        )
        table.append(with_lineage(orders_df, "api", run_time, load_id), batch)

    with cached(polls.classify_responses(responses_df)) as classified_df:
        map_concurrently(
            warehouse.spark,
            append_orders,
            {SHARED_TABLE, *(endpoint.table for endpoint in endpoints)},
        )
        return record_outcomes(warehouse, classified_df, batch)


def land_pending_responses(
    warehouse: Warehouse, endpoints: Sequence[Endpoint], run_time: datetime
) -> PollReport:
    """Ingest every pending batch in `api_responses`, regardless of when it was fetched.

    The report covers those batches and the one fetched at `run_time`.
    """
    responses_table = warehouse.table("api_responses")
    outcomes_table = warehouse.table("api_polls")
    pending_batches = sorted(responses_table.batches() - outcomes_table.batches())
    for batch in pending_batches:
        land_responses(
            warehouse, responses_table.read_batch(batch), run_time, endpoints, batch
        )
    return PollReport(
        union_all(
            map(outcomes_table.read_batch, {*pending_batches, batch_name(run_time)})
        )
    )


def poll_and_land(
    warehouse: Warehouse,
    endpoints: Sequence[Endpoint],
    run_time: datetime,
    fetch: Callable[[Endpoint], Answer] = ask,
) -> PollReport:
    """Poll every endpoint once, stage the responses in `api_responses`, and ingest pending batches."""
    responses_df = poll(warehouse.spark, endpoints, fetch)
    warehouse.table("api_responses").append(responses_df, batch_name(run_time))
    log.info("polled %d endpoints", len(endpoints))
    return land_pending_responses(warehouse, endpoints, run_time)
