"""Customer sessionization that handles late-arriving data.

Spark's `session_window` either drops late rows or re-emits every session with every batch. This job
stores sessions in a table instead and merges each batch with only the sessions it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.jobs.writes import apply_diff
from strata.operators.sessions import merge_spans, build_spans
from strata.plans import orders
from strata.session import cached
from strata.sources.tables import VersionedTable
from strata.sources.warehouse import Warehouse
from strata.streaming.runner import run_stream

SESSION_GAP = timedelta(minutes=30)


def _merge_with_stored_sessions(
    table: VersionedTable, spans: DataFrame, gap: timedelta, batch_name: str
) -> None:
    """Merge new spans with stored sessions that end at most `gap` before the user's first span."""
    earliest_end = F.min("session_start") - F.lit(gap)
    (start_date,) = spans.agg(earliest_end.cast("date")).first()
    if start_date is None:
        return
    user_cutoffs = spans.groupBy("user_id").agg(earliest_end.alias("reach"))
    recent = (
        table.read()
        .where(F.col("end_date") >= start_date)
        .join(user_cutoffs, "user_id")
    )
    with cached(
        recent.where("session_end >= reach").select(*spans.columns)
    ) as existing:
        merged = merge_spans(spans.unionByName(existing), ["user_id"], gap)
        apply_diff(table, existing, merged, ["user_id", "session_start"], batch_name)


def maintain_sessions(
    warehouse: Warehouse,
    topic_rows: DataFrame,
    every: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Incrementally update `customer_sessions` from all rows with a user ID, even invalid ones."""
    table = warehouse.table("customer_sessions")
    table.create()
    activity = topic_rows.where(F.trim("user_id") != "").select(
        orders.clean_id("user_id").alias("user_id"),
        orders.event_time().alias("time"),
        (orders.clean_status() == "completed").alias("is_completed"),
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts = {
            "row_count": F.count("*"),
            "completed_rows": F.count_if("is_completed"),
        }
        spans = build_spans(batch_df, ["user_id"], "time", gap, counts)
        if table.is_blank():
            table.replace(merge_spans(spans, ["user_id"], gap), batch_name)
        elif table.last_batch() != batch_name:
            with cached(spans):
                _merge_with_stored_sessions(table, spans, gap, batch_name)

    return run_stream(warehouse, "customer_sessions", activity, process_batch, every)
