"""Build SCD Type 2 order history from row timestamps rather than job run times."""

from collections.abc import Callable
from datetime import UTC

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.jobs.writes import current_versions, apply_diff
from strata.operators.sieve import PrefilterResult, prefilter, reapply_prefilter
from strata.operators.skew import lookup_join
from strata.operators.union import union_all
from strata.plans import orders
from strata.session import cached, materialize, tidy_scratch
from strata.sources.tables import AppendTable, VersionedTable
from strata.sources.warehouse import Warehouse

VERSION_KEY = (*orders.KEY, "valid_from")

# Callback that finalizes rebuilt versions, given the stored versions they replace.
FinalizeFn = Callable[[DataFrame, DataFrame], DataFrame]


def to_observations(topic_df: DataFrame, observed_at: Column) -> DataFrame:
    """Convert each valid row to an observation of its order's state at `observed_at`."""
    valid_df = orders.valid_orders(topic_df)
    return valid_df.select(
        *orders.KEY,
        *orders.STATE,
        observed_at.alias("valid_from"),
        *orders.ARRIVAL_COLUMNS
    )


def _build_history(observations_df: DataFrame) -> DataFrame:
    return orders.VERSIONS.build(observations_df, orders.OFFSET_PRECEDENCE)


def rebuild_history(warehouse: Warehouse, topic_df: DataFrame) -> None:
    """Fully rebuild `order_history`, with the same result as merging every load in sequence."""
    history_df = _build_history(to_observations(topic_df, F.col("ingestion_time")))
    warehouse.table("order_history").replace(history_df)


def extend_history(
    history: VersionedTable,
    observation_log: AppendTable,
    observations_df: DataFrame,
    batch: str,
    finalize: FinalizeFn,
) -> None:
    """Merge a batch of observations into a history table, including late-arriving data.

    An observation with an unchanged state creates no version, but a late arrival may still fall
    between it and its predecessor. All observations are therefore kept in `observation_log`,
    partitioned by day. A batch reads the log only from its own earliest timestamp onward, and reads
    closed versions only if it has an observation at or before the start of a current version.
    Only orders that may have a stored version are joined. Reapplying a batch is idempotent.
    """
    if history.last_batch() == batch:
        return
    observation_log.append(observations_df, batch, many_days=True)
    batch_df = observation_log.read_batch(batch)
    join_keys = list(orders.KEY)
    valid_from = F.col("valid_from")
    if history.is_blank():
        history.replace(finalize(_build_history(batch_df), history.no_rows()), batch)
        return
    (batch_start,) = (
        observation_log.read_first_day(batch).agg(F.min(valid_from)).first()
    )
    if batch_start is None:
        return
    batch_start = batch_start.astimezone(UTC)

    def filter_to_batch_keys(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, batch_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    # Every later step reuses the stored versions. Caching would repeat their full query plan in
    # each step, so materialize them to the scratch directory to truncate the lineage.
    with tidy_scratch(history.spark):
        versions = current_versions(history)
        current_df = materialize(prefilter(versions, batch_df, join_keys).candidates)
        candidates_df = prefilter(batch_df, current_df, join_keys).candidates
        first_seen_df = candidates_df.groupBy(*join_keys).agg(
            F.min(valid_from).alias("first")
        )
        affected_df = materialize(current_df.join(first_seen_df, join_keys))
        if affected_df.agg(F.bool_or(valid_from >= F.col("first"))).first()[0]:
            closed_df = history.read().where(
                ~F.col("is_current") & (F.col("valid_to") >= batch_start)
            )
            affected_df = union_all(
                [affected_df, materialize(filter_to_batch_keys(closed_df))]
            )
        recent_df = batch_df.where(valid_from >= batch_start)
        prior_batches_df = observation_log.read_others(batch, batch_start.date()).where(
            valid_from >= batch_start
        )
        if not prior_batches_df.isEmpty():
            recent_df = union_all([recent_df, filter_to_batch_keys(prior_batches_df)])
        prefiltered_current = reapply_prefilter(versions, current_df, join_keys)
        _rebuild_versions(
            history,
            prefiltered_current,
            affected_df.drop("first"),
            recent_df,
            batch,
            finalize,
        )


def _rebuild_versions(
    history: VersionedTable,
    prefiltered_current: PrefilterResult,
    stored: DataFrame,
    recent_df: DataFrame,
    batch: str,
    finalize: FinalizeFn,
) -> None:
    # Treat each stored version as an observation, since it may predate the range read from the log.
    with cached(_build_history(union_all([stored, recent_df]))) as built:
        candidates_df, unmatched_df = prefilter(built, stored, orders.KEY)
        rebuilt_df = finalize(candidates_df, stored)
        new_orders_df = finalize(unmatched_df, history.no_rows())
        apply_diff(
            history,
            stored,
            rebuilt_df,
            VERSION_KEY,
            batch,
            new_orders_df,
            prefiltered_current,
        )


def _continue_version_numbers(built: DataFrame, stored: DataFrame) -> DataFrame:
    offsets_df = stored.groupBy(*orders.KEY).agg(
        (F.min("version_no") - 1).alias("before")
    )
    version_no = F.col("version_no") + F.zeroifnull("before")
    renumbered_df = built.join(offsets_df, list(orders.KEY), "left").withColumn(
        "version_no", version_no
    )
    return renumbered_df.drop("before")


def merge_into_history(
    warehouse: Warehouse, topic_df: DataFrame, batch: str, observed_at: Column
) -> None:
    """Merge a batch of rows into `order_history`, using `observed_at` as the effective time."""
    history = warehouse.table("order_history")
    observation_log = warehouse.table("order_sightings")
    extend_history(
        history,
        observation_log,
        to_observations(topic_df, observed_at),
        batch,
        _continue_version_numbers,
    )
