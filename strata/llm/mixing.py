"""Sample a corpus to match target token proportions across several dimensions at once.

Documents with the same value in every dimension, such as source, language and topic, form a cell
with a single sampling probability. Iterative proportional fitting, or raking (Deming and Stephan,
1940), cycles through the dimensions and rescales the probabilities of each value's cells until
their expected token count matches that value's target. Probabilities are capped at 1, so documents
are never oversampled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.names import quoted_col
from strata.llm.storage import materialize, materialize_result
from strata.operators.skew import lookup_join

# Maximum number of cells to fit on the driver and broadcast. Larger inputs use distributed joins.
CELLS_IN_MEMORY = 500_000

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TemperatureWeighting:
    """Weight each value by token count ** `exponent`: 1 preserves proportions, 0 is uniform."""

    exponent: float


Target = Mapping[object, float] | TemperatureWeighting


def _null_safe_hash(*dimensions: str) -> Column:
    """Hash the given columns, treating null as a distinct value."""
    columns = [quoted_col(name) for name in dimensions]
    return F.xxhash64(
        *(part for column in columns for part in (column.isNull(), column))
    )


def _explicit_weight(dimension: str, target: Target) -> Column:
    if isinstance(target, TemperatureWeighting):
        return F.lit(1.0)
    value = quoted_col(dimension)
    weights = {key: float(weight) for key, weight in target.items() if key is not None}
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    matched_weight = F.try_element_at(weight_map, value) if weights else F.lit(None)
    return F.coalesce(
        F.when(value.isNull(), float(target.get(None, 0))), matched_weight, F.lit(0.0)
    )


def _with_token_targets(
    cells: DataFrame, targets: list[Target], token_budget: float, size: int
) -> DataFrame:
    """Add one column per dimension with the target token count for the cell's value."""
    result = cells
    for axis, target in enumerate(targets):
        weight = F.max(f"weight_{axis}")
        if isinstance(target, TemperatureWeighting):
            weight = F.pow(F.sum("tokens"), float(target.exponent))
        weights_df = cells.groupBy(f"value_{axis}").agg(weight.alias("weight"))
        total_weight = weights_df.agg(F.sum("weight")).first()[0] or 1.0
        token_target = (F.col("weight") * (token_budget / total_weight)).alias(
            f"goal_{axis}"
        )
        targets_df = weights_df.select(f"value_{axis}", token_target)
        result = lookup_join(result, targets_df, [f"value_{axis}"], row_count=size)
    return result


def _rake_in_memory(
    cells: DataFrame, axes: int, share: float, max_sweeps: int
) -> DataFrame:
    table = cells.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy()
    token_targets = [table[f"goal_{axis}"].to_numpy() for axis in range(axes)]
    value_codes = [
        np.unique(table[f"value_{axis}"], return_inverse=True)[1]
        for axis in range(axes)
    ]
    probs = np.full(len(tokens), float(share))
    for _ in range(max_sweeps):
        previous_probs = probs
        for codes, token_target in zip(value_codes, token_targets):
            expected = np.bincount(codes, probs * tokens)[codes]
            probs = np.minimum(
                1, probs * token_target / np.where(expected > 0, expected, 1)
            )
        if np.abs(probs - previous_probs).max(initial=0) < _TOLERANCE:
            break
    fitted = pa.table({"cell": table["cell"], "probability": probs})
    return cells.sparkSession.createDataFrame(fitted)


def _rake_by_joins(
    cells: DataFrame, axes: int, share: float, max_sweeps: int
) -> DataFrame:
    cells = materialize(cells.withColumn("probability", F.lit(float(share))))
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", F.col("probability"))
        for axis in range(axes):
            expected = F.sum(F.col("probability") * F.col("tokens")).alias("expected")
            marginals_df = cells.groupBy(f"value_{axis}").agg(expected)
            scaled = F.expr(
                f"least(1, probability * goal_{axis} / if(expected > 0, expected, 1))"
            )
            joined_df = lookup_join(cells, marginals_df, [f"value_{axis}"])
            cells = materialize(
                joined_df.withColumn("probability", scaled).drop("expected")
            )
        if cells.where(
            F.abs(F.col("probability") - F.col("before")) >= _TOLERANCE
        ).isEmpty():
            break
    return cells.select("cell", "probability")


def calibrate(
    documents: DataFrame,
    targets: Mapping[str, Target],
    tokens: str = "n_tokens",
    share: float = 0.5,
    max_sweeps: int = 200,
) -> DataFrame:
    """Add a sampling `probability` to each row, calibrated to retain `share` of the `tokens`.

    `targets` maps each column to the relative weights of its values, or to `TemperatureWeighting`.
    Null is treated as a regular value. Values without a weight are never sampled, and weights for
    values without tokens are ignored. A value with fewer tokens than its target contributes all it
    has, and the remaining targets are met as closely as `max_sweeps` iterations allow.

    Null and negative token counts are treated as 0; a cell with no tokens has probability 0.
    Duplicate rows are counted separately. An existing `probability` column is overwritten, and all
    other columns are returned unchanged.
    """
    weights = [
        w
        for spec in targets.values()
        if isinstance(spec, Mapping)
        for w in spec.values()
    ]
    if not targets or not 0 < share <= 1 or min(weights, default=0) < 0:
        raise ValueError("needs a target, no negative weight, and a share in (0, 1]")
    spark = documents.sparkSession
    group_cols = [_null_safe_hash(*targets).alias("cell")]
    for axis, (dimension, target) in enumerate(targets.items()):
        group_cols.append(_null_safe_hash(dimension).alias(f"value_{axis}"))
        group_cols.append(_explicit_weight(dimension, target).alias(f"weight_{axis}"))
    token_sum = F.sum(F.greatest(F.col(tokens).cast("double"), F.lit(0.0))).alias(
        "tokens"
    )
    cells = materialize(
        documents.groupBy(*group_cols).agg(token_sum).where("tokens > 0")
    )
    cell_count, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    cells = _with_token_targets(
        cells, list(targets.values()), share * (total_tokens or 0), cell_count
    )

    input_df = documents.drop("probability")
    keyed_df = input_df.select(
        F.struct("*").alias("row"), _null_safe_hash(*targets).alias("cell")
    )
    if cell_count <= CELLS_IN_MEMORY:
        fitted_df = _rake_in_memory(cells, len(targets), share, max_sweeps)
        joined_df = keyed_df.join(F.broadcast(fitted_df), "cell", "left")
    else:
        rake = partial(_rake_by_joins, cells, len(targets), share, max_sweeps)
        joined_df = lookup_join(keyed_df, materialize_result(spark, rake), ["cell"])
    return joined_df.select(
        "row.*", F.coalesce("probability", F.lit(0.0)).alias("probability")
    )


def is_sampled(seed: int = 0) -> Column:
    """Return a boolean column that selects each row with its `probability`.

    Sampling uses a hash of `doc_id`, so it is deterministic and rows sharing an id get the same draw.
    """
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2**53
    return uniform_draw < F.col("probability")
