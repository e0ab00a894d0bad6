"""Exact top-k search by exhaustive term-at-a-time accumulation.

A sparse row has a `vec_id`, `terms` and `weights`. Rows are partitioned into blocks, and an
inverted index is built for each block. For each query term, the posting list is multiplied by the
query weight and accumulated into a dense array with one score per row of the block. `np.partition`
selects the top k rows per block, and Spark merges the results across blocks.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strata.llm import blocks
from strata.llm.arrays import (
    segment_offsets,
    find_sorted,
    from_lists,
    segment_ids,
    reduce_segments,
    find_runs,
)
from strata.llm.storage import materialize
from strata.llm.vectors import finite_vectors, top_k_per_query

BLOCK_POSTINGS = 1_000_000


def to_sparse_rows(vectors: DataFrame, scale: int | None = None) -> DataFrame:
    """Convert the `finite_vectors` to sparse rows, using non-zero component indices as terms.

    If `scale` is given, each component x is first quantized to the integer floor(scale * x).
    """
    weight = "x" if scale is None else f"floor({scale} * x)"
    entries = f"transform(embedding, (x, term) -> struct(term, {weight} AS weight))"
    return (
        finite_vectors(vectors)
        .selectExpr(
            "vec_id", f"filter({entries}, entry -> entry.weight != 0) AS entries"
        )
        .selectExpr("vec_id", "entries.term AS terms", "entries.weight AS weights")
    )


def _norms(rows: pa.Table) -> np.ndarray:
    weights, sizes = from_lists(rows["weights"])
    return np.sqrt(reduce_segments(np.add, np.square(weights, dtype=np.float64), sizes))


def _check_overflow(rows: pa.Table, queries: pa.Table) -> None:
    """Raise if a query's score bound, its norm times the largest other row norm, exceeds int64."""
    norms = _norms(rows)
    second_norm, max_norm = np.sort(np.append(norms, 0))[-2:]
    is_self_match = (
        queries["vec_id"].to_numpy() == rows["vec_id"].to_numpy()[norms.argmax()]
    )
    if (
        _norms(queries) * np.where(is_self_match, second_norm, max_norm) >= 2**63
    ).any():
        raise OverflowError(
            "scores may exceed 64 bits; use smaller or floating-point weights"
        )


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` highest scores, breaking ties by lowest index."""
    if len(scores) <= count:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -count)[-count]
    above = np.flatnonzero(scores > cutoff)
    return np.concatenate(
        [above, np.flatnonzero(scores == cutoff)[: count - len(above)]]
    )


def _search_block(count: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    (terms, sizes), (weights, _) = from_lists(rows["terms"]), from_lists(
        rows["weights"]
    )
    (q_terms, q_sizes), (q_weights, _) = map(
        from_lists, (queries["terms"], queries["weights"])
    )
    if weights.dtype.kind == "i" and rows.num_rows:
        _check_overflow(rows, queries)

    order = np.argsort(terms, kind="stable")
    starts, _ = find_runs(terms[order])
    posting_rows = np.split(segment_ids(sizes)[order], starts[1:])
    posting_weights = np.split(weights[order], starts[1:])
    term_indices = find_sorted(terms[order[starts]], q_terms)

    count = min(count, rows.num_rows)
    top_indices = np.empty((queries.num_rows, count), np.int64)
    top_scores = np.empty(top_indices.shape, weights.dtype)
    for q_idx, (start, end) in enumerate(pairwise(segment_offsets(q_sizes))):
        scores = np.zeros(rows.num_rows, weights.dtype)
        for term_idx, q_weight in zip(
            term_indices[start:end].tolist(), q_weights[start:end]
        ):
            if term_idx >= 0:
                np.add.at(
                    scores, posting_rows[term_idx], posting_weights[term_idx] * q_weight
                )
        top_indices[q_idx] = _top_k_indices(scores, count)
        top_scores[q_idx] = scores[top_indices[q_idx]]
    return pa.table(
        {
            "query_id": np.repeat(queries["vec_id"].to_numpy(), count),
            "vec_id": rows["vec_id"].to_numpy()[top_indices.ravel()],
            "score": top_scores.ravel(),
        }
    )


def _prepare_rows(
    rows: DataFrame, weight_type: str, block_postings: int
) -> tuple[DataFrame, int]:
    """Return the valid sparse rows, deduplicated by id, and the number of blocks they need."""
    is_valid = (
        "vec_id IS NOT NULL AND size(terms) = size(weights) AND forall(terms, x -> x IS NOT NULL) "
        "AND forall(weights, x -> abs(double(x)) < double('inf'))"
    )
    entries = F.struct(
        F.col("terms").cast("array<long>").alias("terms"),
        F.col("weights").cast(f"array<{weight_type}>").alias("weights"),
    )
    by_id = rows.where(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduplicated = materialize(
        by_id.agg(F.max(entries).alias("row")).select("vec_id", "row.*")
    )
    num_postings = deduplicated.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return deduplicated, math.ceil(num_postings / block_postings)


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    count: int = 5,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Find the `count` sparse rows with the largest inner product for each sparse query.

    Returns `query_id`, 1-based `rank`, `vec_id` and `score`. Ties go to the smaller id, and the row
    with the query's own `vec_id` is excluded. All other rows are ranked: a row with no terms, or
    none in common with the query, scores 0. Integer weights give exact integer scores, or an error
    if the scores could overflow 64 bits.

    Rows with a null or non-finite value are dropped. Duplicate ids are resolved by keeping the
    maximum (terms, weights). Other columns are ignored. If either input is empty, so is the result.
    """
    dtypes = [df.schema["weights"].dataType.elementType for df in (rows, queries)]
    weight_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )
    rows, row_blocks = _prepare_rows(rows, weight_type, block_postings)
    queries, query_blocks = _prepare_rows(queries, weight_type, block_postings)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(query_blocks, math.ceil(cores / row_blocks))

    def explode_tiles(
        num_blocks: int, stride: int, other_blocks: int, other_stride: int
    ) -> Column:
        first = blocks.block_for_key(F.col("vec_id"), num_blocks) * stride
        last = first + (other_blocks - 1) * other_stride
        return F.explode(F.sequence(first, last, F.lit(other_stride)))

    # Fetch one extra result, because a block's top rows may include the query itself.
    candidates = blocks.cogroup_blocks(
        rows.withColumn(
            "block", explode_tiles(row_blocks, 1, query_blocks, row_blocks)
        ),
        queries.withColumn(
            "block", explode_tiles(query_blocks, row_blocks, row_blocks, 1)
        ),
        partial(_search_block, count + 1),
        f"query_id long, vec_id long, score {weight_type}",
    )
    return top_k_per_query(candidates.where("query_id != vec_id"), count)
