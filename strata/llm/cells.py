"""Cluster vectors into overlapping cells by cosine similarity to initialize a neighbour graph.

The pivots are a bounded random sample of the vectors, and each vector is assigned to the cells of
its nearest pivots. Oversized cells are split by salting, so no vector is dropped.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import blocks
from strata.llm import neighbour_lists as lists
from strata.llm.arrays import records, to_list_array
from strata.llm.storage import materialize

_MAX_PIVOT_COMPONENTS = 1 << 19
_SCORES_PER_BATCH = 1 << 20


def _batch_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    batch_size = max(1, _SCORES_PER_BATCH // num_columns)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` highest scores in each row."""
    return np.argpartition(scores, -k, axis=1)[:, -k:].copy()


def _assign_to_pivots(
    pivots: np.ndarray, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    k = min(overlap, len(pivots))
    for batch in filter(len, batches):
        vectors, chunks = lists.get_vectors(batch), _batch_slices(
            len(batch), len(pivots)
        )
        nearest_pivots = np.concatenate(
            [_top_k_columns(vectors[chunk] @ pivots.T, k) for chunk in chunks]
        )
        yield batch.append_column(
            "pivots", to_list_array(nearest_pivots.ravel(), np.full(len(batch), k))
        )


def assign_cells(
    nodes_df: DataFrame,
    num_nodes: int,
    dimensions: int,
    cell_size: int,
    overlap: int = 8,
) -> DataFrame:
    """Assign each node to `overlap` cells, returning `block` (the cell id), `node` and `vector`.

    Cells have about `cell_size` nodes, with a soft limit of 1.5 times that.
    """
    target_num_pivots = math.ceil(overlap * num_nodes / cell_size)
    vectors_df = nodes_df.select("node", "vector")
    sample_df = vectors_df.orderBy("node").limit(
        min(target_num_pivots, math.ceil(_MAX_PIVOT_COMPONENTS / dimensions))
    )
    pivots = np.array([row.vector for row in sample_df.collect()])
    pivots /= np.maximum(
        np.linalg.norm(pivots, axis=1, keepdims=True), np.finfo(float).tiny
    )
    assign_pivots = partial(_assign_to_pivots, pivots.astype(np.float32), overlap)
    assigned_df = materialize(
        vectors_df.mapInArrow(
            assign_pivots, "node long, vector array<float>, pivots array<long>"
        )
    )
    members_df = assigned_df.select(
        "node", "vector", F.explode("pivots").alias("pivot")
    )
    split_counts_df = members_df.groupBy("pivot").agg(
        F.ceil(F.count("*") / (1.5 * cell_size)).alias("parts")
    )
    cell_id = F.pmod(F.xxhash64("node", "pivot"), "parts") * len(pivots) + F.col(
        "pivot"
    )
    return members_df.join(F.broadcast(split_counts_df), "pivot").select(
        cell_id.alias("block"), "node", "vector"
    )


def top_k_edges_in_cell(cell: pa.Table, k: int) -> np.ndarray:
    """Return the edges from each node to its top `k` neighbours in the cell by dot product."""
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    vectors = lists.get_vectors(cell)
    k, edges = min(k, len(nodes) - 1), []
    if not k:
        return np.empty(0, lists.EDGE)
    for chunk in _batch_slices(len(nodes), len(nodes)):
        scores = vectors[chunk] @ vectors.T
        np.fill_diagonal(scores[:, chunk], -np.inf)
        top_indices = _top_k_columns(scores, k)
        endpoints = np.repeat(nodes[chunk], k), nodes[top_indices.ravel()]
        edges.append(
            records(
                lists.EDGE,
                *endpoints,
                np.take_along_axis(scores, top_indices, 1).ravel(),
                True
            )
        )
    return np.concatenate(edges)
