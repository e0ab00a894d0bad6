"""Top-k neighbour lists, refined iteratively by both graph construction and graph search.

A neighbour list table has one row per node: its `vector`, and its `neighbours` and their `scores`
in descending score order. A neighbour is `fresh` until it has been expanded. Within a task, the
lists are represented as edge arrays.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import blocks
from strata.llm.arrays import (
    GOLDEN_RATIO_64,
    segment_offsets,
    from_lists,
    concat_ranges,
    records,
    find_runs,
    unique_counts,
    to_list_array,
)

LISTS = (
    "block long, node long, vector array<float>, "
    "neighbours array<long>, scores array<float>, fresh array<boolean>"
)
PARCELS_WITH_POINTS = f"{blocks.MESSAGE_SCHEMA}, points binary"
EDGE = np.dtype([("node", "i8"), ("other", "i8"), ("score", "f4"), ("fresh", "?")])


def empty_lists(
    nodes: DataFrame, block_count: int, dimensions: int, scale: Column
) -> DataFrame:
    """Create an empty list per `node`, with its `embedding` padded, scaled and cast to float32."""
    padded = F.slice(
        F.concat("embedding", F.array_repeat(F.lit(0.0), dimensions)), 1, dimensions
    )
    return nodes.withColumn("scale", scale).select(
        F.pmod("node", F.lit(block_count)).alias("block"),
        "node",
        F.transform(padded, lambda x: (x / F.col("scale")).cast("float")).alias(
            "vector"
        ),
        F.array().cast("array<long>").alias("neighbours"),
        F.array().cast("array<float>").alias("scores"),
        F.array().cast("array<boolean>").alias("fresh"),
    )


def point_dtype(dimensions: int) -> np.dtype:
    """Return the dtype for a node, its vector, and the score threshold (`bar`) to enter its list."""
    return np.dtype([("node", "i8"), ("bar", "f4"), ("vector", "f4", (dimensions,))])


def get_vectors(lists: pa.Table) -> np.ndarray:
    """Return the node vectors as a matrix."""
    return from_lists(lists["vector"])[0].reshape(lists.num_rows, -1)


def get_points(lists: pa.Table, capacity: int) -> np.ndarray:
    """Return a point record per node, given lists that hold up to `capacity` neighbours."""
    vectors, (scores, sizes) = get_vectors(lists), from_lists(lists["scores"])
    thresholds = np.append(scores, -np.inf)[
        np.where(sizes < capacity, -1, segment_offsets(sizes)[1:] - 1)
    ]
    return records(
        point_dtype(vectors.shape[1]), lists["node"].to_numpy(), thresholds, vectors
    )


def get_edges(lists: pa.Table) -> np.ndarray:
    """Flatten neighbour lists into edges, grouped by node in descending score order."""
    neighbours, sizes = from_lists(lists["neighbours"])
    scores = from_lists(lists["scores"])[0]
    is_fresh = from_lists(lists["fresh"])[0]
    return records(
        EDGE, np.repeat(lists["node"].to_numpy(), sizes), neighbours, scores, is_fresh
    )


def deduplicate_edges(edges: np.ndarray) -> np.ndarray:
    """Deduplicate edges on (`node`, `other`), keeping the first occurrence."""
    edge_keys = edges["node"].astype(np.uint64) * GOLDEN_RATIO_64 + edges[
        "other"
    ].astype(np.uint64)
    return edges.compress(~pd.Index(edge_keys).duplicated())


def top_k_edges(edges: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` distinct edges per node, sorted by node and then by descending score."""
    edges = deduplicate_edges(edges)
    node_indices, _ = pd.factorize(edges["node"], sort=True)
    # Map the float bits to a descending integer key, so one sort orders by both node and score.
    score_bits = edges["score"].view(np.int32)
    score_keys = np.where(
        score_bits < 0, score_bits, score_bits ^ np.iinfo(np.int32).max
    ).astype(np.uint32)
    order = np.argsort(node_indices << 32 | score_keys)
    return edges.take(order[concat_ranges(0, np.bincount(node_indices)) < k])


def expansion_mask(edges: np.ndarray, k: int) -> np.ndarray:
    """Return a mask that selects the first `k` fresh edges of each neighbour list."""
    fresh_indices = np.flatnonzero(edges["fresh"])
    mask = np.zeros(len(edges), bool)
    mask[
        fresh_indices[concat_ranges(0, find_runs(edges["node"][fresh_indices])[1]) < k]
    ] = True
    return mask


def find_node_indices(nodes: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each of `lookup_ids` in `nodes`, which must be unique."""
    return pd.Index(nodes).get_indexer(lookup_ids)


def pack_with_points(
    edges: np.ndarray,
    target_blocks: np.ndarray,
    points: np.ndarray,
    endpoint: str,
    sender: int,
) -> pa.Table:
    """Pack edges into messages, each including the distinct points at its edges' `endpoint`."""
    keys, _ = unique_counts(
        target_blocks * len(points) + find_node_indices(points["node"], edges[endpoint])
    )
    point_messages = blocks.pack(
        points.take(keys % len(points)), keys // len(points), sender
    )
    return blocks.pack(edges, target_blocks, sender).append_column(
        "points", point_messages["payload"]
    )


def unpack_points(messages: pa.Table, dimensions: int) -> np.ndarray:
    """Unpack the points from `messages` and deduplicate them by node."""
    points = blocks.unpack(messages, point_dtype(dimensions), "points")
    return points.take(np.unique(points["node"], return_index=True)[1])


def replace_edges(lists: pa.Table, edges: np.ndarray) -> pa.Table:
    """Rebuild the neighbour lists from `edges`, which must be in `top_k_edges` order."""
    nodes = lists.select(["block", "node", "vector"]).sort_by("node")
    node_indices = find_node_indices(nodes["node"].to_numpy(), edges["node"])
    sizes = np.bincount(node_indices, minlength=nodes.num_rows)
    for column, field in (
        ("neighbours", "other"),
        ("scores", "score"),
        ("fresh", "fresh"),
    ):
        nodes = nodes.append_column(
            column, to_list_array(np.ascontiguousarray(edges[field]), sizes)
        )
    return nodes


def _merge_block_candidates(
    capacity: int, followed: int, lists: pa.Table, offers: pa.Table
) -> pa.Table:
    existing = get_edges(lists)
    existing["fresh"] &= ~expansion_mask(existing, followed)
    candidates = blocks.unpack(offers.sort_by("sender"), EDGE)
    return replace_edges(
        lists, top_k_edges(np.concatenate([existing, candidates]), capacity)
    )


def merge_candidate_edges(
    lists: DataFrame, offers: DataFrame, capacity: int, followed: int
) -> DataFrame:
    """Merge the candidate edges in `offers` into `lists`, keeping the top `capacity` per node.

    The first `followed` fresh edges of each list are marked as expanded before the merge.
    """
    return blocks.cogroup_blocks(
        lists, offers, partial(_merge_block_candidates, capacity, followed), LISTS
    )
