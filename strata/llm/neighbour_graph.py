"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. A node's
neighbourhood consists of its forward and reverse neighbours. Each round joins the graph with its
reverse to form the neighbourhoods, gathers their members' vectors, scores the pairs within each
neighbourhood, and merges the pairs that improve a neighbour list back into the graph. The first
round compares vectors within cells of similar direction, because random initialization needs more
rounds to converge as the graph grows.

All joins operate on blocks of nodes, so a vector is shuffled to a block only once, regardless of
how many neighbourhoods there need it. Identical vectors are deduplicated into one node, and each
block caps the edges it sends to any single node, so neither duplicates nor hubs cause task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.llm import blocks, cells
from strata.llm import neighbour_lists as lists
from strata.llm.arrays import segment_ids, concat_ranges, records, find_runs
from strata.llm.neighbour_lists import EDGE
from strata.llm.storage import materialize, materialize_result
from strata.llm.vectors import finite_vectors

BLOCK_NODES = 4096

_NEIGHBOURHOODS_PER_BATCH = 128
# Stop iterating when a round replaces less than this fraction of the edges.
_CONVERGENCE_THRESHOLD = 0.1


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index: `rows` maps each input row to its `node`; `nodes` holds the neighbour lists."""

    rows: DataFrame
    nodes: DataFrame
    block_count: int
    dimensions: int


def vectors_to_nodes(vectors: DataFrame) -> DataFrame:
    """Return finite, non-zero vectors with their `node` hash and `largest` absolute component."""
    max_abs = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    node_cols = {"node": F.xxhash64("embedding"), "largest": max_abs}
    return finite_vectors(vectors).withColumns(node_cols).where("largest > 0")


def _reverse_edges(edges: np.ndarray) -> np.ndarray:
    return records(EDGE, edges["other"], edges["node"], edges["score"], edges["fresh"])


@dataclass(frozen=True)
class _NNDescent:
    """Executor-side steps of a round. A "seat" is an edge from a neighbourhood to a member."""

    degree: int
    node_count: int
    block_count: int
    dimensions: int

    def _backwards(self, rows: pa.Table) -> np.ndarray:
        """Return reverse edges, capped per node at a multiple of these rows' proportional share."""
        edge_limit = max(
            4, math.ceil(4 * self.degree * rows.num_rows / self.node_count)
        )
        return lists.top_k_edges(_reverse_edges(lists.get_edges(rows)), edge_limit)

    def reverse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = self._backwards(batch)
            target_blocks = edges["node"] % self.block_count
            yield from blocks.pack(
                edges, target_blocks, blocks.get_block_id(batch)
            ).to_batches()

    def _offer(self, edges: np.ndarray, rows: pa.Table) -> pa.Table:
        return blocks.pack(
            edges, edges["node"] % self.block_count, blocks.get_block_id(rows)
        )

    def start(self, cell: pa.Table) -> pa.Table:
        return self._offer(cells.top_k_edges_in_cell(cell, self.degree), cell)

    def seat_with_neighbours(
        self, rows: pa.Table, reverse_messages: pa.Table
    ) -> pa.Table:
        incoming = _reverse_edges(
            blocks.unpack(reverse_messages.sort_by("sender"), EDGE)
        )
        member_edges = np.concatenate([incoming, self._backwards(rows)])
        points = lists.get_points(rows, self.degree)
        target_blocks = member_edges["node"] % self.block_count
        return lists.pack_with_points(
            member_edges, target_blocks, points, "other", blocks.get_block_id(rows)
        )

    def introduce(self, k: int, messages: pa.Table) -> pa.Table:
        """Emit each member's top `k` candidates per neighbourhood that beat its score threshold."""
        points = lists.unpack_points(messages, self.dimensions)
        member_edges = lists.top_k_edges(
            blocks.unpack(messages.sort_by("sender"), EDGE), 2 * self.degree
        )
        _, sizes = find_runs(member_edges["node"])
        indices = segment_ids(sizes), concat_ranges(0, sizes)
        members = np.full((len(sizes), sizes.max()), -1)
        members[indices] = lists.find_node_indices(
            points["node"], member_edges["other"]
        )
        is_fresh = np.zeros(members.shape, bool)
        is_fresh[indices] = member_edges["fresh"]

        batch_count = math.ceil(len(sizes) / _NEIGHBOURHOODS_PER_BATCH)
        batches = zip(
            np.array_split(members, batch_count), np.array_split(is_fresh, batch_count)
        )
        candidates = np.concatenate(
            [_score_neighbourhood_pairs(points, *batch, k) for batch in batches]
        )
        return self._offer(candidates, messages)

    def link_both_ways(self, rows: pa.Table, reverse_messages: pa.Table) -> pa.Table:
        incoming = lists.top_k_edges(
            blocks.unpack(reverse_messages.sort_by("sender"), EDGE), self.degree
        )
        edges = np.concatenate([lists.get_edges(rows), incoming])
        return lists.replace_edges(rows, lists.top_k_edges(edges, 2 * self.degree))


def _score_neighbourhood_pairs(
    points: np.ndarray, members: np.ndarray, is_fresh: np.ndarray, k: int
) -> np.ndarray:
    """Score pairs within each neighbourhood, excluding those already compared (neither is fresh)."""
    width = members.shape[1]
    vectors = points["vector"][members]
    scores = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
    mask = scores > np.where(members < 0, np.inf, points["bar"][members])[:, :, None]
    mask &= is_fresh[:, :, None] | is_fresh[:, None, :]
    mask &= (members >= 0)[:, None, :] & ~np.eye(width, dtype=bool)
    over_limit = mask.sum(axis=2) > k
    if over_limit.any():
        candidate_scores = np.where(mask[over_limit], scores[over_limit], -np.inf)
        mask[over_limit] = (
            candidate_scores >= np.partition(candidate_scores, -k, axis=1)[:, [-k]]
        )
    group, src, dst = np.unravel_index(np.flatnonzero(mask), mask.shape)
    nodes = points["node"][members]
    return records(
        EDGE, nodes[group, src], nodes[group, dst], scores[group, src, dst], True
    )


def _run_nn_descent(
    graph: DataFrame, descent: _NNDescent, max_rounds: int
) -> DataFrame:
    def cogroup_with_reverse(func, schema: str) -> DataFrame:
        reverse_messages = graph.drop("vector").mapInArrow(
            descent.reverse, blocks.MESSAGE_SCHEMA
        )
        return blocks.cogroup_blocks(graph, reverse_messages, func, schema)

    # A lower degree needs fewer and smaller cells to initialize the neighbour lists.
    nodes_per_cell = 2 * descent.degree**2
    overlap = math.ceil(descent.degree / 4)
    cells_df = cells.assign_cells(
        graph, descent.node_count, descent.dimensions, nodes_per_cell, overlap
    )
    candidates = blocks.apply_per_block(cells_df, descent.start, blocks.MESSAGE_SCHEMA)
    for round_number in range(1, max_rounds + 1):
        observation = Observation()
        replaced_count = F.sum(F.size(F.array_remove("fresh", False))).alias("edges")
        merged_df = lists.merge_candidate_edges(
            graph, candidates, descent.degree, descent.degree
        )
        graph = materialize(merged_df.observe(observation, replaced_count))
        if (
            observation.get["edges"]
            < _CONVERGENCE_THRESHOLD * descent.degree * descent.node_count
        ):
            break
        member_edges = cogroup_with_reverse(
            descent.seat_with_neighbours, lists.PARCELS_WITH_POINTS
        )
        # Limit candidates in early rounds, when the lists are poor and many pairs beat the threshold.
        candidates = blocks.apply_per_block(
            member_edges,
            partial(descent.introduce, 2**round_number),
            blocks.MESSAGE_SCHEMA,
        )
    return cogroup_with_reverse(descent.link_both_ways, lists.LISTS)


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    max_rounds: int = 20,
    block_nodes: int = BLOCK_NODES,
) -> NeighbourGraph:
    """Build a maximum inner product index over `embedding`, keyed by `vec_id`.

    Each node links to the top `degree` neighbours found and up to `degree` reverse neighbours.
    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Duplicate ids are resolved by keeping the greatest vector. Short vectors
    are zero-padded, and other columns are ignored. Empty input produces an empty graph.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors_to_nodes(vectors))
    # Count separately: aggregated with a distinct count, the percentile would keep a sketch per node.
    node_count = rows.select("node").distinct().count()
    dimensions, median_magnitude = rows.agg(
        F.max(F.size("embedding")), F.percentile_approx("largest", 0.5)
    ).first()
    # Partition small graphs too, but never so finely that a block could be empty.
    min_blocks = min(spark.sparkContext.defaultParallelism, node_count // 64)
    block_count = max(math.ceil(node_count / max(block_nodes, 64)), min_blocks, 1)
    # Scale so that float32 products neither underflow for typical vectors nor overflow for outliers.
    scale = F.greatest(F.lit(median_magnitude).cast("double"), F.col("largest") / 1e15)
    nodes = lists.empty_lists(
        rows.dropDuplicates(["node"]), block_count, dimensions or 1, scale
    )
    if node_count:
        descent = _NNDescent(degree, node_count, block_count, dimensions)
        nodes = materialize_result(
            spark, partial(_run_nn_descent, nodes, descent, max_rounds)
        )
    return NeighbourGraph(
        rows.drop("largest"), nodes.drop("fresh"), block_count, dimensions or 0
    )
