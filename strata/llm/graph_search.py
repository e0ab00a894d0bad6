"""Approximate nearest neighbours by greedy beam search over a neighbour graph.

All queries traverse the graph in parallel, each keeping a beam of the best nodes seen so far. A
step joins the best unexpanded nodes to their neighbour lists, joins those neighbours to their
vectors, and merges the scores into the beam. No task holds more than one block of the graph.
Neighbours are regrouped by query before scoring, so each query vector is shuffled to a given block
at most once per step.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count as counting

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from strata.llm import blocks
from strata.llm import neighbour_lists as lists
from strata.llm.arrays import segment_offsets, from_lists, concat_ranges, records
from strata.llm.exact_search import to_sparse_rows, top_k
from strata.llm.neighbour_graph import NeighbourGraph, vectors_to_nodes
from strata.llm.storage import materialize, materialize_result
from strata.llm.vectors import inner_product, top_k_per_query

log = logging.getLogger(__name__)

BLOCK_QUERIES = 256
BEAM_SIZE = 192

# Queries are split into lanes, each with its own replica of the graph. This bounds task size under
# skew, even if all queries visit the same node.
_MAX_BLOCKS_PER_LANE = 2048
_ENTRY_NODES = 64
_RANDOM_LINKS = 2
_INITIAL_WIDTH = 4
_MAX_WIDTH = 128
# Recall is measured once the fraction of top nodes still unexpanded drops to this threshold.
_NEAR_CONVERGENCE_THRESHOLD = 0.1
_PAIRS_PER_BATCH = 4096
_ROUNDING_TOLERANCE = 1e-4
_VISIT_DTYPE = np.dtype([("node", "i8"), ("other", "i8")])


@dataclass(frozen=True)
class _BeamSearchStep:
    """Executor-side phases of a search step. A visit pairs query `node` with graph node `other`."""

    beam: int
    graph_blocks: int
    query_blocks: int
    lanes: int
    dimensions: int

    def _blocks_of(self, visits: np.ndarray) -> np.ndarray:
        lane = visits["node"] % self.query_blocks % self.lanes
        return visits["other"] % self.graph_blocks * self.lanes + lane

    def set_out(
        self, width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit visits to each beam's best unexpanded nodes. A query's hash is its entry point."""
        for beams in filter(len, batches):
            edges = lists.get_edges(beams)
            queries = beams["node"].to_numpy()
            frontier = edges.compress(lists.expansion_mask(edges, width))
            endpoints = (
                (frontier["node"], frontier["other"])
                if len(edges)
                else (queries, queries)
            )
            visits = records(_VISIT_DTYPE, *endpoints)
            messages = blocks.pack(
                visits, self._blocks_of(visits), blocks.get_block_id(beams)
            )
            yield from messages.to_batches()

    def follow(self, num_random: int, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Expand each visited node to its neighbours and the next `num_random` nodes in hash order.

        The latter act as random links that let the search escape a cluster with no outgoing edges.
        """
        if not messages.num_rows:
            return messages
        block = block.sort_by("node")
        visits = blocks.unpack(messages, _VISIT_DTYPE)
        nodes, (neighbours, sizes) = block["node"].to_numpy(), from_lists(
            block["neighbours"]
        )
        node_idx = np.searchsorted(nodes, visits["other"]) % len(nodes)
        adjacent = neighbours[
            concat_ranges(segment_offsets(sizes)[node_idx], sizes[node_idx])
        ]
        sampled = nodes[
            (node_idx[:, None] + np.arange(num_random + 1)).ravel() % len(nodes)
        ]
        edge_hops = records(
            _VISIT_DTYPE, np.repeat(visits["node"], sizes[node_idx]), adjacent
        )
        random_hops = records(
            _VISIT_DTYPE, np.repeat(visits["node"], num_random + 1), sampled
        )
        hops = np.concatenate([edge_hops, random_hops])
        return blocks.pack(
            hops, hops["node"] % self.query_blocks, blocks.get_block_id(messages)
        )

    def dispatch(self, beams: pa.Table, messages: pa.Table) -> pa.Table:
        """Route a query block's visits and query vectors to the graph blocks for scoring."""
        visits = blocks.unpack(messages.sort_by("sender"), _VISIT_DTYPE)
        queries = lists.get_points(beams, self.beam)
        targets = self._blocks_of(visits)
        return lists.pack_with_points(
            visits, targets, queries, "node", blocks.get_block_id(beams)
        )

    def score(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Score the visited nodes and send each query the candidates that qualify for its beam."""
        if not messages.num_rows:
            return messages.drop_columns("points")
        visits = blocks.unpack(messages.sort_by("sender"), _VISIT_DTYPE)
        queries = lists.unpack_points(messages, self.dimensions)
        query_idx = lists.find_node_indices(queries["node"], visits["node"])
        node_idx = lists.find_node_indices(block["node"].to_numpy(), visits["other"])
        query_vecs = np.ascontiguousarray(queries["vector"])
        node_vecs = lists.get_vectors(block)
        scores = np.empty(len(visits), np.float32)
        for start in range(0, len(visits), _PAIRS_PER_BATCH):
            span = slice(start, start + _PAIRS_PER_BATCH)
            pairs = query_vecs.take(query_idx[span], axis=0), node_vecs.take(
                node_idx[span], axis=0
            )
            scores[span] = np.einsum("ij,ij->i", *pairs)
        mask = scores > queries["bar"][query_idx]
        edges = records(
            lists.EDGE, visits["node"][mask], visits["other"][mask], scores[mask], True
        )
        top = lists.top_k_edges(edges, self.beam)
        return blocks.pack(
            top, top["node"] % self.query_blocks, blocks.get_block_id(messages)
        )


def _count_unexpanded(top_n: int) -> Column:
    """Count the unexpanded nodes among a beam's `top_n` best."""
    return F.size(F.array_remove(F.slice("fresh", 1, top_n), False))


class _BeamSearch:
    """Beam search state for materialized queries, which can be resumed with higher effort."""

    def __init__(self, graph: NeighbourGraph, queries: DataFrame, count: int):
        distinct = queries.dropDuplicates(["node"]).where(F.lit(graph.dimensions > 0))
        self._count = count
        self._size = distinct.count()
        self._step = 0
        query_blocks = max(1, math.ceil(self._size / BLOCK_QUERIES))
        lanes = math.ceil(query_blocks / min(graph.block_count, _MAX_BLOCKS_PER_LANE))
        self._walk = _BeamSearchStep(
            BEAM_SIZE, graph.block_count, query_blocks, lanes, graph.dimensions
        )
        replica_id = F.explode(
            F.sequence(F.col("block") * lanes, (F.col("block") + 1) * lanes - 1)
        )
        self._links = graph.nodes.select(
            replica_id.alias("block"), "node", "neighbours"
        )
        self._points = graph.nodes.select(replica_id.alias("block"), "node", "vector")
        self._beams = lists.empty_lists(
            distinct, query_blocks, graph.dimensions, F.col("largest")
        )
        # Rows that share a node tie on score, so only the lowest ids can appear in a result.
        row_number = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        self._rows = graph.rows.withColumn("place", row_number).where(
            F.col("place") <= count + 1
        )

    def _advance(self, active_beams: DataFrame, top_n: int) -> int:
        """Run one step and return how many of the beams' `top_n` best nodes remain unexpanded."""
        step = self._walk
        width = min(_INITIAL_WIDTH << self._step, _MAX_WIDTH)
        frontier = active_beams.drop("vector").mapInArrow(
            partial(step.set_out, width), blocks.MESSAGE_SCHEMA
        )
        expand = partial(step.follow, _RANDOM_LINKS if self._step else _ENTRY_NODES)
        hops = blocks.cogroup_blocks(
            self._links, frontier, expand, blocks.MESSAGE_SCHEMA
        )
        queries = active_beams.drop("neighbours", "fresh")
        visits = blocks.cogroup_blocks(
            queries, hops, step.dispatch, lists.PARCELS_WITH_POINTS
        )
        candidates = blocks.cogroup_blocks(
            self._points, visits, step.score, blocks.MESSAGE_SCHEMA
        )
        merged = lists.merge_candidate_edges(self._beams, candidates, step.beam, width)
        progress = Observation()
        self._beams = materialize(
            merged.observe(progress, F.sum(_count_unexpanded(top_n)).alias("fresh"))
        )
        self._step += 1
        return progress.get["fresh"]

    def widen(self, effort: int) -> None:
        """Resize the beams for `effort`, marking exhausted beams as unexpanded so they refill."""
        self._walk = replace(self._walk, beam=effort * max(BEAM_SIZE, 2 * self._count))
        all_unexpanded = F.array_repeat(F.lit(True), F.size("fresh"))
        flags = F.when(F.array_contains("fresh", True), F.col("fresh")).otherwise(
            all_unexpanded
        )
        self._beams = self._beams.withColumn("fresh", flags)

    def walk(self, effort: int, tolerance: float = 0.0) -> int:
        """Expand each beam's top 2 * count * `effort` nodes and return the number of steps taken.

        Stops once the fraction of those nodes still unexpanded is at most `tolerance`.
        """
        top_n = 2 * self._count * effort
        start_step = self._step
        if self._step or not self._size:
            num_unexpanded = (
                self._beams.agg(F.sum(_count_unexpanded(top_n))).first()[0] or 0
            )
        else:
            num_unexpanded = self._advance(self._beams, top_n)
        while num_unexpanded > tolerance * top_n * self._size:
            num_unexpanded = self._advance(
                self._beams.where(_count_unexpanded(top_n) > 0), top_n
            )
        return self._step - start_step

    def results(self, queries: DataFrame, effort: int) -> DataFrame:
        """Return the current results for `queries`, reranked by exact score."""
        # Nodes ranked beyond 2 * count matter only if float32 rounding may have misranked them.
        cutoff = F.get("scores", self._count)
        num_qualifying = F.size(
            F.filter(
                "scores",
                lambda score: score >= cutoff - F.abs(cutoff) * _ROUNDING_TOLERANCE,
            )
        )
        size = F.least(
            F.greatest(num_qualifying, F.lit(2 * self._count)),
            F.lit(2 * self._count * effort),
        )
        top_nodes = F.explode(F.slice("neighbours", 1, size))
        candidates = (
            queries.selectExpr("node", "vec_id AS query_id", "embedding AS query")
            .join(self._beams.select("node", top_nodes.alias("found")), "node")
            .join(self._rows.withColumnRenamed("node", "found"), "found")
            .where("query_id != vec_id")
        )
        scored = candidates.withColumn("score", inner_product("query", "embedding"))
        return top_k_per_query(scored, self._count)


def search(
    graph: NeighbourGraph, queries: DataFrame, count: int, effort: int = 1
) -> DataFrame:
    """Find each query's approximate top `count` indexed rows by inner product, using beam search.

    Returns `query_id`, 1-based `rank`, `vec_id`, and a double-precision `score` computed from the
    original vectors. Ties go to the smaller id, and the row with the query's own `vec_id` is
    excluded. Queries are validated like the rows of `build_graph`; an invalid query or an empty
    graph gives no results. A query finishes once its top 2 * `count` nodes have been expanded.
    `effort` multiplies that number and the beam size to improve recall.
    """

    def run_search() -> DataFrame:
        query_nodes = materialize(vectors_to_nodes(queries))
        beam_search = _BeamSearch(graph, query_nodes, count)
        beam_search.widen(effort)
        beam_search.walk(effort)
        return beam_search.results(query_nodes, effort)

    return materialize_result(queries.sparkSession, run_search)


def recall(results: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the `exact` results found in `results`, or 1 if `exact` is empty.

    A row that ties with a query's lowest-scoring exact result counts as a hit.
    """
    cutoffs = exact.groupBy("query_id").agg(
        F.min("score").alias("bar"), F.count("*").alias("wanted")
    )
    hits = F.expr("count_if(score >= bar OR score >= bar - abs(bar) * 1e-12) AS hits")
    per_query = (
        cutoffs.join(results, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(hits)
    )
    return per_query.selectExpr("coalesce(sum(hits) / sum(wanted), 1)").first()[0]


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int,
    min_recall: float = 0.92,
    probes: int = 256,
) -> DataFrame:
    """Like `search`, but double the effort until recall reaches `min_recall`.

    Larger or harder graphs need more effort for the same recall. Recall is measured against an
    exact search on a random sample of `probes` queries; all returned results come from the graph.
    Each doubling resumes from the current beams, and every query expands its top 2 * `count` nodes
    before the search ends.
    """

    def run_search() -> DataFrame:
        query_nodes = materialize(vectors_to_nodes(queries))
        sample = materialize(query_nodes.orderBy(F.xxhash64("vec_id")).limit(probes))
        exact = materialize(
            top_k(to_sparse_rows(graph.rows), to_sparse_rows(sample), count)
        )
        beam_search = _BeamSearch(graph, query_nodes, count)
        node_count = graph.nodes.count()
        for effort in (2**exponent for exponent in counting()):
            is_last = 2 * count * effort >= node_count
            beam_search.widen(effort)
            beam_search.walk(effort, 0.0 if is_last else _NEAR_CONVERGENCE_THRESHOLD)
            sample_recall = recall(beam_search.results(sample, effort), exact)
            if sample_recall >= min_recall and beam_search.walk(1):
                sample_recall = recall(beam_search.results(sample, effort), exact)
            log.info("recall %.3f at effort %d", sample_recall, effort)
            if sample_recall >= min_recall or is_last:
                return beam_search.results(query_nodes, effort)

    return materialize_result(queries.sparkSession, run_search)
