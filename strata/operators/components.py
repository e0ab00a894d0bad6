"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log n iterations.
"""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators.skew import lookup_join
from strata.session import materialize


def _with_min_neighbour(edges: DataFrame, node_col: str, size: int) -> DataFrame:
    """Add `least`, the minimum lower neighbour of each edge's `node_col` node, or null if none."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_neighbours, [node_col], row_count=size)


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if any."""
    return _with_min_neighbour(edges, "low", size).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Connect all lower neighbours of each node to its minimum neighbour."""
    moved = F.col("low") != F.col("least")
    return _with_min_neighbour(edges, "high", size).select(
        F.when(moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        moved.alias("moved"),
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate and materialize the edges; return them with the total and moved edge counts."""
    counts = Observation()
    deduped = edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
    metrics = F.count("*").alias("all"), F.count_if("moved").alias("moved")
    return (
        materialize(deduped.observe(counts, *metrics)),
        counts.get["all"],
        counts.get["moved"],
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node ID of its `component`.

    Self-loops are ignored.
    """
    nodes = [F.col(name) for name in edge_list.columns]
    oriented = edge_list.where(nodes[0] != nodes[1]).select(
        F.greatest(*nodes).alias("high"),
        F.least(*nodes).alias("low"),
        F.lit(False).alias("moved"),
    )
    edges, edge_count, _ = _materialize_edges(oriented)
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while edge_count and unchanged_steps < 2:
        edges, edge_count, moved_count = _materialize_edges(
            next(steps)(edges, edge_count)
        )
        unchanged_steps = 0 if moved_count else unchanged_steps + 1

    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)
