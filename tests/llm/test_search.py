"""Test exact and graph-based vector search against brute-force scoring."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from strata.llm import cells, exact_search, graph_search, neighbour_lists, queries
from strata.llm.neighbour_graph import build_graph
from tests.llm.corpus import make_dataframe, table

DENSE_SCHEMA = "vec_id long, embedding array<double>, node int"
SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>, block int"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
    (None, [1.0]),
]


def compute_exact_top_k(vectors: dict, query_ids, k):
    """Return each query's top k matches by inner product as (query_id, rank, vec_id, score)."""
    ids = sorted(vectors)
    max_dim = max(map(len, vectors.values()))
    matrix = np.array(
        [[*vectors[vec_id], *[0] * (max_dim - len(vectors[vec_id]))] for vec_id in ids]
    )
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids.index(query_id)]).sum(axis=1)
        top_indices = [
            i for i in np.argsort(-scores, kind="stable") if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], scores[i].item())
            for rank, i in enumerate(top_indices, 1)
        ]
    return sorted(rows)


def compute_recall(actual, expected):
    retrieved_pairs = {(row[0], row[2]) for row in actual}
    return sum((row[0], row[2]) in retrieved_pairs for row in expected) / len(expected)


def test_exact_search_matches_brute_force_on_sample(spark, sample):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in table(sample, "embeddings")
    }
    expected = compute_exact_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert sorted(queries.exact_top_scores(spark, sample).collect()) == expected


@pytest.mark.parametrize(("scale", "count"), [(1, 4), (None, 500)])
def test_exact_search_across_blocks_with_ties_and_invalid_rows(spark, scale, count):
    rng = np.random.default_rng(1)
    vectors = {i: rng.choice([-2.0, 0, 0, 0, 1], i % 7).tolist() for i in range(120)}
    rows = [*vectors.items(), (6, vectors[6]), *INVALID_VECTORS]
    sparse_df = exact_search.to_sparse_rows(
        make_dataframe(spark, rows, DENSE_SCHEMA), scale
    )
    result_df = exact_search.top_k(
        sparse_df, sparse_df.where("vec_id % 3 = 0"), count, block_postings=40
    )
    assert sorted(result_df.collect()) == compute_exact_top_k(
        vectors, range(0, 120, 3), count
    )


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    sparse_df = make_dataframe(
        spark,
        [(1, [9], [2**31 + 1]), (2, [9], [2**31 + 3]), (3, [9], [])],
        SPARSE_SCHEMA,
    )
    assert {
        row.score for row in exact_search.top_k(sparse_df, sparse_df).collect()
    } == {2**62 + 2**33 + 3}
    one_large_df = make_dataframe(
        spark, [(1, [9], [2**40]), (2, [9], [3])], SPARSE_SCHEMA
    )
    assert {
        row.score for row in exact_search.top_k(one_large_df, one_large_df).collect()
    } == {3 * 2**40}
    overflow_df = make_dataframe(
        spark, [(1, [9], [2**40]), (2, [9], [2**40])], SPARSE_SCHEMA
    )
    with pytest.raises(Exception, match="exceed 64 bits"):
        exact_search.top_k(overflow_df, overflow_df).collect()


def test_graph_search_recall_and_scores_on_sample(spark, sample):
    vectors = {row["vec_id"]: row["embedding"] for row in table(sample, "embeddings")}
    expected = compute_exact_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = sorted(queries.nearest_neighbours(spark, sample).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.95
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_graph_search_recall_for_unseen_queries_with_clusters_duplicates_and_varying_norms(
    spark,
):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    points = centres[rng.integers(12, size=3000)] + 0.5 * rng.normal(size=(3000, 24))
    points *= rng.lognormal(0, 0.3, (3000, 1))
    points[2000:] = points[0]
    query_vectors = rng.normal(size=(1200, 24))
    graph = build_graph(
        make_dataframe(spark, enumerate(points.tolist()), DENSE_SCHEMA), block_nodes=300
    )
    assert (graph.rows.count(), graph.nodes.count()) == (3000, 2000)

    result_df = graph_search.search(
        graph,
        make_dataframe(spark, enumerate(query_vectors.tolist(), 5000), DENSE_SCHEMA),
        10,
    )
    nearest = np.argsort(-(query_vectors @ points.T).round(9), kind="stable")[
        :, :10
    ].tolist()
    expected = [
        (query_id, None, vec_id)
        for query_id, row in enumerate(nearest, 5000)
        for vec_id in row
    ]
    assert compute_recall(result_df.collect(), expected) >= 0.9


def test_search_effort_increases_until_target_recall_on_low_quality_graph(
    spark, caplog
):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(400, 48)).tolist()))
    vectors_df = make_dataframe(spark, vectors.items(), DENSE_SCHEMA)
    with caplog.at_level("INFO", graph_search.log.name):
        result_df = graph_search.search_to_recall(
            build_graph(vectors_df, 3, 1), vectors_df, 4, probes=400
        )
    logged_recalls = [record.args[0] for record in caplog.records]
    assert logged_recalls[0] < 0.92 <= logged_recalls[-1]
    assert compute_recall(
        result_df.collect(), compute_exact_top_k(vectors, vectors, 4)
    ) == pytest.approx(logged_recalls[-1])


def test_first_build_round_finds_most_nearest_neighbours(spark):
    points = np.random.default_rng(4).normal(size=(3000, 16))
    graph = build_graph(
        make_dataframe(spark, enumerate(points.tolist()), DENSE_SCHEMA),
        16,
        max_rounds=1,
    )
    nodes = [row.node for row in graph.rows.orderBy("vec_id").collect()]
    adjacency = dict(graph.nodes.select("node", "neighbours").collect())
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    hits = [
        nodes[i] in adjacency[node] for node, i in zip(nodes, scores.argmax(axis=1))
    ]
    assert np.mean(hits) >= 0.9


def test_near_duplicates_are_partitioned_into_cells_of_bounded_size(spark):
    points = 1 + 1e-3 * np.random.default_rng(5).normal(size=(2000, 8))
    nodes_df = make_dataframe(
        spark, enumerate(points.tolist()), "node long, vector array<float>"
    )
    members_df = cells.assign_cells(nodes_df, 2000, 8, 100)
    assert (
        max(row["count"] for row in members_df.groupBy("block").count().collect()) < 200
    )
    assert members_df.select("node").distinct().count() == 2000


def test_increasing_search_effort_resumes_traversal_without_restarting(spark, caplog):
    points = np.random.default_rng(6).normal(size=(600, 48))
    vectors_df = make_dataframe(spark, enumerate(points.tolist()), DENSE_SCHEMA)
    graph = build_graph(vectors_df, 2, 1)
    init_calls = []
    original_empty_lists = neighbour_lists.empty_lists

    def spy_empty_lists(*args):
        init_calls.append(1)
        return original_empty_lists(*args)

    empty_lists_patch = patch.object(neighbour_lists, "empty_lists", spy_empty_lists)
    with caplog.at_level("INFO", graph_search.log.name), empty_lists_patch:
        graph_search.search_to_recall(graph, vectors_df.where("vec_id < 40"), 4)
    assert len(caplog.records) > len(init_calls) == 1


def test_graph_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {
        1: [1.0, 2.0],
        2: [1.0, 2.0],
        3: [-3.0],
        4: [1e30, -0.0, 5.0],
        5: [1.0, 2.0],
    }
    vectors_df = make_dataframe(
        spark,
        [*vectors.items(), (3, [-3.0]), (8, [0.0]), (9, []), *INVALID_VECTORS],
        DENSE_SCHEMA,
    )
    result_df = graph_search.search(build_graph(vectors_df), vectors_df, 20)
    assert sorted(result_df.collect()) == compute_exact_top_k(vectors, vectors, 20)


def test_single_vector_has_no_neighbours(spark):
    single_vector_df = make_dataframe(spark, [(0, [1.0])], DENSE_SCHEMA)
    assert graph_search.search_to_recall(
        build_graph(single_vector_df), single_vector_df, 20
    ).isEmpty()
