"""Test that sequence packing places each token once, matches naive best fit and is reversible."""

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import packing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    table,
    split_words,
)

COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_linear_scan(sizes):
    initial_capacities = []
    loads = []
    expected_bins = []
    for size in sizes:
        candidates = [
            i for i in range(len(loads)) if loads[i] + size <= initial_capacities[i]
        ]
        if not candidates:
            initial_capacities.append(8 if size <= 8 else 16)
            loads.append(0)
        expected_bins.append(
            min(
                candidates,
                key=lambda i: initial_capacities[i] - loads[i],
                default=len(loads) - 1,
            )
        )
        loads[expected_bins[-1]] += size
    actual_bins, _, capacities = packing.best_fit(sizes, COSTS)
    assert actual_bins == expected_bins
    assert capacities == [
        min(length for length in COSTS if length >= load) for load in loads
    ]


def test_bins_open_at_lowest_cost_per_token_then_shrink_to_fit():
    bins, positions, capacities = packing.best_fit([11, 6, 5, 3, 2], COSTS)
    assert (bins, positions, capacities) == (
        [0, 1, 0, 2, 1],
        [0, 0, 11, 0, 6],
        [16, 8, 4],
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    sizes = [
        0,
        16,
        17,
        32,
        5000,
        *[3] * 50,
        *(rng.randrange(1, 30) for _ in range(200)),
    ]
    tokens_by_doc = {
        doc_id: [rng.randrange(1000) for _ in range(size)]
        for doc_id, size in enumerate(sizes)
    }
    rows = [*tokens_by_doc.items(), (1, tokens_by_doc[1]), (-1, None), (None, [1])]
    documents = make_dataframe(spark, rows, "doc_id long, tokens array<int>, start int")
    plan = packing.pack(documents, F.size("tokens"), COSTS, shard_pieces=100)
    unassigned = (
        plan.where("sequence_id IS NULL").select("doc_id", "n_tokens").collect()
    )
    assert sorted(unassigned) == [(-1, 0), (0, 0)]

    sequences = {
        row[0]: row
        for row in packing.fill_sequences(plan, documents, F.col("tokens")).collect()
    }
    reconstructed = defaultdict(list, {0: []})
    for chunk in plan.where("n_tokens > 0").orderBy("start").collect():
        tokens = sequences[chunk.sequence_id].tokens
        reconstructed[chunk.doc_id] += tokens[chunk.position :][: chunk.n_tokens]
    assert reconstructed == tokens_by_doc
    for row in sequences.values():
        assert row.capacity == min(
            length for length in COSTS if length >= len(row.tokens)
        )


def test_packed_texts_are_lossless_and_do_not_overlap(spark):
    rng = random.Random(2)
    sizes = [16, 17, 32, 3000, *(rng.randrange(1, 30) for _ in range(100))]
    texts = [
        f" {generate_text(rng, size)}\n".replace("7 ", "ä\r\n\n") for size in sizes
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    documents = make_dataframe(spark, rows, "doc_id long, text string, digest int")
    chunks = (
        packing.pack_texts(documents, COSTS, shard_pieces=100)
        .orderBy("start")
        .collect()
    )

    reconstructed, loads = defaultdict(str), Counter()
    for chunk in chunks:
        assert len(split_words(chunk.text)) == chunk.n_tokens
        assert (chunk.sequence_id is None) == (chunk.n_tokens == 0)
        reconstructed[chunk.doc_id] += chunk.text
    assert reconstructed == {doc_id: text or "" for doc_id, text in enumerate(texts)}
    for chunk in sorted(
        (row for row in chunks if row.n_tokens), key=lambda row: row.position
    ):
        assert (
            chunk.position
            == loads[chunk.sequence_id]
            <= chunk.capacity - chunk.n_tokens
        )
        loads[chunk.sequence_id] += chunk.n_tokens


def test_distinct_texts_with_same_id_are_all_packed(spark):
    chunks = packing.pack_texts(
        make_dataframe(spark, [(1, "a b"), (1, "c d"), (1, "a b")]), COSTS
    ).collect()
    assert sorted(chunk.text for chunk in chunks) == ["a b", "c d"]
    assert sorted(chunk.position for chunk in chunks) == [0, 2]


def test_packing_efficiency_on_sample_corpus(spark, sample):
    token_counts, capacities = Counter(), {}
    for chunk in queries.packed_sequences(spark, sample).collect():
        token_counts[chunk.doc_id] += chunk.n_tokens
        capacities[chunk.sequence_id] = chunk.capacity or 0
    assert token_counts == {
        row["doc_id"]: len(split_words(row["text"]))
        for row in table(sample, "documents")
    }
    assert token_counts.total() / sum(capacities.values()) > 0.99
