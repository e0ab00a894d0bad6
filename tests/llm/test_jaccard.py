"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from strata.llm import jaccard, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    table,
    split_words,
)


def build_shingle_sets(rows, length):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {hash(tuple(words[i : i + length])) for i in starts}
    return shingles


def cluster_by_brute_force(rows, length, threshold):
    """Map each document ID to its shingle count and the minimum ID in its connected component."""
    shingles = build_shingle_sets(rows, length)
    components = {doc_id: {doc_id} for doc_id in shingles}
    min_similarity = Fraction(str(threshold))
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        overlap = len(a & b)
        if overlap and overlap >= min_similarity * (len(a) + len(b) - overlap):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }


def generate_near_duplicates(rng, vocab_size):
    """Repeatedly copy and edit texts so that similarities fall on both sides of any threshold."""
    texts = [
        generate_text(rng, size, vocab_size) for size in (2, 9, 30, 60, 120, 120, 200)
    ]
    for _ in range(300):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_text(
                rng, rng.randrange(3), vocab_size
            ).split()
        texts.append(" ".join(words))
    return texts + [texts[4].upper()] * 100 + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    ("length", "threshold", "orders", "vocabulary"),
    [(3, 0.9, 3, 5000), (5, 0.8, 1, 4), (1, 0.6, 5, 90)],
)
def test_components_match_brute_force(
    spark, monkeypatch, length, threshold, orders, vocabulary
):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 7)
    rng = random.Random(length)
    texts = generate_near_duplicates(rng, vocabulary)
    rows = list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))
    actual = jaccard.find_similar_groups(
        make_dataframe(spark, rows), length, threshold, orders, 20_000
    ).collect()
    assert len(actual) == len(rows)
    assert {row[0]: row[1:] for row in actual} == cluster_by_brute_force(
        rows, length, threshold
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 7)
    rows = list(enumerate(generate_near_duplicates(random.Random(4), 5000)))
    shingles = build_shingle_sets(rows, 2)
    representatives = {
        doc_id: min(k for k in shingles if shingles[k] == a) if a else doc_id
        for doc_id, a in shingles.items()
    }
    distinct = [
        (doc_id, shingles[doc_id])
        for doc_id in sorted(set(representatives.values()))
        if shingles[doc_id]
    ]
    expected = [
        (id_a, id_b, len(a & b), len(a | b))
        for (id_a, a), (id_b, b) in combinations(distinct, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    links_df, members_df = jaccard.find_similar_pairs(
        make_dataframe(spark, rows), 2, 0.8, block_bytes=20_000
    )
    assert sorted(links_df.collect()) == expected
    assert (
        dict(members_df.select("doc_id", "representative_id").collect())
        == representatives
    )


def test_links_are_counted_per_document(spark):
    rows = list(enumerate(generate_near_duplicates(random.Random(5), 5000)))
    shingles = build_shingle_sets(rows, 2)
    components = cluster_by_brute_force(rows, 2, 0.8)
    link_counts = Counter()
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 5 * len(a & b) >= 4 * len(a | b):
            link_counts.update((id_a, id_b))
    documents = make_dataframe(spark, [*rows, rows[4], (None, rows[4][1])])
    actual = jaccard.count_links(
        jaccard.find_similar_pairs(documents, 2, 0.8)
    ).collect()
    expected = [
        (doc_id, *components[doc_id], link_counts[doc_id]) for doc_id in [*shingles, 4]
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*expected, (None, len(shingles[4]), None, 0)]
    )


def test_empty_input_has_no_links(spark):
    assert jaccard.count_links(
        jaccard.find_similar_pairs(make_dataframe(spark, []))
    ).isEmpty()


def test_threshold_is_inclusive_and_edge_case_rows_are_preserved(spark, hot_keys):
    ten_words = "a b c d e f g h i j"
    rows = [
        (1, ten_words),
        (2, ten_words[2:]),
        (3, ten_words[:-4]),
        (3, ten_words[:-4]),
        (None, ten_words),
        (4, "Ä"),
        (5, "ä"),
    ]
    documents = make_dataframe(
        spark, [(*row, 0) for row in rows], "doc_id long, text string, size int"
    )
    actual = [
        tuple(row) for row in jaccard.find_similar_groups(documents, 1, 0.9).collect()
    ]
    expected = [
        (1, 10, 1),
        (2, 9, 1),
        (3, 8, 3),
        (3, 8, 3),
        (4, 1, 4),
        (5, 1, 5),
        (None, 10, None),
    ]
    assert sorted(actual, key=str) == expected


def test_deduplication_keeps_one_row_per_group_with_duplicate_rows(spark):
    ten_words = "a b c d e f g h i j"
    expected = [
        ("a", 1, ten_words),
        ("a", 3, "x"),
        ("a", 3, "y"),
        (None, 4, None),
        ("a", 5, None),
    ]
    expected += [("a", None, ten_words)] * 2
    duplicates = [
        ("a", 1, ten_words),
        ("b", 1, ten_words),
        ("a", 2, ten_words[2:]),
        ("a", 2, ten_words[2:]),
        (None, 4, None),
    ]
    documents = make_dataframe(
        spark, duplicates + expected, "row string, doc_id long, text string"
    )
    result_df = jaccard.drop_near_duplicates(documents)
    assert result_df.dtypes == documents.dtypes
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    actual = queries.similar_documents(spark, sample).collect()
    assert {row[0]: row[1:] for row in actual} == cluster_by_brute_force(rows, 3, 0.9)
