"""Test substring deduplication against a brute-force sliding-window comparison."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from strata.llm import queries
from strata.llm.substrings import plan_prefixes, remove_duplicate_substrings
from strata.llm.suffix_tree import Subtree
from strata.llm.texts import Texts, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    table,
    split_words,
)


def remove_duplicate_spans(rows, window):
    """For each (id, text), return the words outside any window also found under a smaller ID."""
    min_doc_ids, ngrams_per_doc = {}, []
    for doc_id, text in rows:
        words = split_words(text) if doc_id is not None else []
        ngrams_per_doc.append(
            [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        )
        for ngram in ngrams_per_doc[-1]:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    retained_words = []
    for (doc_id, text), ngrams in zip(rows, ngrams_per_doc):
        starts = [i for i, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words.append(
            [
                word
                for i, word in enumerate(split_words(text))
                if i not in removed_positions
            ]
        )
    return retained_words


SUFFIXES = st.lists(st.integers(0, 2), min_size=1, max_size=7).map(tuple)


@given(st.dictionaries(SUFFIXES, st.integers(0, 4), min_size=1), st.integers(1, 4))
def test_subtree_finds_longest_common_prefix_with_earlier_document(leaves, min_length):
    tree = Subtree(
        [np.array(leaf, np.uint64).tobytes() for leaf in leaves], list(leaves.values())
    )
    for (leaf, doc_id), actual in zip(
        leaves.items(), tree.earlier_repeats(min_length), strict=True
    ):
        earlier_leaves = [other for other in leaves if leaves[other] < doc_id]
        lcp_length = max(
            (len(os.path.commonprefix([leaf, other])) for other in earlier_leaves),
            default=0,
        )
        assert actual == (lcp_length if lcp_length >= min_length else 0)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 900), (6, 3), (13, 2), (50, 5000)]
)
def test_removal_matches_brute_force_across_blocks_with_skewed_prefixes(
    spark, window, vocabulary
):
    rng = random.Random(window)
    passages = [
        generate_text(rng, size, vocabulary)
        for size in (window - 1, window, window + 1, 140)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(150):
        parts = [
            rng.choice([*passages, generate_text(rng, rng.randrange(40), vocabulary)])
            for _ in "abc"
        ]
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += [texts[20]] * 70 + ["again " * 200]
    rows = list(zip(rng.sample(range(-100, 10**6), len(texts)), texts))
    rows += [rows[30], (rows[31][0], texts[40]), (None, texts[20]), (None, texts[20])]

    indexed_df = make_dataframe(
        spark,
        [(*row, i) for i, row in enumerate(rows)],
        "doc_id long, text string, at int",
    )
    actual = (
        remove_duplicate_substrings(indexed_df, window, block_bytes=4000)
        .orderBy("at")
        .collect()
    )
    for row, (_, text), expected_words in zip(
        actual, rows, remove_duplicate_spans(rows, window), strict=True
    ):
        words = split_words(text)
        assert (split_words(row.text), row.n_words) == (expected_words, len(words))
        removed_positions = {i for span in row.removed_spans for i in range(*span)}
        assert [
            word for i, word in enumerate(words) if i not in removed_positions
        ] == expected_words
        assert row.n_removed == len(removed_positions)
        assert row.n_removed or row.text == text


def test_prefixes_are_extended_until_groups_are_balanced(spark):
    rng = random.Random(1)
    text = " ".join(
        rng.choice(["the", "the", generate_text(rng, 1)]) for _ in range(40_000)
    )
    plan = plan_prefixes(
        make_dataframe(spark, [(1, text)]), window=50, groups=10, most=800
    )
    keys, skewed = plan.route(
        Words(Texts.of(pa.array([text]))).symbols, np.arange(39_951)
    )
    assert np.bincount((keys >> 32).astype(int)).max() < 8000
    assert not len(skewed)


def test_preserves_other_columns_and_remaining_whitespace(spark):
    rows = [(1, "a b c d", 5, "x", 9), (2, "Title\n\na b\tc d\nend  here", 6, None, 9)]
    schema = "doc_id int, text string, block int, `rest.c0` string, n_words int"
    result_df = remove_duplicate_substrings(
        make_dataframe(spark, rows, schema), window=3
    ).orderBy("doc_id")
    assert result_df.columns[:5] == ["doc_id", "text", "block", "rest.c0", "n_words"]
    assert [row[:6] for row in result_df.collect()] == [
        (1, "a b c d", 5, "x", 4, 0),
        (2, "Title\n\nend  here", 6, None, 7, 4),
    ]


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    expected = {}
    for (doc_id, text), retained_words in zip(rows, remove_duplicate_spans(rows, 50)):
        n_words = len(split_words(text))
        digest = hashlib.sha256(" ".join(retained_words).encode()).hexdigest()
        expected[doc_id] = (n_words, n_words - len(retained_words), digest)
    actual = queries.repeated_passages(spark, sample).collect()
    assert {row[0]: row[1:] for row in actual} == expected
