"""Held-out evaluation of the quality and toxicity classifiers, and unit tests of their components."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import queries
from strata.llm.boosted_trees import BoostingParams, fit_ensemble
from strata.llm.labelled import labelled_sample
from strata.llm.quality import quality_score, compute_text_features, train_quality
from strata.llm.texts import Texts
from strata.llm.toxicity import count_ngrams, toxicity_score, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    table,
    write_with_source_schema,
)

CLASSIFIERS = [
    pytest.param(queries.quality_scores, "quality", (0, 5), 0.3, id="quality"),
    pytest.param(queries.toxicity_scores, "toxic", (1, 3), 0.7, id="toxicity"),
]


@pytest.mark.parametrize(("query", "label", "fold", "bar"), CLASSIFIERS)
def test_classifies_held_out_documents(spark, data_root, query, label, fold, bar):
    data_dir = data_root / "sf0.1"
    predictions = {row.doc_id: row for row in query(spark, str(data_dir)).collect()}
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0])
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= bar)
    held_out = [
        row for row in table(data_dir, "labels") if predictions[row["doc_id"]].held_out
    ]
    for value in (0, 1):
        rows = [row for row in held_out if row[label] == value]
        is_correct = np.array(
            [predictions[row["doc_id"]].predicted == value for row in rows]
        )
        if (label, value) == ("toxic", 1):
            # Some low-quality sample documents are labelled toxic but no longer contain an insult.
            assert is_correct.mean() >= 0.9
            is_correct = is_correct[[row["quality"] == 1 for row in rows]]
        assert is_correct.mean() >= 0.95


@pytest.mark.parametrize(("query", "label", "fold", "bar"), CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample, tmp_path, query, label, fold, bar
):
    labels = table(sample, "labels")
    held_out = [
        row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % fold[1] == fold[0]
    ]
    write_with_source_schema(sample, tmp_path, "labels", held_out)
    write_with_source_schema(sample, tmp_path, "documents", table(sample, "documents"))
    assert {row.score for row in query(spark, str(tmp_path)).collect()} == {0.5}


def test_vectorized_prediction_matches_tree_traversal():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > -0.3)).astype(int)
    model = fit_ensemble(rows[:2000], labels[:2000], BoostingParams(trees=100, depth=3))
    assert np.mean((model.predict(rows[2000:]) > 0.5) == labels[2000:]) > 0.95

    for row in rows[:20]:
        logit = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        assert model.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_text_features_match_expected_values():
    features = compute_text_features(
        Texts.of(pa.array([None, "Go go 42.\n\nGo go 42.\n#####"]))
    )
    assert not any(values[0] for values in features.values())
    expected = {
        "words": 7,
        "capitals": 2 / 26,
        "symbols": 5 / 26,
        "longest_word_bytes": 5,
        "sentence_ends": 2 / 7,
        "letterless_starts": 3 / 7,
        "repeated_lines": 1 / 3,
        "repeated_1_grams": 4 / 7,
        "top_1_gram": 3 / 7,
        "repeated_2_grams": 2 / 6,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_counts_character_ngrams_within_word_boundaries():
    texts = ["ÄBäb äb, z-äb!", "", "z", "z äb\näbäb ÄB"]
    doc_indices, buckets, counts = count_ngrams(Texts.of(pa.array(texts)), range(3, 6))
    for doc_index, text in enumerate(texts):
        words = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        ngrams = Counter(
            w[i : i + n]
            for w in words
            for n in (3, 4, 5)
            for i in range(len(w) - n + 1)
        )
        assert sorted(counts[doc_indices == doc_index]) == sorted(ngrams.values())
    assert buckets[doc_indices == 0].tolist() == buckets[doc_indices == 3].tolist()


def test_detects_inflected_insult_at_end_of_long_text(spark):
    # "grubnik" is an insult made up for the test.
    rng = random.Random(1)
    texts = [
        generate_text(rng, 80, 300) + f" grubnik{i % 9}" * (i % 4 == 0)
        for i in range(400)
    ]
    labels = make_dataframe(
        spark, [(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"
    )
    model = train_toxicity(make_dataframe(spark, enumerate(texts)), labels)
    long_text = generate_text(rng, 50_000, 300)
    test_df = make_dataframe(
        spark, enumerate([long_text + " GRUBNIKS!", long_text, *EDGE_CASE_TEXTS])
    )
    scores = [
        score
        for _, score in sorted(
            test_df.select("doc_id", toxicity_score(model)).collect()
        )
    ]
    assert scores[0] > 0.7 > max(scores[1:])
    assert scores[2] == scores[3]


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_quality, quality_score), (train_toxicity, toxicity_score)],
)
def test_single_class_model_always_predicts_that_class(spark, train, score):
    documents = make_dataframe(
        spark,
        [(i, text, 0) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2,
        "doc_id long, text string, label int",
    )
    labels = make_dataframe(spark, [(i, 1) for i in range(5)], "doc_id long, mark int")
    model = train(documents, labels, "mark")
    assert all(0.5 < value < 1 for (value,) in documents.select(score(model)).collect())


def test_labelled_sample_is_bounded_and_ignores_invalid_labels(spark):
    documents = make_dataframe(spark, [(i, "text") for i in [*range(50), None]])
    edge_case_labels = make_dataframe(
        spark,
        [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)],
        "doc_id long, y int",
    )
    assert labelled_sample(documents, edge_case_labels, "y", 10).collect() == [
        (1, "text", 1)
    ]
    many_labels = make_dataframe(
        spark, [(i, 0) for i in range(500)], "doc_id long, y int"
    )
    assert labelled_sample(documents, many_labels, "y", 10).count() == 10


def test_labelled_sample_selects_ids_with_smallest_hashes(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text", "1 AS y")
    hashed = sorted(df.selectExpr("xxhash64(doc_id)", "doc_id").collect())
    sampled = labelled_sample(df, df, "y", 50).collect()
    assert sorted(row.doc_id for row in sampled) == sorted(
        doc_id for _, doc_id in hashed[:50]
    )
