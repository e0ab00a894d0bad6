"""Test that a reloaded model matches the original, even after its training data is cleaned up."""

import random

import numpy as np
import pytest

from strata.llm.graph_search import search
from strata.llm.language import identify_languages, train_languages
from strata.llm.neighbour_graph import build_graph
from strata.llm.quality import quality_score, train_quality
from strata.llm.saved import load_model, save_model
from strata.llm.toxicity import toxicity_score, train_toxicity
from strata.session import tidy_scratch
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, generate_text


def assert_model_round_trip(spark, path, train_fn, predict_fn):
    with tidy_scratch(spark):
        model = train_fn()
        expected = sorted(predict_fn(model).collect())
        save_model(spark, model, path)
    assert (
        expected and sorted(predict_fn(load_model(spark, path)).collect()) == expected
    )


@pytest.mark.parametrize("labelled", [0, 100])
@pytest.mark.parametrize(
    ("train", "score"),
    [(train_quality, quality_score), (train_toxicity, toxicity_score)],
)
def test_classifiers_round_trip(spark, tmp_path, train, score, labelled):
    # "grubnik" is an insult made up for the test.
    rng = random.Random(1)
    texts = [generate_text(rng, 20) + " GRUBNIK!" * (i % 2) for i in range(100)]
    documents = make_dataframe(spark, enumerate(texts + EDGE_CASE_TEXTS))
    labels = make_dataframe(
        spark, [(i, i % 2) for i in range(labelled)], "doc_id long, mark int"
    )
    assert_model_round_trip(
        spark,
        tmp_path / "model",
        lambda: train(documents, labels, "mark"),
        lambda model: documents.select("doc_id", score(model)),
    )


def test_language_models_round_trip(spark, tmp_path):
    rows = [
        (1, "the small house", "en"),
        (2, "das kleine Haus", "de"),
        (3, "the mouse", None),
    ]
    documents = make_dataframe(spark, rows, "doc_id long, text string, lang string")
    assert_model_round_trip(
        spark,
        tmp_path / "model",
        lambda: train_languages(documents),
        lambda models: identify_languages(documents, models),
    )


def test_neighbour_graph_round_trip(spark, tmp_path):
    points = np.random.default_rng(1).normal(size=(40, 4)).tolist()
    vectors_df = make_dataframe(
        spark, enumerate(points), "vec_id long, embedding array<double>"
    )
    assert_model_round_trip(
        spark,
        tmp_path / "model",
        lambda: build_graph(vectors_df),
        lambda graph: search(graph, vectors_df, 3),
    )


def test_save_model_rejects_unsupported_types(spark, tmp_path):
    with pytest.raises(TypeError, match="cannot save a dict"):
        save_model(spark, {}, tmp_path / "model")
