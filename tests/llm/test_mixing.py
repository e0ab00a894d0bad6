"""Test that calibrated probabilities and the resulting sample match all target marginals."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import mixing, queries
from strata.llm.topics import keyword_topic
from tests.llm.corpus import make_dataframe

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long, cell int"


def sum_tokens_by(rows, dimension, weight_fn=lambda row: row.probability):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += max(row.n_tokens or 0, 0) * weight_fn(row)
    return totals


def test_expected_and_sampled_tokens_match_three_marginals(spark):
    rng = random.Random(1)
    rows = []
    for doc_id in range(20_000):
        source = rng.choice(["web", "web", "web", "books", None, "spam"])
        lang = rng.choice(["en", "en", "de" if source == "web" else "fr", "de", "fr"])
        rows.append(
            (doc_id, source, lang, rng.randrange(4), rng.choice([None, -5, 10, 40, 90]))
        )
    targets = {
        "source": {"web": 2, "books": 1, None: 1, "absent": 5},
        "lang": mixing.TemperatureWeighting(0),
        "topic": {0: 1, 1: 2, 2: 3, 3: 4},
    }
    calibrated_df = mixing.calibrate(
        make_dataframe(spark, rows, SCHEMA), targets, share=0.3
    )
    actual = calibrated_df.withColumn("drawn", mixing.is_sampled()).collect()
    assert len(actual) == len(rows) and all(0 <= row.probability <= 1 for row in actual)

    token_budget = 0.3 * sum_tokens_by(actual, "lang", lambda row: 1).total()
    marginals = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0},
        "lang": dict.fromkeys(["en", "de", "fr"], 1 / 3),
        "topic": {0: 0.1, 1: 0.2, 2: 0.3, 3: 0.4},
    }
    for dimension, target_shares in marginals.items():
        target_tokens = {
            value: share * token_budget for value, share in target_shares.items()
        }
        assert sum_tokens_by(actual, dimension) == pytest.approx(
            target_tokens, rel=1e-3
        )
        assert sum_tokens_by(actual, dimension, lambda row: row.drawn) == pytest.approx(
            target_tokens, rel=0.15
        )


@pytest.mark.parametrize("cells_in_memory", [0, mixing.CELLS_IN_MEMORY])
def test_probabilities_match_hand_computed_values(spark, monkeypatch, cells_in_memory):
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", cells_in_memory)
    rows = [(1, "a", "en", 0, 30), (1, "a", "en", 0, 30), (2, "a", "de", 0, 20)]
    rows += [(3, "b", "en", 0, 15), (4, "b", "de", 0, 5), (5, "c", "de", 0, None)]
    targets = {"source": mixing.TemperatureWeighting(0), "lang": {"en": 3, "de": 2}}
    result_df = mixing.calibrate(
        make_dataframe(spark, rows, SCHEMA), targets, share=0.2
    )
    expected = {1: 0.1, 2: 0.2, 3: 0.4, 4: 0.8, 5: 0}
    assert dict(result_df.select("doc_id", "probability").collect()) == pytest.approx(
        expected
    )


def test_probability_is_capped_at_one_for_undersized_source(spark):
    documents = make_dataframe(
        spark, [(1, "large", "en", 0, 90), (2, "small", "en", 0, 10)], SCHEMA
    )
    result_df = mixing.calibrate(
        documents.withColumn("probability", F.lit("old")),
        {"source": mixing.TemperatureWeighting(0)},
    )
    probabilities = dict(result_df.select("doc_id", "probability").collect())
    assert probabilities == pytest.approx({1: 25 / 90, 2: 1})


def test_texts_with_same_keyword_share_a_topic(spark):
    texts = [
        "Harbour a a a harbour station",
        "the harbour",
        "station station harbour",
        "a b",
        None,
    ]
    actual = (
        make_dataframe(spark, enumerate(texts))
        .select("doc_id", keyword_topic(10**6))
        .collect()
    )
    topics, counts = zip(*(result for _, result in sorted(actual)))
    assert topics[0] == topics[1] != topics[2] and topics[3:] == (None, None)
    assert counts == (6, 2, 3, 2, 0)


def test_sample_corpus_matches_temperature_weighted_shares(spark, sample):
    actual = queries.source_mixture(spark, sample).collect()
    for dimension, target in queries.MIXTURE.items():
        raw_tokens = sum_tokens_by(actual, dimension, lambda row: 1)
        weights = {
            value: tokens**target.exponent for value, tokens in raw_tokens.items()
        }
        expected_tokens = sum_tokens_by(actual, dimension)
        for value, weight in weights.items():
            share = expected_tokens[value] / (raw_tokens.total() / 2)
            assert share == pytest.approx(weight / sum(weights.values()), abs=0.005)
