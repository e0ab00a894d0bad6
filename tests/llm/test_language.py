"""Test code lengths against a reference PPM coder, and language identification on held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import language, queries
from strata.llm.language import (
    code_lengths,
    compute_code_lengths,
    identify_languages,
    train_languages,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, generate_text, table

SCHEMA = "lang string, text string, history int"
TRAINING_SAMPLES = [
    ("en", "the theory of the other thing"),
    ("en", "then there were three"),
    ("de", "die größere Straße über die Brücke"),
    ("de", "d"),
    ("xx", ""),
    ("xx", None),
    (None, "zzz zzz"),
]


def compute_reference_ppm_bits(training_texts, text, order):
    """Return the code length of the text in bits, using byte-level PPM method C with exclusion."""

    def iter_contexts(line):
        padded = b"\xff" * order + line.encode()
        for i in range(order, len(padded)):
            yield [padded[i - length : i] for length in range(order, -1, -1)], padded[i]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in iter_contexts(training_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(("order", "broadcast_lengths"), [(0, 0), (3, 20), (6, 10_000)])
def test_code_lengths_match_reference(spark, monkeypatch, order, broadcast_lengths):
    monkeypatch.setattr(language, "BLOCK_ENTRIES", 40)
    models = train_languages(make_dataframe(spark, TRAINING_SAMPLES, SCHEMA), order)
    assert models.languages == ["de", "en"]
    texts = ["the other theory", "", "t", "über 😀 die\x00thing", "there " * 500]
    documents = make_dataframe(spark, enumerate(texts))
    actual = sorted(code_lengths(documents, models, broadcast_lengths).collect())
    for lang, bits in zip(
        models.languages, zip(*(row.bits for row in actual)), strict=True
    ):
        training_texts = [text for label, text in TRAINING_SAMPLES if label == lang]
        assert bits == pytest.approx(
            [compute_reference_ppm_bits(training_texts, text, order) for text in texts]
        )


def test_rare_context_is_counted_with_and_without_broadcast(spark):
    training_texts = [generate_text(random.Random(1), 600_000, 300), "quixotic"]
    models = train_languages(
        make_dataframe(spark, [("en", text) for text in training_texts], SCHEMA)
    )
    documents = make_dataframe(spark, [(1, "w12 w7 quixotic")])
    join_bits, broadcast_bits = (
        code_lengths(documents, models, limit).first().bits[0] for limit in (0, 10**6)
    )
    assert (
        join_bits
        == broadcast_bits
        == pytest.approx(
            compute_reference_ppm_bits(training_texts, "w12 w7 quixotic", 4)
        )
    )


def test_probabilities_sum_to_one_per_context(spark, monkeypatch):
    monkeypatch.setattr(language, "BLOCK_ENTRIES", 100)
    models = train_languages(make_dataframe(spark, TRAINING_SAMPLES, SCHEMA), order=2)
    contexts = [
        int.from_bytes(context) for context in (b"th", b"e ", b"??", b"\xff\xff")
    ]
    histories = [(context << 8 | byte,) for context in contexts for byte in range(256)]
    actual = sorted(
        compute_code_lengths(
            models, make_dataframe(spark, histories, "history long")
        ).collect()
    )
    probabilities = np.exp2(-np.array([row.bits for row in actual])).reshape(
        len(contexts), 256, -1
    )
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_handles_ties_and_texts_without_letters(spark):
    models = train_languages(
        make_dataframe(spark, [("b", "one"), ("a", "one")], SCHEMA)
    )
    actual = identify_languages(
        make_dataframe(spark, enumerate(EDGE_CASE_TEXTS)), models
    ).collect()
    assert len(actual) == len(EDGE_CASE_TEXTS)
    for doc_id, lang, score, _ in actual:
        has_letter = any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or ""))
        assert (lang, score) == (("a", 0.5) if has_letter else ("und", 0.0))


def test_rows_with_duplicate_or_null_ids_are_classified_independently(spark, hot_keys):
    models = train_languages(make_dataframe(spark, TRAINING_SAMPLES, SCHEMA))
    rows = [(1, "other things", 0, 0), (1, "große Brücken", 0, 0)] * 3 + [
        (None, "there", 0, 0)
    ]
    documents = make_dataframe(
        spark, rows, "doc_id long, text string, row int, bits int"
    )
    actual = Counter(row[:2] for row in identify_languages(documents, models).collect())
    assert actual == {(1, "en"): 3, (1, "de"): 3, (None, "en"): 1}


def test_language_is_undetermined_without_training_data(spark):
    models = train_languages(make_dataframe(spark, [], SCHEMA))
    assert identify_languages(
        make_dataframe(spark, [(1, "one")]), models
    ).collect() == [(1, "und", 0, None)]


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in table(sample, "documents")}
    predictions = queries.document_languages(spark, sample).collect()
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
