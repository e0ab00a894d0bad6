"""Score toxicity with a linear model over character n-grams, weighted by naive Bayes.

Each feature is scaled by its n-gram's log-count ratio, which compares its frequency in toxic and
clean texts (Wang and Manning, "Baselines and Bigrams", 2012). As a result, the logistic regression
regularizes discriminative n-grams less than uninformative ones.

N-grams match inflected and concatenated insults. Counts are normalized by the expected count in a
clean text of the same length, so length neither inflates the score nor dilutes an insult.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.arrays import (
    segment_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
    unique_counts,
    to_list_array,
)
from strata.llm.labelled import labelled_sample, prior_log_odds, probability
from strata.llm.storage import materialize
from strata.llm.texts import Texts, Words, map_texts
from strata.session import tidy_scratch

_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Chi-square critical value at p = 0.001 for independence between an n-gram and the label.
_SIGNIFICANCE_THRESHOLD = 10.8


def _word_ngrams(
    words: np.ndarray, lengths: range, bucket_mask: np.ndarray
) -> np.ndarray:
    """Return sorted, packed (word index, bucket) keys for the n-grams selected by `bucket_mask`."""
    padded = [f" {word.decode(errors='replace').lower()} " for word in words]
    characters = np.frombuffer(
        re.sub(r"[^\w ]", " ", "".join(padded)).encode("utf-32-le"), "u4"
    )
    word_ids = segment_ids(np.fromiter(map(len, padded), np.int64, len(padded)))
    hashes = characters * _MULTIPLIER
    within_token = np.ones(len(characters), bool)
    keys = []
    for length in range(2, lengths.stop):
        hashes = (hashes[:-1] + characters[length - 1 :]) * _MULTIPLIER
        within_token = within_token[:-1]
        if length in lengths:
            buckets = hashes >> (32 - _BUCKET_BITS)
            starts = np.flatnonzero(within_token & bucket_mask[buckets])
            keys.append(word_ids[starts] << _BUCKET_BITS | buckets[starts])
        within_token &= characters[length - 1 :] != ord(" ")
    return np.sort(np.concatenate(keys))


def count_ngrams(
    texts: Texts, lengths: range, buckets: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, hash buckets and counts of the n-grams that hash into `buckets`.

    N-grams are extracted from lowercased alphanumeric runs padded with a space on each side.
    Each distinct word is processed only once.
    """
    words = Words(texts)
    bucket_mask = np.zeros(_BUCKETS, bool)
    bucket_mask[buckets] = True
    vocab, word_ids = words.dictionary()
    ngrams = _word_ngrams(vocab, lengths, bucket_mask)
    sizes = np.bincount(ngrams >> _BUCKET_BITS, minlength=len(vocab))
    occurrences = (ngrams % _BUCKETS)[
        concat_ranges(segment_offsets(sizes)[word_ids], sizes[word_ids])
    ]
    keys, counts = unique_counts(
        np.repeat(segment_ids(words.counts), sizes[word_ids]) << _BUCKET_BITS
        | occurrences
    )
    return keys >> _BUCKET_BITS, keys % _BUCKETS, counts


@dataclass(frozen=True)
class Features:
    """Sorted feature `buckets` with their log-count `ratios` and per-byte rates in clean text."""

    lengths: range
    buckets: np.ndarray
    ratios: np.ndarray
    clean_rates: np.ndarray

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat arrays of feature indices and values, plus the feature count per text."""
        text_ids, buckets, counts = count_ngrams(texts, self.lengths, self.buckets)
        indices = np.searchsorted(self.buckets, buckets)
        expected_counts = self.clean_rates[indices] * texts.sizes[text_ids]
        values = np.log2(1 + counts / (1 + expected_counts)) * self.ratios[indices]
        return indices, values, np.bincount(text_ids, minlength=len(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over hashed n-gram features."""

    features: Features
    weights: np.ndarray
    bias: float

    def predict(self, texts: Texts) -> np.ndarray:
        """Return the toxicity score of each text."""
        indices, values, sizes = self.features.of(texts)
        weighted_sums = reduce_segments(np.add, self.weights[indices] * values, sizes)
        return probability(self.bias + weighted_sums)


def _split_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Texts]]:
    for batch in batches:
        for label in (0, 1):
            texts = Texts.of(batch["text"].filter(batch["label"].to_numpy() == label))
            yield from ((label, chunk) for chunk in texts.chunks())


def _count_buckets(
    lengths: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((3, _BUCKETS), np.float32)
    for label, texts in _split_by_label(batches):
        _, buckets, counts = count_ngrams(texts, lengths)
        np.add.at(totals[label], buckets, np.float32(1))
        if not label:
            np.add.at(totals[2], buckets, counts.astype(np.float32))
    nonempty = np.flatnonzero(totals[0] + totals[1])
    yield pa.record_batch(
        [nonempty, *totals[:, nonempty]], ["bucket", "clean", "toxic", "clean_uses"]
    )


def _select_features(
    sample: DataFrame, stats: tuple, lengths: range, max_features: int
) -> Features:
    """Select up to `max_features` buckets associated with the label, using a chi-square test."""
    n_clean, n_toxic, clean_bytes = stats
    n_present = F.expr("toxic + clean")
    n_absent = n_toxic + n_clean - F.expr("toxic + clean")
    determinant = F.col("toxic") * n_clean - F.col("clean") * n_toxic
    chi_square = F.try_divide(
        determinant**2 * (n_toxic + n_clean), n_present * n_absent * n_toxic * n_clean
    )
    schema = "bucket long, clean float, toxic float, clean_uses float"
    selected = (
        sample.mapInArrow(partial(_count_buckets, lengths), schema)
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in ("clean", "toxic", "clean_uses")))
        .where((n_present > 1) & (chi_square > _SIGNIFICANCE_THRESHOLD))
        .orderBy(chi_square.desc(), "bucket")
        .limit(max_features)
        .toArrow()
        .sort_by("bucket")
    )
    buckets, clean_doc_freq, toxic_doc_freq, clean_term_freq = (
        column.to_numpy() for column in selected.columns
    )
    # Additive smoothing: 20 pseudo-counts, split by class prior, shrink rare n-grams' ratios to 0.
    smoothing = 20 / max(n_toxic + n_clean, 1)
    ratios = np.log(
        (toxic_doc_freq / n_toxic + smoothing) / (clean_doc_freq / n_clean + smoothing)
    )
    return Features(lengths, buckets, ratios, clean_term_freq / (clean_bytes or 1))


def _vectorize(
    features: Features, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for label, texts in _split_by_label(batches):
        indices, values, sizes = features.of(texts)
        sparse_fields = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), len(features.buckets), np.int32),
            "indices": to_list_array(indices.astype(np.int32), sizes),
            "values": to_list_array(values, sizes),
        }
        vectors = pa.StructArray.from_arrays(
            list(sparse_fields.values()), list(sparse_fields)
        )
        yield pa.record_batch(
            {"label": np.full(len(texts), float(label)), "features": vectors}
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 50_000,
    max_features: int = 16_384,
    lengths: range = range(4, 9),
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a classifier for a 0/1 `label` on the `text` of up to `max_rows` labelled documents.

    Both DataFrames need a `doc_id`; see `labelled_sample` for null and duplicate labels. Spark
    counts the n-grams and fits the model on up to `max_features` discriminative ones. Texts are
    deduplicated and class weights are balanced. If no n-gram is discriminative, for example when
    one class is missing, the model predicts the smoothed prior of label 1 for every text.
    """
    spark = documents.sparkSession
    with tidy_scratch(spark):
        raw_sample = labelled_sample(documents, labels, label, max_rows)
        sample = materialize(raw_sample.select("text", "label").distinct())
        n_clean, n_toxic, _ = stats = sample.selectExpr(
            "count_if(label = 0)",
            "count_if(label = 1)",
            "sum(octet_length(text) * (1 - label))",
        ).first()
        features = _select_features(sample, stats, lengths, max_features)
        if not len(features.buckets):
            return ToxicityModel(
                features, np.zeros(0), prior_log_odds(n_toxic, n_clean)
            )

        schema = StructType().add("label", "double").add("features", VectorUDT())
        vectors = materialize(sample.mapInArrow(partial(_vectorize, features), schema))
        weight = F.when(F.col("label") == 1, n_clean / n_toxic).otherwise(1.0)
        model = LogisticRegression(
            weightCol="weight",
            regParam=penalty / (n_toxic + n_clean),
            standardization=False,
            tol=1e-5,
        ).fit(
            vectors.withColumn("weight", weight).coalesce(
                spark.sparkContext.defaultParallelism
            )
        )
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Return a document-level toxicity score from 0 to 1. Null texts are scored as empty."""
    return map_texts(lambda texts: pa.array(model.predict(texts)), "double", text)
