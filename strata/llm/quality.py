"""Classify text quality with gradient-boosted trees over document-level features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import (
    from_lists,
    segment_ids,
    concat_ranges,
    reduce_segments,
    unique_counts,
    to_list_array,
)
from strata.llm.boosted_trees import BoostingParams, Ensemble, fit_ensemble
from strata.llm.labelled import labelled_sample
from strata.llm.texts import Texts, Words, rolling_hashes, map_texts

# Byte categories, in priority order: each byte is assigned to the first one that contains it.
_BYTE_KINDS = {
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "sentence_marks": b".!?",
    "clause_marks": b",;:'\"()-",
    "symbols": string.punctuation.encode(),
    "line_feeds": b"\n",
    "blanks": string.whitespace.encode(),
    "controls": bytes(range(128)),
}
_KIND = {name: index for index, name in enumerate(_BYTE_KINDS)}
_KIND_OF_BYTE = np.array(
    [
        [byte in members for members in _BYTE_KINDS.values()].index(True)
        for byte in range(256)
    ],
    np.uint8,
)


def _repetition_ratios(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate hashes, overall and for its most frequent hash."""
    keys, counts = unique_counts(
        segment_ids(sizes).astype(np.uint64) << 36 | hashes >> 28
    )
    distinct_counts = np.bincount((keys >> 36).astype(np.int64), minlength=len(sizes))
    max_repeats = reduce_segments(np.maximum, counts - 1, distinct_counts)
    return (sizes - distinct_counts) / np.maximum(sizes, 1), max_repeats / np.maximum(
        sizes, 1
    )


def _hash_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of the words on each non-blank line, and the number of such lines per text."""
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    line_breaks = np.searchsorted(
        words.starts, np.flatnonzero(words.texts.data == ord("\n"))
    )
    is_line_start[line_breaks] = is_line_start[words.bounds] = True
    hashes = np.add.reduceat(words.symbols, np.flatnonzero(is_line_start[:-1]))
    return hashes, reduce_segments(np.add, is_line_start[:-1], words.counts)


def compute_text_features(texts: Texts) -> dict[str, np.ndarray]:
    """Compute length, byte category, word and repetition features for each text, keyed by name."""
    words = Words(texts.lowered())
    byte_kinds = _KIND_OF_BYTE[texts.data]
    word_lengths = words.ends - words.starts
    line_hashes, line_counts = _hash_lines(words)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, words.counts) / np.maximum(
            words.counts, 1
        )

    bin_indices = np.repeat(np.arange(len(texts)) * len(_KIND), texts.sizes)
    bin_indices += byte_kinds
    kind_counts = np.bincount(bin_indices, minlength=len(texts) * len(_KIND)).reshape(
        -1, len(_KIND)
    )
    features = dict(zip(_KIND, kind_counts.T / np.maximum(texts.sizes, 1)))
    features |= {
        "words": words.counts,
        "words_per_line": words.counts / np.maximum(line_counts, 1),
        "mean_word_bytes": mean_per_word(word_lengths),
        "longest_word_bytes": reduce_segments(np.maximum, word_lengths, words.counts),
        "short_words": mean_per_word(word_lengths <= 3),
        "capitalized_words": mean_per_word(
            byte_kinds[words.starts] == _KIND["capitals"]
        ),
        "letterless_starts": mean_per_word(byte_kinds[words.starts] >= _KIND["digits"]),
        "sentence_ends": mean_per_word(
            byte_kinds[words.ends - 1] == _KIND["sentence_marks"]
        ),
        "repeated_lines": _repetition_ratios(line_hashes, line_counts)[0],
    }
    for n in (1, 2, 4):
        ngram_counts = np.maximum(words.counts - n + 1, 0)
        ngrams = rolling_hashes(words.symbols, n)[
            concat_ranges(words.bounds[:-1], ngram_counts)
        ]
        features[f"repeated_{n}_grams"], features[f"top_{n}_gram"] = _repetition_ratios(
            ngrams, ngram_counts
        )
    return features


def _build_feature_matrix(texts: Texts) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values()))


def _build_feature_lists(texts: Texts) -> pa.Array:
    matrix = _build_feature_matrix(texts)
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
    setup: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Train a classifier for a 0/1 `label` on the `text` of at most `max_rows` labelled documents.

    Both DataFrames need a `doc_id`; see `labelled_sample` for null and duplicate label handling.
    Features are computed in Spark, and only one feature vector per sampled id is collected. With no
    labels every score is 0.5, and with a single class all scores are biased towards it.
    """
    sample = (
        labelled_sample(documents, labels, label, max_rows)
        .select(
            "doc_id",
            "label",
            map_texts(_build_feature_lists, "array<double>").alias("figures"),
        )
        .groupBy("doc_id", "label")
        .agg(F.max("figures").alias("figures"))
        .toArrow()
        .sort_by("doc_id")
    )
    features, sizes = from_lists(sample["figures"])
    feature_matrix = features.reshape(len(sizes), sizes.max(initial=0))
    return fit_ensemble(feature_matrix, sample["label"].to_numpy(), setup)


def quality_score(model: Ensemble, text: str = "text") -> Column:
    """Return the probability of label 1 for each full text. Null text is scored as empty."""
    return map_texts(
        lambda texts: pa.array(model.predict(_build_feature_matrix(texts))),
        "double",
        text,
    )
