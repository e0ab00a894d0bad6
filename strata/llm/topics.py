"""Assign coarse keyword-based topics to corpora without topic labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from strata.llm.arrays import segment_ids, reduce_segments, unique_counts
from strata.llm.texts import Texts, Words, map_texts


def keyword_topic(
    num_topics: int = 16, min_word_bytes: int = 6, text: str = "text"
) -> Column:
    """Return a struct with each text's `topic`, in [0, `num_topics`), and its `n_words`.

    The topic is the hash bucket of the most frequent word of at least `min_word_bytes` bytes, so
    texts with the same top keyword share a topic. Ties go to the larger hash, which is consistent
    across texts. The topic is null if no word is long enough.
    """

    def assign_topics(texts: Texts) -> pa.Array:
        words = Words(texts.lowered())
        keys = segment_ids(words.counts) << 32 | (words.symbols >> 32).astype(np.int64)
        keys, counts = unique_counts(keys[words.ends - words.starts >= min_word_bytes])
        vocab_sizes = np.bincount(keys >> 32, minlength=len(texts))
        keyword_hash = (
            reduce_segments(np.maximum, counts << 32 | keys % 2**32, vocab_sizes)
            % 2**32
        )
        topic = pa.array(
            (keyword_hash % num_topics).astype(np.int32), mask=vocab_sizes == 0
        )
        return pa.StructArray.from_arrays([topic, words.counts], ["topic", "n_words"])

    return map_texts(assign_topics, "struct<topic: int, n_words: long>", text)
