"""Byte-level text batches, whitespace tokenization and word sequence fingerprints.

Throughout the package, a word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. A null text has no words.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.arrays import GOLDEN_RATIO_64, segment_offsets, find_runs, hash_uint64


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer: text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from an Arrow column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        offsets = pa.array(self.bounds, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - ord("A") < 26
        return Texts(self.data | is_upper.view(np.uint8) << 5, self.bounds)

    def chunks(self, size: int = 1 << 20) -> Iterator["Texts"]:
        """Yield whole texts in chunks of about `size` bytes to keep temporary arrays small."""
        chunk_starts, _ = find_runs(self.bounds[:-1] // size)
        for start, end in pairwise([0, *chunk_starts[1:], len(self)]):
            bounds = self.bounds[start : end + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])


class Words:
    """A tokenized text batch. The words of text i have indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self._solid = (texts.data != ord(" ")) & (texts.data - ord("\t") > 4)
        prev_nonspace = np.append(False, self._solid)
        next_nonspace = np.append(self._solid, False)
        inside_word = prev_nonspace & next_nonspace
        inside_word[texts.bounds] = False
        self.starts = np.flatnonzero(next_nonspace ^ inside_word)
        self.ends = np.flatnonzero(prev_nonspace ^ inside_word)
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def dictionary(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as bytes and each word's index."""
        words = Texts(
            self.texts.data[self._solid], segment_offsets(self.ends - self.starts)
        )
        encoded = words.to_arrow().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    @cached_property
    def symbols(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        vocab, word_ids = self.dictionary()
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            word_ids
        ]


def prefix_doubling_fingerprints(
    symbols: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield fingerprints of all sliding windows of 1, 2, 4, ... and finally `length` symbols."""
    size, fingerprints = 1, symbols
    yield fingerprints
    while size < length:
        step = min(size, length - size)
        size = size + step
        fingerprints = hash_uint64(
            fingerprints[:-step] * GOLDEN_RATIO_64 + fingerprints[step:]
        )
        yield fingerprints


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit fingerprint of each sliding window of `length` symbols."""
    return deque(prefix_doubling_fingerprints(symbols, length), maxlen=1).pop()


def map_texts(
    func: Callable[[Texts], pa.Array], result_type: str, text: str = "text"
) -> Column:
    """Apply `func` to batches of the `text` column as an Arrow UDF, producing one value per text."""

    @F.arrow_udf(result_type)
    def apply_to_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in Texts.of(column).chunks()])

    return apply_to_chunks(F.col(text).cast("string"))


def word_count(text: str = "text") -> Column:
    """Return the number of words in each text."""
    return map_texts(lambda texts: pa.array(Words(texts).counts), "long", text)
