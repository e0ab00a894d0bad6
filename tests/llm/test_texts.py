"""Test tokenization and rolling hashes against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from strata.llm import blocks
from strata.llm.arrays import records
from strata.llm.texts import Texts, Words, rolling_hashes
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("abAé \t\n\x0b\x0c\r\x1c\x00\u00a0", max_size=12), max_size=8
)


@given(TEXTS, st.integers(0, 3))
def test_tokenization_matches_regex_and_equal_words_have_equal_hashes(texts, offset):
    words = Words(Texts.of(pa.array(texts, pa.string())[offset:]))
    expected = [split_words(text) for text in texts[offset:]]
    actual = [
        bytes(words.texts.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert (
        len(set(zip(actual, words.symbols)))
        == len(set(actual))
        == len(set(words.symbols))
    )


@given(TEXTS, st.integers(1, 20))
def test_chunking_keeps_every_text_intact(texts, chunk_size):
    chunks = Texts.of(pa.array(texts, pa.string())).chunks(chunk_size)
    actual = [text.decode() for chunk in chunks for text in chunk.to_arrow().tolist()]
    assert actual == [text or "" for text in texts]


@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 9))
def test_rolling_hashes_are_equal_iff_windows_are_equal(symbols, length):
    hashes = rolling_hashes(np.array(symbols, np.uint64), length).tolist()
    windows = [tuple(symbols[i : i + length]) for i in range(len(symbols) - length + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 70_000), max_size=30))
def test_pack_routes_each_record_to_its_target_block(targets):
    record_dtype = np.dtype([("target", "i8"), ("mark", "u1")])
    targets = np.array(targets, np.int64)
    packed = blocks.pack(records(record_dtype, targets, 7), targets, sender=3)
    assert packed["block"].to_pylist() == sorted(set(targets))
    assert blocks.unpack(packed, record_dtype).tolist() == [
        (target, 7) for target in sorted(targets)
    ]
    assert blocks.get_sender_ids(packed, record_dtype).tolist() == [3] * len(targets)
