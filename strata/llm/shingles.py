"""Build each document's word shingle set, sorted under several global orderings.

Shingles with a document frequency of 1 sort first in every ordering. They can never match, so they
count toward the set size but are not stored. For most documents the entire prefix consists of such
shingles, so prefix filtering prunes those documents before the join.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from strata.llm import blocks
from strata.llm.arrays import (
    segment_offsets,
    find_sorted,
    concat_ranges,
    records,
    reduce_segments,
    find_runs,
    hash_uint64,
    unique_counts,
)
from strata.llm.texts import Texts, Words, rolling_hashes

# Counts are keyed by counter partition ID and a 32-bit fingerprint. Colliding shingles get the sum
# of their counts, which still gives a consistent ordering across all documents.
_COUNT_REQUEST_DTYPE = np.dtype([("print", "u4"), ("documents", "u2")])
_COUNT_RESPONSE_DTYPE = np.dtype([("print", "u4"), ("documents", "f4")])

_SETS_SCHEMA = "doc_id long, size long, digest binary, shared array<long>, prefixes array<array<long>>"


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as one flat array, plus the set sizes."""
    words = Words(texts.lowered())
    # Pad each text so that one with fewer than `length` words yields a single shingle.
    padded_offsets = segment_offsets(words.counts + length - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.symbols
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    shingles = rolling_hashes(padded, length)[
        concat_ranges(padded_offsets[:-1], counts)
    ]

    offsets = segment_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.zeros(len(shingles) + 1, bool)
    is_new[find_runs(shingles)[0]] = is_new[offsets] = True
    return shingles[is_new[:-1]], reduce_segments(np.add, is_new[:-1], counts)


def _aggregate_document_frequencies(reports: pa.Table) -> pa.Table:
    """Sum document frequencies and return those greater than 1 to the requesting blocks."""
    counts = blocks.unpack(reports, _COUNT_REQUEST_DTYPE)
    order = np.argsort(counts["print"])
    starts, sizes = find_runs(counts["print"][order])
    totals = np.repeat(np.add.reduceat(counts["documents"][order], starts), sizes)
    shared_indices = order[totals > 1]
    responses = records(
        _COUNT_RESPONSE_DTYPE, counts["print"][shared_indices], totals[totals > 1]
    )
    return blocks.pack(
        responses,
        blocks.get_sender_ids(reports, _COUNT_REQUEST_DTYPE)[shared_indices],
        blocks.get_block_id(reports),
    )


@dataclass(frozen=True)
class _ShingleOrdering:
    length: int
    threshold: Fraction
    orders: int
    counters: int

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles % self.counters) << 32 | shingles >> 32

    def report_counts(self, rows: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(Texts.of(rows["text"]), self.length)
        keys, counts = unique_counts(self._keys(shingles))
        requests = records(
            _COUNT_REQUEST_DTYPE, keys, np.minimum(counts, np.iinfo(np.uint16).max)
        )
        return blocks.pack(requests, keys >> 32, blocks.get_block_id(rows))

    def order_sets(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, sizes = shingle_sets(Texts.of(rows["text"]), self.length)
        counts = blocks.unpack(responses, _COUNT_RESPONSE_DTYPE)
        keys = (
            blocks.get_sender_ids(responses, _COUNT_RESPONSE_DTYPE) << 32
            | counts["print"]
        )
        order = np.argsort(keys)
        match_indices = find_sorted(keys[order], self._keys(shingles))
        frequencies = np.append(counts["documents"][order], 1)[match_indices]
        shared_sizes = reduce_segments(np.add, frequencies > 1, sizes)
        shared_sizes *= rows["doc_id"].is_valid().to_numpy()

        digests, shared, prefixes = ([None] * len(sizes) for _ in range(3))
        seen = set()
        for row, (start, end) in enumerate(pairwise(segment_offsets(sizes).tolist())):
            prefix_length = (
                shared_sizes[row] - math.ceil(self.threshold * (end - start)) + 1
            )
            if start == end or prefix_length < 1:
                continue
            digests[row] = xxh3_128_digest(shingles[start:end].tobytes())
            if digests[row] not in seen:
                seen.add(digests[row])
                shared[row], *orderings = self._sorted(
                    shingles[start:end], frequencies[start:end]
                )
                prefixes[row] = [ordering[:prefix_length] for ordering in orderings]
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "prefixes": pa.array(prefixes, pa.list_(pa.list_(pa.int64()))),
            }
        )

    def _sorted(
        self, shingles: np.ndarray, frequencies: np.ndarray
    ) -> list[np.ndarray]:
        """Sort shared shingles rarest first; each later ordering uses coarser bins and a new hash."""
        shingles, frequencies = shingles[frequencies > 1], frequencies[frequencies > 1]
        exponents = np.frexp(frequencies)[1]
        orders = [np.lexsort((shingles, frequencies))] + [
            np.lexsort((hash_uint64(shingles + i), exponents >> 2 * i))
            for i in range(1, self.orders)
        ]
        return [shingles[order].view(np.int64) for order in orders]


def build_ordered_sets(
    documents: DataFrame,
    length: int,
    threshold: Fraction,
    num_orderings: int,
    block_bytes: int,
) -> DataFrame:
    """Return one row per document with its `doc_id` and shingle set `size`.

    Sets with enough shared shingles to reach the similarity `threshold` also get a `digest`. At
    least one row per digest holds the `shared` shingles in the first ordering and their `prefixes`
    in each remaining ordering.
    """
    if length < 1 or num_orderings < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "needs a word per shingle, an order, and a threshold in (0, 1]"
        )
    texts, num_blocks = blocks.assign_text_blocks(documents, block_bytes)
    ordering = _ShingleOrdering(length, threshold, num_orderings, num_blocks)
    requests = blocks.apply_per_block(
        texts, ordering.report_counts, blocks.MESSAGE_SCHEMA
    )
    responses = blocks.apply_per_block(
        requests, _aggregate_document_frequencies, blocks.MESSAGE_SCHEMA
    )
    return blocks.cogroup_blocks(texts, responses, ordering.order_sets, _SETS_SCHEMA)
