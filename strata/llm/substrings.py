"""Deduplicate substrings across documents using prefix-partitioned suffix trees.

A corpus-wide suffix tree does not fit on one machine. Following ERA (Mansour et al., 2011),
variable-length prefixes partition it into task-sized groups, and suffixes are read in two ranges:

1. Extend each prefix until few enough suffixes start with it, then use it as their partition key.
2. For each suffix, send a short fingerprint of its first window and the preceding word to its
   group. The group returns which windows repeat and which of those follow different words. A
   maximal repeat can only start there, so all other suffixes are pruned without being read.
3. Shuffle the words of each remaining suffix, up to where it stops repeating or the next candidate
   suffix covers it. Each group builds its subtrees, whose deep internal nodes are the repeats.
4. Remove from each document the repeats that also occur in an earlier document.

Identical windows are merged within each block and identical suffixes by an aggregation, so even a
passage shared by a third of the corpus produces a single leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_digest

from strata.functions.names import quoted_col
from strata.llm import blocks
from strata.llm.arrays import (
    segment_offsets,
    find_sorted,
    concat_ranges,
    records,
    reduce_segments,
    find_runs,
    to_list_array,
)
from strata.llm.storage import materialize
from strata.llm.suffix_tree import Subtree
from strata.llm.texts import Texts, Words, prefix_doubling_fingerprints

# Maximum number of prefixes to extend. Hitting the limit makes groups larger; results are the same.
_MAX_HOT_PREFIXES = 4_000_000
_SAMPLES_PER_HOT_PREFIX = 32

# The lowest bit of `before` flags a repeated window. The remaining bits hash the preceding word,
# and are 0 if the window's occurrences do not all follow the same word.
_WINDOW_DTYPE = np.dtype([("print", "u4"), ("before", "u4")])
_REPEATS = 1

_ADDED_COLUMNS_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class PrefixPlan:
    """Partitioning plan with the sorted fingerprints of prefixes too hot to be partition keys."""

    window: int
    groups: int
    crowded: np.ndarray

    def route(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's key and the indices of suffixes whose entire first window is hot.

        The upper 32 bits of a key are the group ID; the lower 32 are the window fingerprint.
        """
        prefixes = np.empty(len(starts), np.uint64)
        hot_indices = np.arange(len(starts))
        for fingerprints in prefix_doubling_fingerprints(symbols, self.window):
            prefixes[hot_indices] = fingerprints[starts[hot_indices]]
            hot_indices = hot_indices[
                find_sorted(self.crowded, prefixes[hot_indices]) >= 0
            ]
        return (prefixes % self.groups) << 32 | fingerprints[starts] >> 32, hot_indices


class _SuffixBlock:
    """A block of documents and their suffixes that are at least one window long."""

    def __init__(self, rows: pa.Table, plan: PrefixPlan):
        self.window = plan.window
        self.words = Words(Texts.of(rows["text"]))
        suffix_counts = np.maximum(self.words.counts - plan.window + 1, 0)
        suffix_counts *= rows["doc_id"].is_valid().to_numpy()
        self.starts = concat_ranges(self.words.bounds[:-1], suffix_counts)
        self.doc_ids = np.repeat(rows["doc_id"].fill_null(0).to_numpy(), suffix_counts)
        self.keys, hot_indices = plan.route(self.words.symbols, self.starts)
        # Truncate the suffix after a hot window so all of its occurrences merge into one leaf.
        is_boundary = np.zeros(len(self.starts) + 1, bool)
        is_boundary[segment_offsets(suffix_counts)] = is_boundary[hot_indices + 1] = (
            True
        )
        self.opens = is_boundary[:-1]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's key and left context, encoded as the `before` field."""
        left_context = self.words.symbols[self.starts - 1].astype(np.uint32) << 1
        left_context[self.opens] = 0
        return self.keys, left_context

    def leaves(self, answers: pa.Table) -> Iterator[tuple[int, int, bytes]]:
        """Yield (doc_id, start, word hashes) for each suffix that can start a maximal repeat."""
        windows = blocks.unpack(answers, _WINDOW_DTYPE)
        keys = blocks.get_sender_ids(answers, _WINDOW_DTYPE) << 32 | windows["print"]
        order = np.argsort(keys)
        left_context = np.append(windows["before"][order], 0)[
            find_sorted(keys[order], self.keys)
        ]
        is_repeat = left_context != 0
        is_continuation = np.zeros(len(is_repeat) + 1, bool)
        is_continuation[1:-1] = (
            is_repeat[:-1] & ((left_context > _REPEATS) & ~self.opens)[1:]
        )
        is_start = is_repeat & ~is_continuation[:-1]
        ends = self.starts[is_repeat & ~is_continuation[1:]] + self.window
        candidates = (
            self.doc_ids[is_start].tolist(),
            self.starts[is_start].tolist(),
            ends.tolist(),
        )
        for doc_id, start, end in zip(*candidates):
            yield doc_id, start, self.words.symbols[start:end].tobytes()


def plan_prefixes(
    documents: DataFrame, window: int, groups: int, most: int
) -> PrefixPlan:
    """Find hot prefixes: those estimated to start more than `most` suffixes.

    Suffixes are randomly sampled from all texts. The plan only controls partitioning, so
    estimation errors affect group sizes but never the result.
    """
    sample_rate = min(1.0, _SAMPLES_PER_HOT_PREFIX / most)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in Texts.of(batch["text"]).chunks()
        ):
            words = Words(texts)
            starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
            )
            sampled = starts[
                np.random.default_rng(len(starts)).random(len(starts)) < sample_rate
            ]
            symbols = words.symbols[
                concat_ranges(sampled, np.full(len(sampled), window))
            ]
            for fingerprints in prefix_doubling_fingerprints(symbols, window):
                yield pa.record_batch(
                    {"prefix": fingerprints[::window].astype(np.int64)}
                )

    hot_prefixes = (
        documents.select("text")
        .mapInArrow(sample_prefixes, "prefix long")
        .groupBy("prefix")
        .count()
        .where(F.col("count") > most * sample_rate)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_PREFIXES)
        .toArrow()
    )
    return PrefixPlan(
        window, groups, np.sort(hot_prefixes["prefix"].to_numpy().astype(np.uint64))
    )


def _merge_windows(
    keys: np.ndarray, left_context: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group windows by key. Return the sort order and each run's start, size and merged `before`."""
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    left_context = left_context[order]
    mins = np.minimum.reduceat(left_context, starts)
    maxes = np.maximum.reduceat(left_context, starts)
    return (
        order,
        starts,
        sizes,
        np.where(mins >> 1 == maxes >> 1, maxes, 0) | (sizes > 1),
    )


def _emit_window_requests(plan: PrefixPlan, rows: pa.Table) -> pa.Table:
    keys, left_context = _SuffixBlock(rows, plan).windows()
    order, starts, _, merged = _merge_windows(keys, left_context)
    keys = keys[order[starts]]
    return blocks.pack(
        records(_WINDOW_DTYPE, keys, merged), keys >> 32, blocks.get_block_id(rows)
    )


def _resolve_window_requests(reports: pa.Table) -> pa.Table:
    windows = blocks.unpack(reports, _WINDOW_DTYPE)
    order, _, sizes, merged = _merge_windows(windows["print"], windows["before"])
    merged = np.repeat(merged, sizes)
    is_repeat = (merged & _REPEATS) > 0
    repeat_indices = order[is_repeat]
    responses = records(
        _WINDOW_DTYPE, windows["print"][repeat_indices], merged[is_repeat]
    )
    return blocks.pack(
        responses,
        blocks.get_sender_ids(reports, _WINDOW_DTYPE)[repeat_indices],
        blocks.get_block_id(reports),
    )


def _emit_suffixes(plan: PrefixPlan, rows: pa.Table, answers: pa.Table) -> pa.Table:
    block = _SuffixBlock(rows, plan)
    first_seen: dict[bytes, tuple[int, int]] = {}
    for doc_id, start, suffix in block.leaves(answers):
        first_seen[suffix] = min(
            (doc_id, start), first_seen.get(suffix, (doc_id, start))
        )
    doc_ids, starts = np.array(list(first_seen.values()), np.int64).reshape(-1, 2).T
    group_ids = block.keys[find_sorted(block.starts, starts)] >> 32
    suffixes = pa.array(list(first_seen), pa.binary())
    return pa.table(
        {"block": group_ids.astype(np.int64), "suffix": suffixes, "doc_id": doc_ids}
    )


def _find_repeats(window: int, leaves: pa.Table) -> pa.Table:
    suffixes = leaves["suffix"].to_pylist()
    repeat_lengths = Subtree(suffixes, leaves["doc_id"].to_pylist()).earlier_repeats(
        window
    )
    digests = [xxh3_64_digest(suffix) for suffix in suffixes]
    return pa.table(
        {"doc_id": leaves["doc_id"], "digest": digests, "repeated": repeat_lengths}
    )


def _remove_block_repeats(
    plan: PrefixPlan, rows: pa.Table, findings: pa.Table
) -> pa.Table:
    """Remove each candidate suffix, or only its repeated prefix in the first document with it."""
    block = _SuffixBlock(rows, plan)
    repeats = findings.select(["doc_id", "digest", "repeated"]).drop_null().to_pydict()
    repeat_lengths = dict(
        zip(zip(repeats["doc_id"], repeats["digest"]), repeats["repeated"])
    )
    remove_mask = np.zeros(len(block.words.starts), bool)
    for doc_id, start, suffix in block.leaves(
        findings.select(["sender", "payload"]).drop_null()
    ):
        length = repeat_lengths.get((doc_id, xxh3_64_digest(suffix)), len(suffix) // 8)
        remove_mask[start : start + length] = True
    return pa.table({"rest": rows["rest"], **_remove_words(block.words, remove_mask)})


def _remove_words(
    words: Words, remove_mask: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Remove masked words and their trailing whitespace. Return the texts, counts and spans."""
    texts = words.texts
    prev_removed = np.append(False, remove_mask)
    next_removed = np.append(remove_mask, False)
    inside_span = prev_removed & next_removed
    inside_span[words.bounds] = False
    starts = np.flatnonzero(next_removed ^ inside_span)
    ends = np.flatnonzero(prev_removed ^ inside_span)
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_ids], ends - words.bounds[text_ids]],
        ["start", "end"],
    )
    span_counts = np.bincount(text_ids, minlength=len(texts))

    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.bounds[text_ids + 1]
    )
    span_bytes = byte_ends - words.starts[starts]
    remaining_data = np.delete(
        texts.data, concat_ranges(words.starts[starts], span_bytes)
    )
    sizes = texts.sizes - reduce_segments(np.add, span_bytes, span_counts)
    return {
        "text": Texts(remaining_data, segment_offsets(sizes))
        .to_arrow()
        .view(pa.string()),
        "n_words": words.counts,
        "n_removed": reduce_segments(np.add, ends - starts, span_counts),
        "removed_spans": to_list_array(spans, span_counts),
    }


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 50, block_bytes: int = blocks.BLOCK_BYTES
) -> DataFrame:
    """Remove from each `text` all spans of `window` or more words found under a smaller `doc_id`.

    Returns every row with the remaining `text`, the original `n_words`, `n_removed`, and
    `removed_spans` as half-open word index ranges, replacing any columns with those names. Spans
    are matched against the original input, and texts without duplicates are preserved exactly.

    Repeats within a document are kept, and rows with the same ID count as one document. Null texts
    stay null and have no words. Rows with a null ID are excluded from matching. Words are compared
    by 64-bit hash. Each task holds about `block_bytes` of text, or a single larger document.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    other_columns = [
        name for name in documents.columns if name.lower() not in added_schema.names
    ]
    passthrough = F.struct(
        F.col("text").isNull().alias("no_text"),
        *(quoted_col(name).alias(f"c{i}") for i, name in enumerate(other_columns)),
    )
    blocked_df, num_blocks = blocks.assign_text_blocks(
        documents, block_bytes, passthrough.alias("rest")
    )
    texts = blocked_df.drop("rest")
    # A group has as many suffixes as a block has words; one prefix may fill about a fifth of it.
    plan = plan_prefixes(texts, window, num_blocks, max(1, block_bytes // 32))

    requests = blocks.apply_per_block(
        texts, partial(_emit_window_requests, plan), blocks.MESSAGE_SCHEMA
    )
    responses = materialize(
        blocks.apply_per_block(
            requests, _resolve_window_requests, blocks.MESSAGE_SCHEMA
        )
    )
    suffixes = blocks.cogroup_blocks(
        blocked_df,
        responses,
        partial(_emit_suffixes, plan),
        "block long, suffix binary, doc_id long",
    )
    leaves = suffixes.groupBy("block", "suffix").agg(F.min("doc_id").alias("doc_id"))
    repeats = blocks.apply_per_block(
        leaves,
        partial(_find_repeats, window),
        "doc_id long, digest binary, repeated long",
    ).withColumn("block", blocks.block_for_key(F.col("doc_id"), num_blocks))
    deduplicated_df = blocks.cogroup_blocks(
        blocked_df,
        responses.unionByName(repeats, allowMissingColumns=True),
        partial(_remove_block_repeats, plan),
        StructType([blocked_df.schema["rest"], *added_schema.fields]),
    )

    columns = {name: F.col(f"rest.c{i}") for i, name in enumerate(other_columns)}
    columns["text"] = F.when(~F.col("rest.no_text"), F.col("text"))
    output_columns = [
        columns[name].alias(name) for name in documents.columns if name in columns
    ]
    return deduplicated_df.select(
        *output_columns, "n_words", "n_removed", "removed_spans"
    )
