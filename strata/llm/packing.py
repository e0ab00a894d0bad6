"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned
into shards of bounded size, and each shard is packed independently, longest piece first: a piece
goes into the open sequence with the tightest fit, or else starts a new sequence of the length with
the lowest cost per token. Finally, each sequence is resized to the cheapest length that still fits
its contents (Crainic et al., 2011).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm import blocks
from strata.llm.arrays import segment_ids, concat_ranges, to_list_array
from strata.llm.storage import materialize
from strata.llm.texts import Texts, Words, map_texts

SHARD_PIECES = 8192

_PLACEMENT_SCHEMA = "sequence_id long, position long, capacity long"
_TEXT_PIECES_TYPE = "array<struct<start: long, n_tokens: long, text: string>>"


def training_costs(
    lengths: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 24_576,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost is the sum of a fixed `overhead`, the token count, and a quadratic attention term that
    equals the token cost at length `attention_parity`.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order. Return each item's bin and offset, and each bin's capacity."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    bins, positions, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(length for length in by_cost if length >= load) for load in loads
    ]
    return bins, positions, capacities


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = dict(training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("permit at least one length, and only positive ones")
    return costs


def _pack_shard(costs: Mapping[int, float], shard: pa.Table) -> pa.Table:
    pieces = shard.drop_columns("block")
    tie_breakers = [
        (name, "ascending") for name in pieces.column_names if name != "n_tokens"
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    bins, positions, capacities = map(
        np.array, best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    return pa.table(
        {
            **{name: pieces[name] for name in pieces.column_names},
            "sequence_id": blocks.get_block_id(shard) << 32 | bins,
            "position": positions,
            "capacity": capacities[bins],
        }
    )


def _assign_placements(
    pieces: DataFrame, costs: Mapping[int, float], shard_pieces: int
) -> DataFrame:
    """Add placement columns to each piece based on `n_tokens`. Empty pieces get nulls."""
    pieces = materialize(pieces)
    non_empty_df = pieces.where("n_tokens > 0")
    shard_id = blocks.block_for_key(
        F.struct("*"), math.ceil(non_empty_df.count() / shard_pieces) or 1
    )
    schema = StructType([*pieces.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    sharded_df = non_empty_df.withColumn("block", shard_id)
    placements = blocks.apply_per_block(sharded_df, partial(_pack_shard, costs), schema)
    return placements.unionByName(
        pieces.where("n_tokens = 0"), allowMissingColumns=True
    )


def pack(
    documents: DataFrame,
    token_count: Column,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Build a packing plan from each document's `token_count` and the allowed lengths' `costs`.

    Returns one row per piece: `n_tokens` tokens of `doc_id`, beginning at offset `start`, are placed
    at `position` in `sequence_id`, whose length is `capacity`. Every token is placed exactly once,
    and only lengths are shuffled. Ties in length are broken by id.

    A document with a null or non-positive count yields one row with 0 tokens and no sequence. Rows
    are deduplicated on id and count, and rows with a null id are dropped. Other columns are ignored.
    """
    costs = _validate_costs(costs)
    max_length = max(costs)
    size = F.greatest(token_count.cast("long"), F.lit(0)).alias("size")
    pieces = (
        documents.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), size)
        .distinct()
        .withColumn(
            "start",
            F.expr(f"explode(sequence(0L, greatest(size - 1, 0), {max_length}))"),
        )
        .selectExpr("doc_id", "start", f"least(size - start, {max_length}) AS n_tokens")
    )
    return _assign_placements(pieces, costs, shard_pieces)


def _split_texts(longest: int, texts: Texts) -> pa.Array:
    """Split texts into pieces of at most `longest` words, keeping whitespace with the prior word."""
    words = Words(texts)
    piece_counts = np.maximum(words.counts - 1, 0) // longest + 1
    text_indices = segment_ids(piece_counts)
    starts = concat_ranges(0, piece_counts) * longest
    sizes = np.minimum(words.counts[text_indices] - starts, longest)
    byte_offsets = texts.bounds[text_indices]
    byte_offsets[starts > 0] = words.starts[
        (words.bounds[text_indices] + starts)[starts > 0]
    ]
    contents = (
        Texts(texts.data, np.append(byte_offsets, len(texts.data)))
        .to_arrow()
        .view(pa.string())
    )
    pieces = pa.StructArray.from_arrays(
        [starts, sizes, contents], ["start", "n_tokens", "text"]
    )
    return to_list_array(pieces, piece_counts)


def pack_texts(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack documents like `pack`, using words as tokens and including each piece's `text`.

    Concatenating a document's pieces in `start` order reproduces its text byte for byte. Null text
    is treated as empty. Pieces are deduplicated on id, start and text, so different texts with the
    same id are all packed. Shards hold only lengths; the text is joined to the placements afterwards.
    """
    costs = _validate_costs(costs)
    text_pieces = map_texts(partial(_split_texts, max(costs)), _TEXT_PIECES_TYPE)
    pieces = (
        documents.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), F.inline_outer(text_pieces))
        .withColumn("digest", F.xxhash64("text"))
    )
    join_keys = ["doc_id", "start", "n_tokens", "digest"]
    placements = _assign_placements(
        pieces.select(join_keys).distinct(), costs, shard_pieces
    )
    return placements.join(pieces.dropDuplicates(join_keys), join_keys).drop("digest")


def fill_sequences(
    placements: DataFrame, documents: DataFrame, tokens: Column
) -> DataFrame:
    """Assemble sequences from a `pack` plan and each document's `tokens` array.

    Returns one row per `sequence_id` with its `capacity`, its unpadded `tokens`, and the `doc_ids`
    and `positions` of its pieces, which are used to build attention masks.
    """
    tokens_df = documents.select("doc_id", tokens.alias("tokens")).dropDuplicates(
        ["doc_id"]
    )
    piece_tokens = F.slice(
        "tokens", (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    pieces = F.sort_array(
        F.collect_list(F.struct("position", "doc_id", piece_tokens.alias("tokens")))
    )
    return (
        placements.where("sequence_id IS NOT NULL")
        .join(tokens_df, "doc_id")
        .groupBy("sequence_id", "capacity")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(pieces.tokens) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.position AS positions",
        )
    )
