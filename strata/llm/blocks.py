"""Partition rows into blocks that fit in memory, and exchange packed records between blocks.

Shuffling one row per word or edge would cost several times the size of the data, so all records
from one block to another are packed into a single binary message.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import segment_offsets, find_runs
from strata.llm.texts import Texts

# A task needs about 25x its block's text size in memory. Larger blocks give fewer, larger messages.
BLOCK_BYTES = 3 << 20
MESSAGE_SCHEMA = "block long, sender long, payload binary"

# Per-row memory overhead in a task, excluding the text.
_ROW_BYTES = 100


def assign_text_blocks(
    documents_df: DataFrame, block_bytes: int, *extra_columns: Column
) -> tuple[DataFrame, int]:
    """Assign each document to a `block` of about `block_bytes`; also return the block count.

    Documents are hash-partitioned by id, so duplicate texts do not cause skew.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    row_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + _ROW_BYTES
    total_bytes = documents_df.agg(F.sum(row_bytes)).first()[0] or 1
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(parallelism, math.ceil(16 * total_bytes / block_bytes)),
    )
    block_id = F.when(doc_id.isNull(), block_for_key(text, num_blocks)).otherwise(
        block_for_key(doc_id, num_blocks)
    )
    columns = block_id.alias("block"), doc_id.alias("doc_id"), text.alias("text")
    return documents_df.select(*columns, *extra_columns), num_blocks


def block_for_key(key: Column, num_blocks: int) -> Column:
    """Hash `key` to one of `num_blocks` block ids."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def pack(records: np.ndarray, block_ids: np.ndarray, sender: int) -> pa.Table:
    """Serialize `records` into one message per destination block, sorted by block id."""
    block_ids = block_ids.astype(np.min_scalar_type(block_ids.max(initial=0)))
    order = np.argsort(block_ids, kind="stable")
    starts, sizes = find_runs(block_ids[order])
    payloads = Texts(
        records.take(order).view(np.uint8), segment_offsets(sizes) * records.itemsize
    )
    return pa.table(
        {
            "block": block_ids[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "payload": payloads.to_arrow(),
        }
    )


def unpack(messages: pa.Table, dtype: np.dtype, column: str = "payload") -> np.ndarray:
    """Deserialize the records in `messages`, preserving message order."""
    return Texts.of(messages[column]).data.view(dtype)


def get_sender_ids(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the sender id of each record in `messages`."""
    record_counts = Texts.of(messages["payload"]).sizes // dtype.itemsize
    return np.repeat(messages["sender"].to_numpy().astype(np.uint64), record_counts)


def get_block_id(block: pa.Table) -> int:
    """Return the block id shared by these rows."""
    return block["block"][0].as_py()


def apply_per_block(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Apply `func` to the rows of each block."""
    return df.groupBy("block").applyInArrow(lambda block: func(block), schema)


def cogroup_blocks(
    df: DataFrame,
    messages_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Cogroup two DataFrames by `block` and apply `func` to each pair of groups."""
    # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
    left, right = (
        side_df.select(*(F.col(name).alias(name) for name in side_df.columns)).groupBy(
            "block"
        )
        for side_df in (df, messages_df)
    )
    return left.cogroup(right).applyInArrow(
        lambda block, messages: func(block, messages), schema
    )
