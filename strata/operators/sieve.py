"""Bloom filter prefiltering for joins, to avoid shuffling rows that cannot match.

Each join key on the other side sets two bits in one of a fixed number of slots, which are
broadcast. More keys raise the false positive rate, but there are no false negatives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 20


class PrefilterResult(NamedTuple):
    """The rows that may have a match (`candidates`) and those that definitely do not (`others`)."""

    candidates: DataFrame
    others: DataFrame


def prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split `rows`, without shuffling them, by whether `table` may contain their `keys`."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    slot = F.expr(f"{key_hash} & {_SLOTS - 1}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {pos}) & 63))" for pos in (52, 58)
        )
    )
    # Cast the keys first: equal values only hash the same if their data types match.
    table_keys = table.select(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    bloom = F.broadcast(
        table_keys.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_hit = (slot == F.col("_slot")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    return PrefilterResult(
        rows.join(bloom, is_hit, "semi"), rows.join(bloom, is_hit, "anti")
    )


def reapply_prefilter(
    rows: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Reproduce an earlier `prefilter` split of `rows` from its complete set of `candidates`.

    The candidates set only bits that were set in the original Bloom filter, so a filter built from
    them admits no additional rows.
    """
    return PrefilterResult(candidates, prefilter(rows, candidates, keys).others)
