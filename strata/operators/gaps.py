"""Gap detection in integer sequences without a full sort of the values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.timeline import Timeline, previous
from strata.session import materialize

_WORD_BITS = 64
_NUMBERS_PER_SLICE = 1 << 20


def find_gaps(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the missing integer ranges between each key's min and max, as `first` and `last`.

    Values are packed into 64-bit bitmaps before the shuffle, so a dense sequence shrinks by a
    factor of 64 and duplicates take no extra space.
    """
    value = F.col(sequence_col)
    word_start = F.col("_start")
    bit_index = F.pmod(value, F.lit(_WORD_BITS))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )
    bitmaps = materialize(
        df.groupBy(*keys, (value - bit_index).alias("_start")).agg(
            F.bit_or(bitmask).alias("_bits"), F.max(value).alias("_greatest")
        )
    )

    def build_gap(lower: Column, upper: Column) -> Column:
        return F.struct((lower + 1).alias("first"), (upper - 1).alias("last"))

    word_range = F.sequence(word_start, "_greatest")
    present = F.filter(
        word_range, lambda x: F.bit_get("_bits", (x - word_start).cast("int")) == 1
    )
    previous_values = F.array_prepend("_present", F.col("_before"))
    slice_start = word_start - F.pmod(word_start, F.lit(_NUMBERS_PER_SLICE))
    return (
        Timeline.in_slices(bitmaps, keys, ["_start"], slice_start)
        .look(_before=previous(F.col("_greatest")))
        .rows()
        .withColumn("_present", present)
        .select(*keys, F.inline(F.zip_with(previous_values, "_present", build_gap)))
        .where(F.col("first") <= F.col("last"))
    )
