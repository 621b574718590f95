"""Bitsets for exact distinct counts of integers without shuffling every value.

Rows are grouped by ``block`` into blocks of 64 integers, and each integer sets one bit in
its block. Duplicates set the same bit, and the bitsets support map-side partial aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def block(column: str) -> Column:
    """Return the index of the 64-bit block containing the value, aliased as ``block``."""
    return F.shiftright(column, 6).alias("block")


def bit_mask(column: str) -> Column:
    """Return the value's bit mask within its block, to be aggregated with ``bit_or``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(column).bitwiseAND(63).cast("int")
    )


def count_set_bits(bits: Column | str) -> Column:
    """Aggregate: count the set bits across the group's blocks."""
    return F.coalesce(F.sum(F.bit_count(bits)), F.lit(0))
