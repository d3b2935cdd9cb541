"""Height ranges of the transaction log.

A height belongs to range ``min(height div size, count - 1)``; ranges have
inclusive bounds and the last one is open-ended.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from utxoscope.config import RANGE_COUNT, RANGE_SIZE


def range_id(height: Column, size: int = RANGE_SIZE, count: int = RANGE_COUNT) -> Column:
    return F.least(F.floor(height / F.lit(size)).cast("long"), F.lit(count - 1).cast("long"))


def range_lo(rid: Column, size: int = RANGE_SIZE) -> Column:
    return rid * F.lit(size)


def range_hi(rid: Column, size: int = RANGE_SIZE, count: int = RANGE_COUNT) -> Column:
    """Last height of a range, NULL for the open last range."""
    return F.when(rid < F.lit(count - 1), (rid + 1) * F.lit(size) - 1).cast("long")


def align_down(height: Column, size: int = RANGE_SIZE) -> Column:
    return (F.floor(height / F.lit(size)) * F.lit(size)).cast("long")


def align_up(height: Column, size: int = RANGE_SIZE) -> Column:
    """The next boundary, even when the height is already aligned."""
    return ((F.floor(height / F.lit(size)) + 1) * F.lit(size)).cast("long")


def covering_range_ids(start: Column, end: Column, size: int = RANGE_SIZE,
                       count: int = RANGE_COUNT) -> Column:
    """Array of range ids touched by ``[start, end]``; ``end`` NULL means
    through the last range. Empty when ``start > end``."""
    first = range_id(start, size, count)
    last = F.when(end.isNull(), F.lit(count - 1).cast("long")).otherwise(range_id(end, size, count))
    return F.when(end.isNotNull() & (start > end), F.array().cast("array<bigint>")) \
        .when(first <= last, F.sequence(first, last)) \
        .otherwise(F.array().cast("array<bigint>"))
