"""Exact coin arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from utxoscope.config import SATOSHI


def to_satoshi(value: Column) -> Column:
    """Coin amount as ``decimal(16,8)`` -> exact integer satoshi.

    The multiplication stays in decimal arithmetic, so 0.3 gives 30000000
    and never 29999999 as a float round trip could.
    """
    return (value.cast("decimal(16,8)") * F.lit(SATOSHI)).cast("long")
