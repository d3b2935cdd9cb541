"""Distributed running sums.

A cumulative sum over one key's ordered rows is a window over the whole key.
A hot key (one address holding a third of all rows, or the global chain)
would then sit in one task. Instead the order column is cut into buckets:
each (key, bucket) gets a local running sum in parallel, bucket totals get
a small running sum per key, and the two are added. The large side is
shuffled once, on (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str,
               bucket_size: int = 10_000) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over rows of the same ``keys`` with
    ``order`` <= this row's (``order`` must be unique within a key)."""
    bucket = F.floor(F.col(order) / F.lit(bucket_size)).cast("long")
    staged = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*keys, "_bucket").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_local", F.sum(value).over(local_w))
    totals = staged.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_total"))
    before_w = Window.partitionBy(*keys).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before_w), F.lit(0))) \
        .select(*keys, "_bucket", "_offset")
    return (local.join(offsets, [*keys, "_bucket"])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_local", "_offset"))
