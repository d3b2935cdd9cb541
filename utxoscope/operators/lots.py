"""Matching what an address spends to what it received, first in, first out.

All coins an address ever received lie on one line in the order of their arrival. A
lot covers one stretch of it, and so does every amount spent; where two stretches
overlap, that spending used that lot. Spending beyond what was there takes no stretch:
by how much it ever exceeded the receipts is a running maximum. Every step is a sum or
maximum in order, taken within parts of even size and then carried from part to part,
so an address with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.operators.iterative import cut_lineage

#: Stands for the time after the last block.
NEVER = 2 ** 63 - 1


def _in_parts(df: DataFrame, order: str) -> DataFrame:
    """``df`` with the column ``part``: rows in the order of (address, ``order``), cut into
    parts of about even size. Stored, because the cuts come from a sample."""
    return cut_lineage(df.repartitionByRange("address", order).withColumn("part", F.spark_partition_id()))


def _earlier_parts() -> Window:
    return Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)


def _stretches(net: DataFrame) -> DataFrame:
    """(address, block_height, net, start, end, missing) for every net that is not zero:
    the stretch of coins it added or used up, and what it spent without having it."""
    so_far = Window.partitionBy("address", "part").orderBy("block_height").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    excess = F.col("used") - F.col("got")
    local = _in_parts(net.where("net != 0"), "block_height") \
        .withColumns({"got": F.sum(F.greatest("net", F.lit(0))).over(so_far), "used": F.sum(F.greatest(-F.col("net"), F.lit(0))).over(so_far)}) \
        .withColumn("excess_before", F.max(excess).over(before))
    carried = local.groupBy("address", "part").agg(F.max("got").alias("g"), F.max("used").alias("u"), F.max(excess).alias("x")) \
        .withColumns({"got_0": F.coalesce(F.sum("g").over(_earlier_parts()), F.lit(0)),
                      "used_0": F.coalesce(F.sum("u").over(_earlier_parts()), F.lit(0))}) \
        .withColumn("missing_0", F.greatest(F.max(F.col("x") + F.col("used_0") - F.col("got_0")).over(_earlier_parts()), F.lit(0))) \
        .drop("g", "u", "x")
    got, used = F.col("got") + F.col("got_0"), F.col("used") + F.col("used_0")
    missing_before = F.greatest(F.col("missing_0"), F.col("excess_before") + F.col("used_0") - F.col("got_0"))
    whole = local.join(carried, ["address", "part"]) \
        .select("address", "block_height", "net", got.alias("got"), used.alias("used"), missing_before.alias("before")) \
        .withColumn("missing", F.greatest("before", excess))
    end = F.when(F.col("net") > 0, F.col("got")).otherwise(F.col("used") - F.col("missing"))
    start = F.when(F.col("net") > 0, end - F.col("net")).otherwise(F.col("used") + F.col("net") - F.col("before"))
    return whole.select("address", "block_height", "net", start.alias("start"), end.alias("end"),
                        (F.col("missing") - F.col("before")).alias("missing"))


def match_lots(net: DataFrame) -> DataFrame:
    """(address, received_height, spent_height, amount) from one net change per address
    and height. What a lot still holds has a null ``spent_height``, what was spent without
    being there a null ``received_height``."""
    stretches = cut_lineage(_stretches(net))
    spent = stretches.where("net < 0")

    def owner(height: Column, end: Column) -> Column:
        return F.struct(height.alias("height"), end.alias("end"))

    own, none = owner(F.col("block_height"), F.col("end")), F.lit(None).cast("struct<height:bigint,end:bigint>")
    rest = stretches.groupBy("address").agg(F.max(F.when(F.col("net") < 0, F.col("end")).otherwise(0)).alias("start")) \
        .select("address", "start", none.alias("lot"), owner(F.lit(NEVER), F.lit(NEVER)).alias("use"))
    # wherever a stretch begins, lot or use changes; in between both stay the same
    cuts = stretches.where("net > 0").select("address", "start", own.alias("lot"), none.alias("use")) \
        .unionByName(spent.where("end > start").select("address", "start", none.alias("lot"), own.alias("use"))) \
        .unionByName(rest).groupBy("address", "start").agg(F.max("lot").alias("lot"), F.max("use").alias("use"))
    so_far = Window.partitionBy("address", "part").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    local = _in_parts(cuts, "start").withColumns({c: F.max(c).over(so_far) for c in ("lot", "use")})
    carried = local.groupBy("address", "part").agg(F.max("lot").alias("l"), F.max("use").alias("u")) \
        .select("address", "part", F.max("l").over(_earlier_parts()).alias("lot_0"), F.max("u").over(_earlier_parts()).alias("use_0"))
    matched = local.join(carried, ["address", "part"]) \
        .select("address", "start", F.coalesce("lot", "lot_0").alias("lot"), F.coalesce("use", "use_0").alias("use")) \
        .where("lot IS NOT NULL").select("address", F.col("lot.height").alias("received_height"), F.nullif(F.col("use.height"), F.lit(NEVER)).alias("spent_height"),
                (F.least("lot.end", "use.end") - F.col("start")).alias("amount"))
    short = spent.select("address", F.lit(None).cast("long").alias("received_height"), F.col("block_height").alias("spent_height"),
                         F.col("missing").alias("amount"))
    return matched.unionByName(short).where("amount > 0")
