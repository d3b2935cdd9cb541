"""Following money forward from seed addresses over the flow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utxoscope.operators.iterative import stored


def _in_sets(seeds: DataFrame) -> DataFrame:
    """(seed, set, bit): up to 64 seeds share a set, each as one bit of a long."""
    one = seeds.select(F.col("address").alias("seed")).distinct()
    buckets = one.count() // 4096 + 1
    w = Window.partitionBy("bucket").orderBy("seed")
    return stored(one.withColumn("bucket", F.pmod(F.xxhash64("seed"), F.lit(buckets))).withColumn("n", F.row_number().over(w) - 1)
                  .select("seed", (F.col("bucket") * (1 << 32) + F.floor(F.col("n") / 64)).alias("set"), (F.col("n") % 64).alias("bit")))


def _first_arrivals(arrivals: DataFrame, *order: str) -> DataFrame:
    """Leaves each seed only in the first row, by ``order``, of its set and node."""
    before = Window.partitionBy("set", "node").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.bit_or("seeds").over(before), F.lit(0).cast("long"))
    return arrivals.withColumn("seeds", F.col("seeds").bitwiseAND(F.bitwise_not(seen))).where("seeds != 0")


def downstream_reach(seeds: DataFrame, records: DataFrame, max_hops: int = 3) -> DataFrame:
    """Per (seed, address) reached within ``max_hops``: the fewest hops and,
    among walks of that length, the lowest reach height. Money that leaves u
    for v at height h extends a walk that reached u at height r when h >= r
    (seeds start with no limit).

    A hop goes from the address to the transactions it pays into, then to
    their receivers, so work grows with the legs of a transaction and never
    with the pairs of its senders and receivers. Seeds travel in sets of 64: a
    busy address that all of them reach passes each transaction once, not once
    per seed. Each level is stored."""
    legs = stored(records.where((F.size("vins") > 0) & (F.size("vouts") > 0))
                  .select(F.monotonically_increasing_id().alias("tx"), "block_height",
                          F.col("vins.address").alias("ins"), F.col("vouts.address").alias("outs")))
    senders = legs.select("tx", "block_height", F.explode("ins").alias("node"))
    receivers = legs.select("tx", F.explode("outs").alias("node"))
    named = _in_sets(seeds)
    frontier = named.select("set", F.col("seed").alias("node"), F.lit(None).cast("long").alias("height"),
                            F.expr("shiftleft(1L, bit)").alias("seeds"))
    levels = []
    for hop in range(1, max_hops + 1):
        # at most 64 steps per set and node
        steps = frontier.groupBy("set", "node").agg(F.collect_list(F.struct("height", "seeds")).alias("steps"))
        there = F.aggregate("steps", F.lit(0).cast("long"), lambda s, x: s.bitwiseOR(
            F.when(x["height"].isNull() | (F.col("block_height") >= x["height"]), x["seeds"]).otherwise(F.lit(0).cast("long"))))
        paid = steps.join(senders, "node").select("set", "tx", "block_height", there.alias("seeds")).where("seeds != 0") \
            .groupBy("set", "tx", "block_height").agg(F.bit_or("seeds").alias("seeds"))
        arrivals = paid.join(receivers, "tx").groupBy("set", "node", F.col("block_height").alias("height")) \
            .agg(F.bit_or("seeds").alias("seeds"))
        frontier = stored(_first_arrivals(arrivals, "height"))
        levels.append(frontier.withColumn("hops", F.lit(hop).cast("long")))
    reached = levels[0]
    for level in levels[1:]:
        reached = reached.unionByName(level)
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("seeds", i) == 1)
    return _first_arrivals(reached, "hops", "height").withColumn("bit", F.explode(bits)).join(named, ["set", "bit"]) \
        .select("seed", F.col("node").alias("address"), "hops", F.col("height").alias("reach_height"))
