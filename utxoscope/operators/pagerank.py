"""Weighted PageRank over the address-to-address payment graph."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.operators.iterative import numbered, stored


def payment_graph(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs without self-loops, weighted by the sum of
    amount over the pair's edges."""
    return edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst") \
        .agg(F.sum("amount").cast("double").alias("w"))


def pagerank(graph: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 1000, partitions: int | None = None) -> DataFrame:
    """Ranks summing to 1: teleport (1 - damping) / N, transitions in
    proportion to weight, dangling mass (nodes with no positive out-weight)
    spread evenly. Iterates until no rank changes by more than ``tol``, and
    raises if ``max_iter`` rounds do not suffice.

    Addresses are numbered first. The normalised edges, the large side, are
    cached keyed by (source, block). Most sources have one block; one with more
    than a partition's share of the edges has several, so that the edges of an
    address sending a third of all payments lie in many partitions. A routing
    table names the blocks of each source; a round sends the ranks along it to
    the edges, which never move. Partial sums per destination are the only
    other large shuffle. Each round's ranks are stored, so lineage stays one
    round deep; a lost cached edge block is rebuilt from the stored edges.
    """
    spark = graph.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    addresses, graph = numbered(graph)
    out_w = graph.groupBy("src").agg(F.sum("w").alias("total_w"), F.count_if(F.col("w") > 0).alias("n")).where(F.col("total_w") > 0)
    share = max(1.0, graph.count() / p)
    weighted = stored(graph.join(out_w, "src").where(F.col("w") > 0).select(
        "src", F.pmod(F.xxhash64("dst"), F.ceil(F.col("n") / share)).alias("block"), "dst", (F.col("w") / F.col("total_w")).alias("p")))
    senders = out_w.select(F.col("src").alias("node"), F.lit(False).alias("d"))
    nodes = stored(addresses.select("node").join(senders, "node", "left")
                   .select("node", F.coalesce("d", F.lit(True)).alias("dangling")))
    stats = nodes.agg(F.count("*").alias("n"), F.count_if("dangling").alias("d")).first()
    n = stats["n"]
    if n == 0:
        return addresses.select("address", F.lit(0.0).alias("rank"))
    edges = weighted.repartition(p, "src", "block").sortWithinPartitions("src", "block") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    routes = weighted.select("src", "block").distinct().repartition(p, "src").sortWithinPartitions("src") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    # counting fills the caches, so rounds are planned on their known partitioning
    edges.count()
    routes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = 1.0 * stats["d"] / n
    for _ in range(max_iter):
        sent = routes.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        contrib = edges.join(sent, ["src", "block"]).groupBy(F.col("dst").alias("node")) \
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = stored(
            ranks.withColumnRenamed("rank", "old").join(contrib, "node", "left")
            .select("node", "dangling", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm")).first()
        ranks = new.drop("old")
        dangling_mass = float(stats["dm"] or 0.0)
        if stats["delta"] is None or stats["delta"] <= tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} rounds")
    edges.unpersist()
    routes.unpersist()
    return addresses.join(ranks, "node").select("address", "rank")
