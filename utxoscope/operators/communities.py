"""Communities of addresses that trade mostly among themselves.

The modularity of a division is raised by the Louvain method, made parallel: in every
round each node looks for the neighbouring community that gains most from it, and a
changing half of the nodes moves there, so that neighbours do not just swap places. When
few nodes move, communities become the nodes of a smaller graph and the search starts
again. A community that has come apart on the way is split at the end.

Addresses are numbered first. A round joins the edges of the nodes whose turn it is
with the labels of their other ends and sums them by node and community before it
compares; nothing is gathered per node, however many neighbours it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.operators.clusters import connected_components
from utxoscope.operators.iterative import numbered, stored


def undirected(payments: DataFrame) -> DataFrame:
    """(u, v, w) in both directions from (src, dst, w), self-loops left out."""
    back = payments.select(F.col("src").alias("u"), F.col("dst").alias("v"), "w") \
        .unionByName(payments.select(F.col("dst").alias("u"), F.col("src").alias("v"), "w"))
    return back.where("u != v").groupBy("u", "v").agg(F.sum("w").alias("w"))


def _settled(links: DataFrame, nodes: DataFrame, total: float, still: float, max_rounds: int) -> DataFrame:
    """(node, k, community) after moving single nodes until under ``still`` of them move.
    ``nodes`` holds (node, k), the weight of all links of each."""
    labels = nodes.withColumn("community", F.col("node"))
    for number in range(max_rounds):
        def turn(node: str) -> Column:
            return F.pmod(F.xxhash64(node, F.lit(number)), F.lit(2)) == 0

        weight = labels.groupBy("community").agg(F.sum("k").alias("all"))
        ends = stored(labels.join(weight, "community").select("node", "k", "community", "all"))
        movable = ends.where(turn("node"))
        # the own community is an option even without a link to it
        options = links.where(turn("u")).join(ends.select(F.col("node").alias("v"), "community", "all"), "v") \
            .select(F.col("u").alias("node"), "community", "all", "w") \
            .unionByName(movable.select("node", "community", "all", F.lit(0.0).alias("w"))) \
            .groupBy("node", "community").agg(F.sum("w").alias("w"), F.max("all").alias("all"))
        own = F.col("community") == F.col("old")
        gain = F.col("w") - F.col("k") * (F.col("all") - F.when(own, F.col("k")).otherwise(0.0)) / total
        best = options.join(movable.select("node", "k", F.col("community").alias("old")), "node") \
            .groupBy("node").agg(F.max(F.struct(gain.alias("gain"), own.alias("own"), "community")).alias("best"))
        moved = stored(labels.join(best, "node", "left").select(
            "node", "k", F.coalesce("best.community", "community").alias("community"),
            F.coalesce(~F.col("best.own"), F.lit(False)).alias("moves")))
        labels = moved.drop("moves")
        counts = moved.agg(F.count_if("moves").alias("moves"), F.count("*").alias("n")).first()
        if number and counts["moves"] <= still * counts["n"]:
            break
    return labels


def communities(payments: DataFrame, still: float = 0.01, max_rounds: int = 20, max_levels: int = 20) -> DataFrame:
    """(address, community, size) for every node of the payment graph (src, dst, w).
    A community is named by its smallest address and connected within itself."""
    addresses, payments = numbered(payments.where("src != dst"))
    edges = stored(undirected(payments))
    members = stored(edges.groupBy("u").agg(F.sum("w").alias("k")).withColumnRenamed("u", "node"))
    found = members.select(F.col("node").alias("address"), F.col("node").alias("community"))
    total = members.agg(F.sum("k")).first()[0] or 0.0
    links = edges
    for _ in range(max_levels if total else 0):
        labels = _settled(links, members, total, still, max_rounds)
        merged = labels.groupBy("community").agg(F.sum("k").alias("k"), F.count("*").alias("n"))
        renamed = labels.select(F.col("node").alias("old"), F.col("community").alias("new"))
        found = stored(found.join(renamed, F.col("community") == F.col("old")).select("address", F.col("new").alias("community")))
        if merged.where("n > 1").isEmpty():
            break
        members = stored(merged.select(F.col("community").alias("node"), "k"))
        links = stored(
            links.join(renamed.withColumnRenamed("old", "u"), "u").select(F.col("new").alias("a"), "v", "w")
            .join(renamed.withColumnRenamed("old", "v"), "v").select("a", F.col("new").alias("b"), "w")
            .where("a != b").groupBy(F.col("a").alias("u"), F.col("b").alias("v")).agg(F.sum("w").alias("w")))
    # numbers follow the order of addresses, so the smallest number names the smallest address
    divided = stored(_connected(edges, found))
    names = addresses.select(F.col("node").alias("community"), F.col("address").alias("name"))
    return divided.join(names, "community").join(addresses.withColumnRenamed("address", "text"), F.col("address") == F.col("node")) \
        .select(F.col("text").alias("address"), F.col("name").alias("community"), "size")


def _connected(edges: DataFrame, found: DataFrame) -> DataFrame:
    inside = edges.where("u > v").join(found.select(F.col("address").alias("u"), F.col("community").alias("c")), "u") \
        .join(found.select(F.col("address").alias("v"), F.col("community").alias("d")), "v").where("c = d")
    parts = connected_components(inside.select(F.col("u").alias("a"), F.col("v").alias("b"))).withColumnRenamed("node", "address")
    named = stored(found.select("address").join(parts, "address", "left")
                        .select("address", F.coalesce("component", "address").alias("community")))
    return named.join(named.groupBy("community").agg(F.count("*").alias("size")), "community").select("address", "community", "size")
