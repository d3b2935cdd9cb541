"""Address clustering by the common-input relation.

Addresses spent together in one transaction are linked. Linking every
input to the transaction's smallest input address (a star) gives the same
connected components as linking all pairs, with one edge per input instead
of one per pair. Components are found with the alternating large-star /
small-star rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): each round is two aggregations and two joins, and the
number of rounds grows with the logarithm of the component size. Every round
is checkpointed. A hot address with many neighbours makes a skewed join
partition, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.operators.iterative import cut_lineage
from utxoscope.operators.ledger import month_of


def common_input_links(records: DataFrame, exclude_prefix: str = "unknown-") -> DataFrame:
    """Star edges (a, b) with a > b: each input address of a non-coinbase
    record to the smallest input address of that record."""
    addrs = F.filter(F.col("vins.address"), lambda a: a.isNotNull() & ~a.startswith(exclude_prefix))
    stars = records.where(~F.col("is_coinbase")).select(addrs.alias("a")) \
        .where(F.size("a") > 1).select(F.array_min("a").alias("b"), F.explode("a").alias("a"))
    return stars.where(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    nbr = edges.select(F.col("a").alias("u"), F.col("b").alias("v")) \
        .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return nbr.join(m, "u").where(F.col("v") > F.col("u")) \
        .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    m = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(m, "a").where(F.col("b") != F.col("m")) \
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(m.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node points to at most one centre and no centre points
    anywhere. Edges always run from the larger node to the smaller, so each
    star's centre is its smallest node, and large-star and small-star both
    leave such a forest as it is: it is the fixed point, reached without a
    further round to compare against."""
    two_parents = edges.groupBy("a").count().where(F.col("count") > 1).limit(1).count()
    if two_parents:
        return False
    centres = edges.select(F.col("b").alias("a")).distinct()
    return centres.join(edges.select("a"), "a", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), a != b; the
    component id is its smallest node."""
    e = cut_lineage(edges.select("a", "b"))
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    centers = e.select(F.col("b").alias("node"), F.col("b").alias("component"))
    members = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(centers).groupBy("node").agg(F.min("component").alias("component"))


def cluster_labels(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """One row per address with its cluster (smallest address of its
    component); an address never spent with another is its own cluster."""
    comp = connected_components(links)
    return addresses.join(comp.withColumnRenamed("node", "address"), "address", "left") \
        .select("address", F.coalesce("component", "address").alias("cluster_id"))


def address_clusters(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """One row per address: its cluster and the cluster's size."""
    return cluster_sizes(cluster_labels(addresses, links))


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    """Adds each cluster's address count to (address, cluster_id) rows. The
    counts combine map-side; joining them back on a hot cluster is a skewed
    join that adaptive execution splits."""
    sizes = labelled.groupBy("cluster_id").agg(F.count("*").alias("size"))
    return labelled.join(sizes, "cluster_id").select("address", "cluster_id", "size")


def cluster_flows(records: DataFrame, clusters: DataFrame, exclude_prefix: str = "unknown-") -> DataFrame:
    """Value moved between clusters per month of block time.

    All known input addresses of a non-coinbase record lie in one cluster (the
    clusters are built from exactly that relation), so the record's sending
    cluster is the cluster of its smallest known input address; it is NULL
    when every input is unknown. Each output leg then moves its amount from
    that cluster to the receiving address's cluster; change back to the
    sender shows as a flow from a cluster to itself. Output legs are summed
    per (record, sender, receiving address) before the join with the clusters,
    which adaptive execution splits where one address receives a large share.
    """
    known = F.filter(F.col("vins.address"), lambda a: a.isNotNull() & ~a.startswith(exclude_prefix))
    cid = clusters.select("address", "cluster_id")
    tx = records.where(~F.col("is_coinbase")).select(
        "block_height", "tx_id", month_of(F.timestamp_seconds("timestamp")).alias("month"),
        F.array_min(known).alias("sender"), "vouts")
    tx = tx.join(cid.withColumnRenamed("address", "sender"), "sender", "left") \
        .withColumnRenamed("cluster_id", "src_cluster")
    out_legs = F.transform("vouts", lambda x: F.struct(x.getField("address").alias("address"),
                                                       x.getField("amount").alias("amount")))
    legs = tx.select("block_height", "tx_id", "month", "src_cluster", F.inline(out_legs)) \
        .groupBy("block_height", "tx_id", "month", "src_cluster", "address") \
        .agg(F.sum("amount").alias("amount"))
    per_tx = legs.join(cid, "address", "left") \
        .groupBy("block_height", "tx_id", "month", "src_cluster",
                 F.coalesce("cluster_id", "address").alias("dst_cluster")) \
        .agg(F.sum("amount").alias("amount"))
    return per_tx.groupBy("month", "src_cluster", "dst_cluster").agg(
        F.sum("amount").cast("long").alias("amount"), F.count("*").alias("tx_count"))
