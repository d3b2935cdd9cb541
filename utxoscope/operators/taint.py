"""Tracing money from watched addresses through all later transactions.

An output paid to a watched address is wholly tainted. Any other output carries the
share of its transaction: the mean share of the inputs, weighted by amount. These rules
form a linear system over the spending graph, whose least solution is reached by passing
on, in every round, only what the round before added. Money that moves in a circle comes
back smaller each time, until what comes back is below the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.operators.iterative import cut_lineage


def spending_flows(resolved: DataFrame, transactions: DataFrame, watched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tx_id, share): what watched inputs give each transaction by themselves; and
    (src, tx_id, weight): which part of a transaction's input comes from which other
    transaction. Only an id's transaction at its lowest height counts."""
    first = transactions.where("NOT is_coinbase").join(
        transactions.groupBy("tx_id").agg(F.min("block_height").alias("block_height")), ["tx_id", "block_height"], "left_semi") \
        .select("tx_id", "block_height")
    inputs = resolved.join(first, ["tx_id", "block_height"], "left_semi") \
        .join(watched.select("address", F.lit(True).alias("watched")).distinct(), "address", "left")
    source = F.when(F.col("resolved_from") == "unknown", None).when(F.col("watched"), "").otherwise(F.col("prev_tx_id"))
    parts = cut_lineage(inputs.groupBy("tx_id", source.alias("src")).agg(F.sum("amount").alias("amount")))
    totals = parts.groupBy("tx_id").agg(F.sum("amount").alias("total")).where("total > 0")
    weighted = parts.where("src IS NOT NULL AND amount > 0").join(totals, "tx_id") \
        .select("src", "tx_id", (F.col("amount") / F.col("total")).alias("weight"))
    return weighted.where("src = ''").select("tx_id", F.col("weight").alias("share")), weighted.where("src != ''")


def transaction_shares(own: DataFrame, flows: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """(tx_id, share) of every transaction that taint reaches. The number of rounds is
    that of the longest path it takes; each works on the transactions reached anew, and
    on those that gain more than ``tolerance``."""
    flows = cut_lineage(flows)
    shares = gained = cut_lineage(own)
    while True:
        passed = gained.withColumnRenamed("tx_id", "src").join(flows, "src").groupBy("tx_id") \
            .agg(F.sum(F.col("share") * F.col("weight")).alias("more"))
        step = shares.join(passed, "tx_id", "full")
        grown = cut_lineage(step.select("tx_id", (F.coalesce("share", F.lit(0.0)) + F.coalesce("more", F.lit(0.0))).alias("share"), "more",
                                        (F.col("share").isNull() | (F.col("more") > tolerance)).alias("passes")))
        shares = grown.select("tx_id", "share")
        gained = grown.where("passes AND more > 0").select("tx_id", F.col("more").alias("share"))
        if gained.isEmpty():
            return shares


def tainted_outputs(utxo: DataFrame, shares: DataFrame, watched: DataFrame) -> DataFrame:
    """Unspent outputs that hold traced money, with their share and amount of it."""
    known = watched.select("address", F.lit(1.0).alias("own")).distinct()
    mixed = F.when(F.col("share") > 1, 1.0).otherwise(F.col("share"))  # sums of parts may end just above one
    share = F.coalesce("own", mixed)
    return utxo.select("tx_id", "n", "address", "amount").join(known, "address", "left").join(shares, "tx_id", "left") \
        .select("tx_id", "n", "address", "amount", share.alias("share"), (share * F.col("amount")).alias("tainted")).where("share > 0")
