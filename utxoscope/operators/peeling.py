"""Peel chains: money passed on through many transactions, each paying out a part.

A link spends one output and creates two: the larger is the rest, the other a payment.
The link that spends the rest comes next. Chains are followed by doubling: in every
round a link takes over all that the link it points back to has gathered, so a chain of
a million links needs twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.amounts import to_satoshi
from utxoscope.operators.blocks import is_coinbase
from utxoscope.operators.iterative import stored


def peel_links(kept: DataFrame) -> DataFrame:
    """(tx_id, height, prev_tx_id, prev_n, rest_n, rest, paid) of every link among the
    transaction elements ``kept``. An id counts where it occurs first."""
    t = F.col("t")
    outputs = F.filter(F.transform(t["vout"], lambda o: F.struct(o["n"].alias("n"), to_satoshi(o["value"]).alias("amount"))),
                       lambda o: o["amount"] > 0)
    link = F.when(~is_coinbase(t) & (F.size(t["vin"]) == 1) & (F.size(outputs) == 2),
                  F.struct(t["vin"][0]["txid"].alias("prev_tx_id"), F.coalesce(t["vin"][0]["vout"], F.lit(0)).alias("prev_n"),
                           outputs.alias("outputs")))
    first, second = F.col("link.outputs")[0], F.col("link.outputs")[1]
    larger = F.when(second["amount"] > first["amount"], second).otherwise(first)
    return kept.select(t["txid"].alias("tx_id"), "block_height", "pos", link.alias("link")) \
        .groupBy("tx_id").agg(F.min("block_height").alias("height"), F.min_by("link", F.struct("block_height", "pos")).alias("link")) \
        .where("link IS NOT NULL") \
        .select("tx_id", "height", "link.prev_tx_id", "link.prev_n", larger["n"].alias("rest_n"), larger["amount"].alias("rest"),
                F.least(first["amount"], second["amount"]).alias("paid"))


def peel_chains(links: DataFrame, min_links: int = 2) -> DataFrame:
    """One row per chain of at least ``min_links`` links. Links in a circle have no first
    one and give no row."""
    links = stored(links)
    spends = links.select(F.col("prev_tx_id").alias("back"), F.col("prev_n").alias("rest_n"), F.struct("height", "tx_id").alias("next"))
    follows = stored(links.select(F.col("tx_id").alias("back"), "rest_n").join(spends, ["back", "rest_n"])
                     .groupBy("back").agg(F.min("next").alias("next")).select("back", F.col("next.tx_id").alias("tx_id")))
    last = links.join(follows.select(F.col("back").alias("tx_id")), "tx_id", "left_anti") \
        .select(F.col("tx_id").alias("last_tx_id"), F.col("height").alias("last_height"), "rest")
    # back: the link before all that this one has gathered, null once that begins the chain
    gathered = stored(links.join(follows, "tx_id", "left").select("tx_id", "back", F.col("tx_id").alias("first_tx_id"),
                                                                 F.col("height").alias("first_height"), F.lit(1).cast("long").alias("links"), "paid"))
    left = gathered.where("back IS NOT NULL").count()
    while left:
        earlier = gathered.select(F.col("tx_id").alias("back"), F.struct("back", "first_tx_id", "first_height", "links", "paid").alias("e"))
        joined = gathered.where("back IS NOT NULL").join(earlier, "back").select(
            "tx_id", "e.back", "e.first_tx_id", "e.first_height", (F.col("links") + F.col("e.links")).alias("links"),
            (F.col("paid") + F.col("e.paid")).alias("paid"))
        gathered = stored(gathered.where("back IS NULL").unionByName(joined))
        before, left = left, gathered.where("back IS NOT NULL").count()
        if left == before:  # every chain ends some link's search in every round, so only circles are left
            break
    return gathered.where((F.col("links") >= min_links) & F.col("back").isNull()).join(last, F.col("tx_id") == F.col("last_tx_id")) \
        .select("first_tx_id", "last_tx_id", "first_height", "last_height", "links", F.col("paid").alias("paid_out"), "rest")
