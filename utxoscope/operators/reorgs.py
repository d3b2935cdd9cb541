"""What a chain reorganisation undoes, given documents of rival chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.functions.amounts import to_satoshi
from utxoscope.operators.blocks import is_coinbase, malformed_reason


def rival_transactions(docs: DataFrame) -> DataFrame:
    """(block_height, tx_id, amount, is_coinbase, spends, wins) of every valid
    transaction. At each height the documents with the greatest hash win. Only these
    few columns are compared, never whole documents."""
    best = docs.groupBy("height").agg(F.max("hash").alias("best"))
    t = F.col("t")
    spends = F.transform(F.filter(t["vin"], lambda i: i["txid"].isNotNull()),
                         lambda i: F.struct(i["txid"].alias("prev_tx_id"), F.coalesce(i["vout"], F.lit(0).cast("long")).alias("prev_n")))
    amount = F.aggregate(t["vout"], F.lit(0).cast("long"), lambda s, o: s + to_satoshi(o["value"]))
    return docs.where("height IS NOT NULL").select("height", "hash", F.explode("tx").alias("t")).where(malformed_reason(t).isNull()) \
        .select("height", "hash", t["txid"].alias("tx_id"), amount.alias("amount"), is_coinbase(t).alias("is_coinbase"),
                spends.alias("spends")) \
        .join(best, "height") \
        .select(F.col("height").alias("block_height"), "tx_id", "amount", "is_coinbase", "spends",
                F.col("hash").eqNullSafe(F.col("best")).alias("wins"))


def reorg_losses(transactions: DataFrame) -> DataFrame:
    """Transactions that only losing documents hold, one row per height and id, with the
    smallest id of a winning transaction that spends the same money. Without one the
    payment can still be mined."""
    winning = transactions.where("wins")
    lost = transactions.where("NOT wins").join(winning.select("tx_id").distinct(), "tx_id", "left_anti")
    outpoint = ["prev_tx_id", "prev_n"]
    taken = winning.select(F.col("tx_id").alias("conflict"), F.inline("spends"))
    conflicts = lost.select("block_height", "tx_id", F.inline("spends")).distinct().join(taken, outpoint) \
        .groupBy("block_height", "tx_id").agg(F.min("conflict").alias("conflict_tx_id"))
    return lost.groupBy("block_height", "tx_id").agg(F.max("amount").alias("amount"), F.bool_or("is_coinbase").alias("is_coinbase")) \
        .join(conflicts, ["block_height", "tx_id"], "left")
