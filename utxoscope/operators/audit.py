"""Audits: repeated transaction ids, block linkage, index disagreements."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DUPLICATE_SCHEMA = T.StructType([
    T.StructField("txid", T.StringType()),
    T.StructField("first_height", T.LongType()),
    T.StructField("duplicate_height", T.LongType()),
])


def txid_occurrences(elements: DataFrame) -> DataFrame:
    """Every transaction element with a txid, valid or not: (txid, height)."""
    return elements.where(F.col("t.txid").isNotNull()).select(
        F.col("t.txid").alias("txid"), F.col("block_height").alias("height"))


def _horizon_fold(horizon: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("height")
        rows = []
        first = None
        for h, c in zip(pdf["height"].astype(int), pdf["c"].astype(int)):
            for _ in range(c):
                if first is not None and h <= math.ceil(first / horizon) * horizon + horizon:
                    rows.append((first, h))
                else:
                    first = h
        txid = pdf["txid"].iloc[0]
        if not rows:
            return pd.DataFrame({"txid": pd.Series([], dtype=object),
                                 "first_height": pd.Series([], dtype="int64"),
                                 "duplicate_height": pd.Series([], dtype="int64")})
        return pd.DataFrame({"txid": pd.Series([txid] * len(rows), dtype=object),
                             "first_height": pd.Series([r[0] for r in rows], dtype="int64"),
                             "duplicate_height": pd.Series([r[1] for r in rows], dtype="int64")})
    return fold


def duplicate_txids(occurrences: DataFrame, horizon: int | None = None) -> DataFrame:
    """One row per repeat of a txid after its first (lowest) occurrence.

    Occurrences are counted per (txid, height) first, so even an id that
    repeats very often is aggregated map-side and never gathered into one
    task; the repeats are then expanded from the counts. With ``horizon``
    (the memory of a scanner that evicts ids every ``horizon`` blocks), an
    id is matched only up to ceil(f / horizon) * horizon + horizon from its
    first height f, and a later repeat becomes a new first.
    """
    per_height = occurrences.groupBy("txid", "height").agg(F.count("*").alias("c"))
    per_id = per_height.groupBy("txid").agg(F.min("height").alias("first_height"),
                                           F.sum("c").alias("n"))
    repeated = per_height.join(per_id.where("n > 1"), "txid")
    if horizon is None:
        reps = F.when(F.col("height") == F.col("first_height"), F.col("c") - 1).otherwise(F.col("c"))
        return (repeated.where(reps > 0)
                .select("txid", "first_height", F.col("height").alias("duplicate_height"),
                        F.explode(F.array_repeat(F.lit(1), reps.cast("int"))).alias("_one"))
                .drop("_one"))
    return repeated.select("txid", "height", "c").groupBy("txid").applyInPandas(
        _horizon_fold(horizon), DUPLICATE_SCHEMA)


def chain_continuity(blocks: DataFrame) -> DataFrame:
    """Blocks whose previous hash does not match the block one height below
    (or is NULL); blocks whose predecessor is absent are not reported."""
    prev = blocks.select((F.col("height") + 1).alias("height"), F.col("hash").alias("expected"))
    return (blocks.select("height", "previousblockhash").join(prev, "height")
            .where(F.col("previousblockhash").isNull() | (F.col("previousblockhash") != F.col("expected")))
            .select("height", "previousblockhash", "expected"))


def index_block_mismatches(index: DataFrame, block_outputs: DataFrame) -> DataFrame:
    j = index.select("tx_id", "n", F.col("value").alias("index_value"),
                     F.col("address").alias("index_address")) \
        .join(block_outputs.select("tx_id", "n", F.col("amount").alias("block_value"),
                                   F.col("address").alias("block_address")), ["tx_id", "n"])
    differ = ~F.col("index_value").eqNullSafe(F.col("block_value")) | \
        ~F.col("index_address").eqNullSafe(F.col("block_address"))
    return j.where(differ).select("tx_id", "n", "index_value", "block_value",
                                  "index_address", "block_address")


def negative_fee_transactions(records: DataFrame) -> DataFrame:
    fee = F.when(F.col("is_coinbase"), F.lit(0)).otherwise(F.col("in_total_amount") - F.col("out_total_amount"))
    return records.where(fee < 0).select(
        "block_height", "tx_id", fee.cast("long").alias("fee_amount"),
        F.size(F.filter("vins", lambda x: x.getField("address").startswith("unknown-")))
        .cast("long").alias("unknown_legs"))


def differing_deliveries(block_docs: DataFrame) -> DataFrame:
    """Heights delivered with documents that differ (not exact repeats): one
    row per distinct document at such a height, with its header, transaction
    count, number of identical copies, and whether it ranks first by the
    order ``scan_blocks`` keeps (greatest hash, then previous hash, time and
    nonce; documents equal in all four all rank first).

    Only heights delivered more than once are fingerprinted, so the full
    document is serialised and hashed for a small share of the rows."""
    repeated = block_docs.groupBy("height").count().where(F.col("count") > 1).select("height")
    docs = block_docs.join(repeated, "height", "left_semi")
    fp = F.sha2(F.to_json(F.struct(*[F.col(c) for c in block_docs.columns])), 256)
    distinct_docs = docs.groupBy("height", "hash", "previousblockhash", "time", "nonce",
                                 F.coalesce(F.size("tx"), F.lit(0)).cast("long").alias("tx_count"),
                                 fp.alias("fingerprint")) \
        .agg(F.count("*").alias("copies"))
    per_height = Window.partitionBy("height")
    order = Window.partitionBy("height").orderBy(
        F.col("hash").desc_nulls_last(), F.col("previousblockhash").desc_nulls_last(),
        F.col("time").desc_nulls_last(), F.col("nonce").desc_nulls_last())
    return (distinct_docs.withColumn("_docs", F.count("*").over(per_height))
            .where(F.col("_docs") > 1)
            .withColumn("kept", F.rank().over(order) == 1)
            .select("height", "hash", "previousblockhash", "time", "nonce", "tx_count", "copies",
                    "kept"))


def unbalanced_addresses(index: DataFrame, outputs: DataFrame, legs: DataFrame, utxo: DataFrame) -> DataFrame:
    """Addresses whose books do not close: what they held before the first block, plus
    receipts, minus spending, differs from their unspent outputs. The three sources are
    summed in one pass, so every address is shuffled once."""
    before = index.join(outputs.select("tx_id", "n").distinct(), ["tx_id", "n"], "left_anti")
    entries = before.select("address", F.lit("opening").alias("entry"), F.col("value").alias("amount")) \
        .unionByName(legs.select("address", F.when(F.col("side") == "out", "received").otherwise("sent").alias("entry"), "amount")) \
        .unionByName(utxo.select("address", F.lit("closing").alias("entry"), "amount"))
    sums = entries.groupBy("address").agg(*[
        F.coalesce(F.sum(F.when(F.col("entry") == e, F.col("amount"))), F.lit(0)).cast("long").alias(e)
        for e in ("opening", "received", "sent", "closing")])
    return sums.withColumn("difference", F.expr("opening + received - sent - closing")).where("difference != 0")
