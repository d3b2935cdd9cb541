"""Per-address legs and the enriched transaction record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.schemas import ENRICHED_COLUMNS


def address_legs(resolved: DataFrame, outputs: DataFrame) -> DataFrame:
    """Sum per (block_height, tx_id, side, address); zero sums are dropped.
    Grouping includes the transaction, so a hot address never makes a hot
    group. All legs of a transaction are brought together here, so summing
    them up per transaction needs no further shuffle."""
    ins = resolved.select("block_height", "tx_id", F.lit("in").alias("side"), "address", "amount", "pos")
    outs = outputs.select("block_height", "tx_id", F.lit("out").alias("side"), "address", "amount", "pos")
    return (ins.unionByName(outs).repartition("block_height", "tx_id")
            .groupBy("block_height", "tx_id", "side", "address")
            .agg(F.sum("amount").cast("long").alias("amount"), F.min("pos").alias("first_pos"))
            .where(F.col("amount") != 0))


def _ordered(side: str, value):
    items = F.collect_list(F.when(F.col("side") == side,
                                  F.struct(F.col("first_pos").alias("p"), value.alias("v"))))
    return F.transform(F.array_sort(items), lambda x: x.getField("v"))


def leg_summary(legs: DataFrame) -> DataFrame:
    """Per transaction: totals and ordered leg arrays for both sides."""
    leg = F.struct(F.col("address"), F.col("amount"), F.col("tx_id"))
    return legs.groupBy("block_height", "tx_id").agg(
        F.sum(F.when(F.col("side") == "in", F.col("amount"))).cast("long").alias("in_total"),
        F.sum(F.when(F.col("side") == "out", F.col("amount"))).cast("long").alias("out_total"),
        _ordered("in", leg).alias("vins"),
        _ordered("out", leg).alias("vouts"))


def transaction_totals(transactions: DataFrame, legs: DataFrame) -> DataFrame:
    s = leg_summary(legs)
    empty = F.array().cast("array<string>")
    return transactions.select("block_height", "tx_id").join(s, ["block_height", "tx_id"], "left").select(
        "block_height", "tx_id",
        F.coalesce("in_total", F.lit(0).cast("long")).alias("in_total"),
        F.coalesce("out_total", F.lit(0).cast("long")).alias("out_total"),
        F.coalesce(F.transform("vins", lambda x: x.getField("address")), empty).alias("in_addresses"),
        F.coalesce(F.transform("vouts", lambda x: x.getField("address")), empty).alias("out_addresses"))


def enrich_transactions(transactions: DataFrame, legs: DataFrame) -> DataFrame:
    """The enriched record. ``transactions`` carries block_height, tx_id,
    tx_index, is_coinbase, block_time (epoch seconds), size, vsize, weight."""
    s = leg_summary(legs)
    empty = F.array().cast("array<struct<address:string,amount:bigint,tx_id:string>>")
    j = transactions.join(s, ["block_height", "tx_id"], "left")
    return j.select(
        "tx_id", "tx_index", F.col("block_time").alias("timestamp"), "block_height", "is_coinbase",
        F.coalesce("in_total", F.lit(0).cast("long")).alias("in_total_amount"),
        F.coalesce("out_total", F.lit(0).cast("long")).alias("out_total_amount"),
        F.coalesce("vins", empty).alias("vins"),
        F.coalesce("vouts", empty).alias("vouts"),
        "size", "vsize", "weight").select(*ENRICHED_COLUMNS)
