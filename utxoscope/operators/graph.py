"""The money-flow graph: transaction and address vertices, SENT edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def address_flow_edges(records: DataFrame, spread_partitions: int | None = None) -> DataFrame:
    """Every input leg x every output leg of a record, carrying the output's
    full amount and the height; self-loops stay and equal edges merge.

    The product is the result itself. Input legs are exploded first and
    repartitioned (``spread_partitions``) so that one transaction with many
    inputs and outputs spreads over tasks before the second explode.
    """
    both = records.where((F.size("vins") > 0) & (F.size("vouts") > 0))
    senders = both.select("block_height", "tx_id", F.explode("vins").alias("i"), "vouts")
    if spread_partitions:
        senders = senders.repartition(spread_partitions, "block_height", "tx_id", "i.address")
    return (senders.select("block_height", F.col("i.address").alias("src"), F.explode("vouts").alias("o"))
            .select("src", F.col("o.address").alias("dst"), F.col("o.amount").alias("amount"),
                    "block_height")
            .distinct())


def transfer_edges(records: DataFrame, one_sided: bool = False) -> DataFrame:
    """address -> transaction ('address_tx') and transaction -> address
    ('tx_address') edges with leg amounts; by default only for records with
    both sides non-empty."""
    df = records if one_sided else records.where((F.size("vins") > 0) & (F.size("vouts") > 0))
    # equal edges share their transaction, so its legs travel together, without its id on each
    sides = [F.transform(side, lambda leg: F.struct(leg["address"].alias("address"), leg["amount"].alias("amount"))).alias(side)
             for side in ("vins", "vouts")]
    df = df.select("tx_id", *sides).repartition("tx_id")

    def of_kind(side, kind):
        return F.transform(side, lambda leg: F.struct(F.lit(kind).alias("kind"), leg["address"].alias("address"), leg["amount"].alias("amount")))

    legs = df.select("tx_id", F.inline(F.concat(of_kind("vins", "address_tx"), of_kind("vouts", "tx_address")))).distinct()
    paying = F.col("kind") == "address_tx"
    return legs.select("kind", F.when(paying, F.col("address")).otherwise(F.col("tx_id")).alias("src"),
                       F.when(paying, F.col("tx_id")).otherwise(F.col("address")).alias("dst"), "amount")


def transaction_vertices(records: DataFrame) -> DataFrame:
    """One vertex per tx_id with the properties of its lowest-height record."""
    return records.groupBy("tx_id").agg(
        F.min_by("timestamp", "block_height").alias("timestamp"),
        F.min("block_height").alias("block_height"),
        F.min_by("is_coinbase", "block_height").alias("is_coinbase"))


def touched_addresses(records: DataFrame) -> DataFrame:
    """Input addresses of non-coinbase records and all output addresses."""
    ins = records.where(~F.col("is_coinbase")).select(F.explode("vins.address").alias("address"))
    outs = records.select(F.explode("vouts.address").alias("address"))
    return ins.unionByName(outs).distinct()


def all_edges(records: DataFrame, one_sided: bool = False) -> DataFrame:
    """The three SENT kinds in one frame (block_height NULL for transfers)."""
    flow = address_flow_edges(records).select(
        F.lit("address_address").alias("kind"), "src", "dst", "amount", "block_height")
    xfer = transfer_edges(records, one_sided).withColumn("block_height", F.lit(None).cast("long"))
    return flow.unionByName(xfer)


def flows_between(edges: DataFrame, lo=None, hi=None) -> DataFrame:
    df = edges
    if lo is not None:
        df = df.where(F.col("block_height") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("block_height") <= F.lit(hi))
    return df
