"""Balance change log, running and guarded balances, versioned stores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoscope.operators.prefix import prefix_sum

BALANCE_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("block_height", T.LongType()),
    T.StructField("balance", T.LongType()),
])


def balance_changes(records: DataFrame, extra: tuple = ()) -> DataFrame:
    """One signed delta per address leg in a single pass (no shuffle): input
    legs of non-coinbase records debit, output legs credit."""
    debit = F.transform(
        F.when(F.col("is_coinbase"), F.array().cast("array<struct<address:string,amount:bigint,tx_id:string>>"))
        .otherwise(F.col("vins")),
        lambda x: F.struct(x.getField("address").alias("address"),
                           (-x.getField("amount")).alias("balance_delta"),
                           F.lit("transfer").alias("event")))
    credit = F.transform(
        F.col("vouts"),
        lambda x: F.struct(x.getField("address").alias("address"),
                           x.getField("amount").alias("balance_delta"),
                           F.when(F.col("is_coinbase"), F.lit("coinbase"))
                           .otherwise(F.lit("transfer")).alias("event")))
    return records.select("block_height", "tx_id", "tx_index", *extra,
                          F.inline(F.concat(debit, credit))).select(
        "address", "block_height", "tx_id", "tx_index", "event",
        F.col("balance_delta").cast("long").alias("balance_delta"), *extra)


def block_net_changes(changes: DataFrame, *extra: Column) -> DataFrame:
    """Net per (address, block), with further aggregates if given; a zero net
    still gives a row. Netting per block bounds a hot address at one row per
    block before any window."""
    return changes.groupBy("address", "block_height").agg(
        F.sum("balance_delta").cast("long").alias("net"), *extra)


def running_balances(net: DataFrame, seed: DataFrame | None = None,
                     bucket_size: int = 10_000) -> DataFrame:
    """Unguarded balance after every active block (may be negative). With
    ``seed`` (address, seed) the sums start from the seed instead of 0."""
    run = prefix_sum(net, ["address"], "block_height", "net", "balance", bucket_size)
    if seed is not None:
        run = run.join(seed, "address", "left") \
            .withColumn("balance", F.col("balance") + F.coalesce("seed", F.lit(0).cast("long"))) \
            .drop("seed")
    return run


FLAGGED_SCHEMA = T.StructType(list(BALANCE_SCHEMA.fields) + [T.StructField("accepted", T.BooleanType())])


def _guard_partitions(batches):
    """Sequential guard over a partition sorted by (address, block_height).

    ``start`` is the balance before an address's first row. State carries
    across Arrow batches, so an address split over batches folds correctly.
    Every row is returned with ``accepted``; a refused row has a NULL
    balance."""
    current, b = None, 0
    for pdf in batches:
        keep = np.zeros(len(pdf), dtype=bool)
        bal = np.zeros(len(pdf), dtype=np.int64)
        for i, (address, net, start) in enumerate(zip(pdf["address"].tolist(), pdf["net"].tolist(), pdf["start"].tolist())):
            if address != current:
                current, b = address, start
            if b + net >= 0:
                b += net
                keep[i] = True
                bal[i] = b
        yield pd.DataFrame({"address": pdf["address"], "block_height": pdf["block_height"].to_numpy(),
                            "balance": pd.Series(bal, dtype="Int64").mask(~keep),
                            "accepted": keep})


def guard_flags(net: DataFrame, seed: DataFrame | None = None,
                bucket_size: int | None = None) -> DataFrame:
    """Every (address, block_height) of ``net`` with ``accepted`` and the
    guarded balance (NULL when refused).

    The guard is one pass over partitions hash-partitioned by address and
    sorted by (address, height), so rows are shuffled once and there is no
    per-address Python call; after netting per block an address has at most
    one row per block. ``bucket_size`` is taken as by ``running_balances``, but
    the guard needs no buckets.
    """
    if seed is None:
        begun = net.withColumn("start", F.lit(0).cast("long"))
    else:
        begun = net.join(seed, "address", "left").withColumn("start", F.coalesce("seed", F.lit(0).cast("long")))
    return (begun.select("address", "block_height", "net", "start")
            .repartition("address").sortWithinPartitions("address", "block_height")
            .mapInPandas(_guard_partitions, FLAGGED_SCHEMA))


def guarded_balances(net: DataFrame, seed: DataFrame | None = None,
                     bucket_size: int | None = None) -> DataFrame:
    """The stored series: a block that would take the balance below zero
    writes no row and its delta is forgotten."""
    return guard_flags(net, seed, bucket_size).where("accepted").drop("accepted")


def latest_version(state: DataFrame) -> DataFrame:
    """Newest version per (address, block_height); exact repeats count once,
    and among differing rows at the top version the greatest balance wins."""
    w = Window.partitionBy("address", "block_height").orderBy(
        F.col("_version").desc(), F.col("balance").desc())
    return state.withColumn("_rn", F.row_number().over(w)).where("_rn = 1") \
        .select("address", "block_height", "balance", "_version")


def incremental_balances(net: DataFrame, stored: DataFrame, bucket_size: int = 10_000) -> DataFrame:
    """Continue every address of ``net`` from its stored balance at the
    greatest stored height below its lowest new height (0 if none)."""
    low = net.groupBy("address").agg(F.min("block_height").alias("_low"))
    seed = (stored.join(low, "address")
            .where(F.col("block_height") < F.col("_low"))
            .groupBy("address").agg(F.max_by("balance", "block_height").alias("seed")))
    return guarded_balances(net, seed, bucket_size)


def latest_balances(watch: DataFrame, balances: DataFrame) -> DataFrame:
    """Per watched address: its balance row with the greatest height <=
    as_of_height (any height when NULL); NULLs when there is none. Matching
    is exact, and a NULL as_of_height matches its own group null-safely.
    The watch list is the small side of the join."""
    w = watch.select("address", "as_of_height")
    hits = (balances.join(w, "address")
            .where(F.col("as_of_height").isNull() | (F.col("block_height") <= F.col("as_of_height")))
            .groupBy("address", "as_of_height")
            .agg(F.max("block_height").alias("height"),
                 F.max_by("balance", "block_height").alias("balance")))
    hits = hits.withColumnRenamed("address", "_address").withColumnRenamed("as_of_height", "_as_of")
    on = (F.col("address") == F.col("_address")) & F.col("as_of_height").eqNullSafe(F.col("_as_of"))
    return w.join(hits, on, "left").select("address", "as_of_height", "height", "balance")


def balances_as_of(balances: DataFrame, height) -> DataFrame:
    df = balances if height is None else balances.where(F.col("block_height") <= F.lit(height))
    return df.groupBy("address").agg(F.max("block_height").alias("block_height"),
                                     F.max_by("balance", "block_height").alias("balance"))


def top_balances(balances: DataFrame, k: int = 10, height=None, lo=None, hi=None) -> DataFrame:
    """The k richest addresses as of ``height``, within [lo, hi] if given;
    ties by address. Planned as a per-partition top-k then a merge."""
    latest = balances_as_of(balances, height)
    if lo is not None:
        latest = latest.where(F.col("balance") >= F.lit(lo))
    if hi is not None:
        latest = latest.where(F.col("balance") <= F.lit(hi))
    top = latest.orderBy(F.col("balance").desc(), F.col("address").asc()).limit(k)
    w = Window.orderBy(F.col("balance").desc(), F.col("address").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"),
                      "address", "balance", "block_height")


def balances_at(balances: DataFrame, heights: list[int]) -> DataFrame:
    """Snapshots of a balance series: for every address and every height ``h``
    of ``heights`` at or above the address's first row, the balance of its
    row with the greatest block height <= ``h``.

    Each row is first assigned to the lowest snapshot height at or above it
    (a scan over the sorted height list, linear in its length), the last row
    per (address, snapshot) is kept, and that balance is carried forward to
    the snapshots before the address's next active one. The window runs over
    at most one row per snapshot for each address, however hot the address.
    """
    hs = sorted({int(h) for h in heights})
    if not hs:
        return balances.select("address", F.col("block_height").alias("height"), "balance",
                               "block_height").limit(0)
    snaps = F.array(*[F.lit(h).cast("long") for h in hs])
    at = F.get(F.filter(snaps, lambda s: s >= F.col("block_height")), 0)
    last = (balances.select("address", "block_height", "balance", at.alias("snap"))
            .where(F.col("snap").isNotNull())
            .groupBy("address", "snap")
            .agg(F.max_by("balance", "block_height").alias("balance"),
                 F.max("block_height").alias("block_height")))
    nxt = F.lead("snap").over(Window.partitionBy("address").orderBy("snap"))
    held = F.filter(snaps, lambda s: (s >= F.col("snap")) & (F.col("_next").isNull() | (s < F.col("_next"))))
    return (last.withColumn("_next", nxt)
            .select("address", F.explode(held).alias("height"), "balance", "block_height"))
