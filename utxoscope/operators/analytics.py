"""Chain analytics over the enriched records and the block documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.operators.ledger import month_of
from utxoscope.operators.prefix import prefix_sum


def known_outputs(index: DataFrame, block_outputs: DataFrame) -> DataFrame:
    """All outputs, spent or not: index rows (winning over block rows for the
    same outpoint) and block outputs (lowest height per id)."""
    idx = index.select("tx_id", "n", "address", F.col("value").alias("amount"),
                       F.lit("index").alias("source"), F.lit(None).cast("long").alias("created_height"))
    blk = block_outputs.join(index.select("tx_id", "n"), ["tx_id", "n"], "left_anti").select(
        "tx_id", "n", "address", "amount", F.lit("block").alias("source"), "created_height")
    return idx.unionByName(blk)


def utxo_set(index: DataFrame, block_outputs: DataFrame, spent: DataFrame) -> DataFrame:
    """The known outputs that no input spends."""
    return known_outputs(index, block_outputs).join(spent.select("tx_id", "n"), ["tx_id", "n"], "left_anti")


def coin_cohorts(outputs: DataFrame, created: DataFrame, spending: DataFrame, months: list[str]) -> DataFrame:
    """(month, created_month, amount, outputs): what is still held at each month's end,
    by the month it dates from. ``created`` holds (tx_id, created_month), ``spending``
    (tx_id, n, month) for every spending input; an output of neither is older than the
    blocks and unspent.

    Outputs are summed by the two months that bound their life before any month's end
    is looked at, so no output is listed once a month."""
    spent = spending.groupBy("tx_id", "n").agg(F.min("month").alias("spent_month"))
    lives = (outputs.select("tx_id", "n", "amount").join(created, "tx_id", "left").join(spent, ["tx_id", "n"], "left")
             .groupBy("created_month", "spent_month").agg(F.sum("amount").alias("amount"), F.count("*").alias("outputs")))
    held = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<string>"), lambda m: (
        F.col("created_month").isNull() | (F.col("created_month") <= m)) & (F.col("spent_month").isNull() | (m < F.col("spent_month"))))
    return lives.select("*", F.explode(held).alias("month")).groupBy("month", "created_month").agg(
        F.sum("amount").cast("long").alias("amount"), F.sum("outputs").cast("long").alias("outputs"))


def address_utxo_totals(utxo: DataFrame) -> DataFrame:
    return (utxo.groupBy("address").agg(F.sum("amount").cast("long").alias("total"),
                                        F.count("*").alias("outputs"))
            .where(F.col("total") != 0))


def fee_rates(facts: DataFrame) -> DataFrame:
    return facts.where(~F.col("is_coinbase") & (F.col("vsize") > 0)).select(
        "block_height", "block_timestamp", (F.col("fee_amount") / F.col("vsize")).alias("rate"))


def block_fee_stats(facts: DataFrame) -> DataFrame:
    """Per block: tx count, fees, minted value and fee-rate min/max/median
    (exact; the median of an even count is the mean of the middle two)."""
    not_cb = ~F.col("is_coinbase")
    rate = F.when(not_cb & (F.col("vsize") > 0), F.col("fee_amount") / F.col("vsize"))
    return facts.groupBy("block_height").agg(
        F.count("*").alias("tx_count"),
        F.coalesce(F.sum(F.when(not_cb, F.col("fee_amount"))), F.lit(0)).cast("long").alias("fees"),
        F.coalesce(F.sum(F.when(F.col("is_coinbase"), F.col("out_total_amount"))), F.lit(0))
        .cast("long").alias("minted"),
        F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate"),
        F.percentile(rate, 0.5).alias("median_rate"))


def changes_by_month(changes: DataFrame) -> DataFrame:
    """balance_changes rows that carry the ``timestamp`` of their record, with
    its month."""
    return changes.withColumn("month", month_of(F.timestamp_seconds("timestamp")))


def monthly_activity(facts: DataFrame, changes_month: DataFrame) -> DataFrame:
    tx = facts.groupBy(month_of(F.col("block_timestamp")).alias("month")).agg(
        F.count("*").alias("tx_count"),
        F.coalesce(F.sum(F.when(~F.col("is_coinbase"), F.col("out_total_amount"))), F.lit(0))
        .cast("long").alias("out_volume"))
    active = changes_month.select("month", "address").distinct().groupBy("month") \
        .agg(F.count("*").alias("active_addresses"))
    return tx.join(active, "month", "left").select(
        "month", "tx_count", F.coalesce("active_addresses", F.lit(0)).cast("long").alias("active_addresses"),
        "out_volume")


def approx_monthly_active_addresses(changes_month: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ sketches per month, merged map-side."""
    return changes_month.groupBy("month").agg(
        F.approx_count_distinct("address", rsd).cast("long").alias("approx_active"))


# Fee-rate bucket edges in satoshi per virtual byte: bucket i holds rates in
# [edge i-1, edge i); bucket 0 holds negative rates, the last is open-ended.
FEE_RATE_EDGES = (0, 1, 2, 5, 10, 20, 50, 100, 200, 500, 1000)


def fee_rate_histogram(facts: DataFrame, edges=FEE_RATE_EDGES) -> DataFrame:
    """Per month of block time, non-coinbase transactions counted by fee-rate
    bucket; only buckets holding a transaction give a row. The bucket is a
    comparison chain inside the scan, so the aggregation combines map-side."""
    edges = sorted(edges)
    rate = F.col("rate")
    bucket = F.when(rate < F.lit(edges[0]), F.lit(0))
    for i, e in enumerate(edges[1:], start=1):
        bucket = bucket.when(rate < F.lit(e), F.lit(i))
    bucket = bucket.otherwise(F.lit(len(edges)))
    counts = fee_rates(facts).groupBy(month_of(F.col("block_timestamp")).alias("month"),
                                      bucket.cast("long").alias("bucket")).agg(
        F.count("*").alias("tx_count"))
    lo, hi = F.lit(None).cast("double"), F.lit(None).cast("double")
    b = F.col("bucket")
    for i, e in enumerate(edges):
        lo = F.when(b == i + 1, F.lit(float(e))).otherwise(lo)
        hi = F.when(b == i, F.lit(float(e))).otherwise(hi)
    return counts.select("month", "bucket", lo.alias("rate_lo"), hi.alias("rate_hi"), "tx_count")


def approx_fee_rate_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th/50th/90th percentile fee rate per month from mergeable sketches;
    the rank error is at most count / accuracy."""
    q = F.percentile_approx("rate", [0.1, 0.5, 0.9], accuracy)
    return (fee_rates(facts).groupBy(month_of(F.col("block_timestamp")).alias("month"))
            .agg(q.alias("q"))
            .select("month", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def large_transfers(records: DataFrame, min_amount: int = 10 ** 10) -> DataFrame:
    """Non-coinbase records moving at least ``min_amount``, with the biggest
    receiving leg (ties to the earliest)."""
    first = F.get(F.col("vouts"), 0)
    top = F.aggregate(F.col("vouts"), first,
                      lambda acc, x: F.when(x.getField("amount") > acc.getField("amount"), x).otherwise(acc))
    return records.where(~F.col("is_coinbase") & (F.col("out_total_amount") >= F.lit(min_amount))) \
        .select("block_height", "tx_id", "out_total_amount", top.alias("top"),
                F.size("vins").cast("long").alias("senders")) \
        .select("block_height", "tx_id", "out_total_amount",
                F.col("top.address").alias("top_receiver"), F.col("top.amount").alias("top_amount"),
                "senders")


def coinbase_rewards_by_month(changes_month: DataFrame) -> DataFrame:
    per_block = changes_month.where(F.col("event") == "coinbase") \
        .groupBy("address", "month", "block_height").agg(F.sum("balance_delta").alias("r"))
    return per_block.groupBy("address", "month").agg(
        F.sum("r").cast("long").alias("reward"), F.count("*").alias("blocks"))


def supply_by_height(records: DataFrame, bucket_size: int = 10_000) -> DataFrame:
    """Minted value per height and the cumulative supply, as a bucketed
    prefix sum so that no single task holds the whole chain."""
    minted = records.groupBy("block_height").agg(
        F.coalesce(F.sum(F.when(F.col("is_coinbase"), F.col("out_total_amount"))), F.lit(0))
        .cast("long").alias("minted"))
    return prefix_sum(minted, [], "block_height", "minted", "supply", bucket_size) \
        .select("block_height", "minted", "supply")


def address_activity(changes: DataFrame) -> DataFrame:
    """Per address: first/last active height, totals received and sent, and
    transactions on each side. Deltas are first summed per (address,
    transaction), so a hot address aggregates in two map-side-combined steps."""
    per_tx = changes.groupBy("address", "block_height", "tx_id").agg(
        F.sum(F.when(F.col("balance_delta") > 0, F.col("balance_delta"))).alias("rcv"),
        F.sum(F.when(F.col("balance_delta") < 0, -F.col("balance_delta"))).alias("snt"),
        F.max((F.col("balance_delta") > 0).cast("int")).alias("has_rcv"),
        F.max((F.col("balance_delta") < 0).cast("int")).alias("has_snt"))
    return per_tx.groupBy("address").agg(
        F.min("block_height").alias("first_height"), F.max("block_height").alias("last_height"),
        F.coalesce(F.sum("rcv"), F.lit(0)).cast("long").alias("received"),
        F.coalesce(F.sum("snt"), F.lit(0)).cast("long").alias("sent"),
        F.sum("has_rcv").cast("long").alias("tx_received"),
        F.sum("has_snt").cast("long").alias("tx_sent"))


def address_history(watch: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """All legs of the watched addresses (exact match), in chain order."""
    legs = inputs.select("address", "block_height", "tx_id", F.lit("sent").alias("direction"),
                         F.col("vin_index").alias("leg_index"), "amount") \
        .unionByName(outputs.select("address", "block_height", "tx_id",
                                    F.lit("received").alias("direction"),
                                    F.col("vout_index").alias("leg_index"), "amount"))
    return legs.join(watch.select("address").distinct(), "address", "left_semi") \
        .orderBy("block_height", "tx_id", "direction", "leg_index")


def spend_age(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("resolved_from") == "block").select(
        "block_height", "tx_id", "pos", "created_height",
        (F.col("block_height") - F.col("created_height")).alias("age"))
