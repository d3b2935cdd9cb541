"""Flattening block documents into transactions, inputs and outputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.config import BIP30_DUPLICATE_HEIGHTS, BIP30_DUPLICATE_TXIDS
from utxoscope.functions.addresses import with_attributed_address
from utxoscope.functions.amounts import to_satoshi


def block_headers(blocks: DataFrame) -> DataFrame:
    """Header row per block with the defaults of the node parser."""
    return blocks.select(
        F.col("height"), F.col("hash"),
        F.timestamp_seconds("time").alias("block_time"),
        F.coalesce("previousblockhash", F.lit("")).alias("previous_hash"),
        F.coalesce("nonce", F.lit(0).cast("long")).alias("nonce"),
        F.coalesce("difficulty", F.lit(0.0)).alias("difficulty"))


def transaction_elements(blocks: DataFrame) -> DataFrame:
    """One row per element of ``tx`` with its 0-based position, taken before
    any element is removed: (block_height, block_time, pos, t)."""
    return blocks.select(
        F.col("height").alias("block_height"), F.col("time").alias("block_time"),
        F.posexplode("tx").alias("pos", "t"))


def malformed_reason(t: Column) -> Column:
    """First reason a transaction document is incomplete, or NULL."""
    bad_output = F.exists(t.getField("vout"), lambda o: o.isNull() | o.getField("value").isNull()
                          | o.getField("n").isNull() | o.getField("scriptPubKey").isNull())
    return (F.when(t.isNull() | t.getField("txid").isNull(), F.lit("no_txid"))
            .when(t.getField("vin").isNull(), F.lit("no_vin"))
            .when(t.getField("vout").isNull(), F.lit("no_vout"))
            .when(bad_output, F.lit("bad_output")))


def with_reason(elements: DataFrame) -> DataFrame:
    return elements.withColumn("reason", malformed_reason(F.col("t")))


def reject_malformed(elements: DataFrame) -> DataFrame:
    """Rejected transactions with the first reason that applies."""
    return with_reason(elements).where(F.col("reason").isNotNull()).select(
        "block_height", F.col("pos").cast("long").alias("pos"),
        F.col("t.txid").alias("tx_id"), "reason")


def valid_elements(elements: DataFrame) -> DataFrame:
    """Transactions that survive the malformed-document check; the rest of
    each block keeps its positions."""
    return elements.where(malformed_reason(F.col("t")).isNull())


def is_coinbase(t: Column) -> Column:
    """True when the last input carries a coinbase field; false with no inputs."""
    last = F.try_element_at(t.getField("vin"), F.lit(-1))
    return F.coalesce(last.getField("coinbase").isNotNull(), F.lit(False)) & \
        (F.coalesce(F.size(t.getField("vin")), F.lit(0)) > 0)


def flatten_transactions(valid: DataFrame) -> DataFrame:
    t = F.col("t")
    return valid.select(
        "block_height",
        t.getField("txid").alias("tx_id"),
        F.coalesce(t.getField("index"), F.col("pos")).cast("long").alias("tx_index"),
        F.coalesce(to_satoshi(t.getField("fee")), F.lit(0).cast("long")).alias("node_fee"),
        t.getField("size").alias("size"),
        t.getField("vsize").alias("vsize"),
        F.coalesce(t.getField("weight"), F.lit(0).cast("long")).alias("weight"),
        F.timestamp_seconds(F.coalesce(t.getField("time"), F.col("block_time"))).alias("tx_time"),
        is_coinbase(t).alias("is_coinbase"))


def known_duplicate(tx_id: Column, height: Column,
                    ids: Iterable[str] = BIP30_DUPLICATE_TXIDS,
                    heights: Iterable[int] = BIP30_DUPLICATE_HEIGHTS) -> Column:
    """The two lists are tested independently (id in ids AND height in heights)."""
    return tx_id.isin(list(ids)) & height.isin(list(heights))


def drop_known_duplicates(df: DataFrame, ids: Iterable[str] = BIP30_DUPLICATE_TXIDS,
                          heights: Iterable[int] = BIP30_DUPLICATE_HEIGHTS,
                          tx_id: str = "tx_id", height: str = "block_height") -> DataFrame:
    return df.where(~known_duplicate(F.col(tx_id), F.col(height), ids, heights))


def kept_elements(valid: DataFrame, ids: Iterable[str] = BIP30_DUPLICATE_TXIDS,
                  heights: Iterable[int] = BIP30_DUPLICATE_HEIGHTS) -> DataFrame:
    """Valid transactions not removed as known duplicates."""
    return valid.where(~known_duplicate(F.col("t.txid"), F.col("block_height"), ids, heights))


def flatten_inputs(valid: DataFrame) -> DataFrame:
    """One row per input with the reference parser's defaults."""
    # the transaction itself stays behind, so that its size is not paid for each input
    return valid.select(
        "block_height", F.col("t.txid").alias("tx_id"),
        is_coinbase(F.col("t")).alias("is_coinbase"), F.col("t.vin").alias("vin"),
    ).select(
        "block_height", "tx_id", "is_coinbase", F.posexplode("vin").alias("pos", "i"),
    ).select(
        "block_height", "tx_id", F.col("pos").cast("long").alias("pos"),
        F.col("i.txid").alias("prev_tx_id"),
        F.coalesce("i.vout", F.lit(0).cast("long")).alias("prev_n"),
        F.coalesce("i.scriptSig.asm", F.lit("")).alias("script_asm"),
        F.coalesce("i.sequence", F.lit(0).cast("long")).alias("sequence"),
        F.col("i.coinbase").alias("coinbase"),
        "is_coinbase")


def raw_outputs(valid: DataFrame) -> DataFrame:
    """One row per output, before any address is derived."""
    # the transaction itself stays behind, so that its size is not paid for each output
    return valid.select("block_height", F.col("t.txid").alias("tx_id"), F.col("t.vout").alias("vout")).select(
        "block_height", "tx_id", F.posexplode("vout").alias("pos", "o"),
    ).select("block_height", "tx_id", F.col("pos").cast("long").alias("pos"), "o")


def to_satoshi_rows(valid: DataFrame) -> DataFrame:
    return raw_outputs(valid).where(F.col("o.value").isNotNull()).select(
        "block_height", "tx_id", "pos", F.col("o.value").alias("value"),
        to_satoshi(F.col("o.value")).alias("satoshi"))


def flatten_outputs(valid: DataFrame, mainnet: bool = True) -> DataFrame:
    spk = F.col("o.scriptPubKey")
    typed = raw_outputs(valid).select(
        "block_height", "tx_id", "pos",
        F.col("o.n").alias("n"),
        to_satoshi(F.col("o.value")).alias("amount"),
        F.coalesce(spk.getField("type"), F.lit("")).alias("script_type"),
        F.coalesce(spk.getField("hex"), F.lit("")).alias("script_hex"),
        F.coalesce(spk.getField("asm"), F.lit("")).alias("script_asm"),
        spk.alias("_spk"))
    return with_attributed_address(typed, "_spk", "address", mainnet).drop("_spk")


def block_summaries(blocks: DataFrame) -> DataFrame:
    """(height, hash, time, tx_count, rejected, out_amount) per block: its transactions,
    those whose document is incomplete, and the value of the outputs of the others. Each
    document is summed up where it lies."""
    bad = F.filter("tx", lambda t: malformed_reason(t).isNotNull())
    good = F.filter("tx", lambda t: malformed_reason(t).isNull())
    paid = F.aggregate(F.flatten(F.transform(good, lambda t: t["vout"])), F.lit(0).cast("long"), lambda s, o: s + to_satoshi(o["value"]))
    return blocks.select("height", "hash", "time", *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
        (F.size("tx"), "tx_count"), (F.size(bad), "rejected"), (paid, "out_amount"))])
