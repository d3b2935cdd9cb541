"""The four ledger tables from enriched records: blocks, transactions with
fees, input legs and output legs; plus lookups over them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSACTION_COLUMNS = ["block_height", "block_timestamp", "tx_id", "tx_index", "is_coinbase",
                       "in_total_amount", "out_total_amount", "fee_amount", "size", "vsize", "weight"]


def transaction_facts(records: DataFrame, extra: tuple = ()) -> DataFrame:
    """The transactions row: fee is 0 for a coinbase, else inputs - outputs
    (negative when an input was unresolved). The node-reported fee is not used."""
    return records.select(
        "block_height", F.timestamp_seconds("timestamp").alias("block_timestamp"),
        "tx_id", "tx_index", "is_coinbase", "in_total_amount", "out_total_amount",
        F.when(F.col("is_coinbase"), F.lit(0).cast("long"))
        .otherwise(F.col("in_total_amount") - F.col("out_total_amount")).alias("fee_amount"),
        "size", "vsize", "weight", *extra)


def _leg_rows(records: DataFrame, side: str, index_name: str, extra: tuple = ()) -> DataFrame:
    return records.select("tx_id", "block_height", *extra,
                          F.posexplode(side).alias(index_name, "l")).select(
        "tx_id", F.col(index_name).cast("long").alias(index_name), "block_height",
        F.col("l.address").alias("address"), F.col("l.amount").alias("amount"), *extra)


def input_rows(records: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per input leg, numbered from 0, tagged with the spending tx."""
    return _leg_rows(records, "vins", "vin_index", extra)


def output_rows(records: DataFrame, extra: tuple = ()) -> DataFrame:
    """One row per output leg, numbered from 0 (not the on-chain n)."""
    return _leg_rows(records, "vouts", "vout_index", extra)


def block_dimension(records: DataFrame) -> DataFrame:
    """One row per block: the time of its record with the lowest
    (tx_index, tx_id)."""
    return records.groupBy("block_height").agg(
        F.min_by("timestamp", F.struct("tx_index", "tx_id")).alias("ts")
    ).select("block_height", F.timestamp_seconds("ts").alias("block_timestamp"))


def month_of(ts) -> F.Column:
    """The calendar month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyyMM")


def _between(c, bounds):
    lo, hi = bounds
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def find_transactions(facts: DataFrame, ids: Iterable[str] | None = None,
                      height: tuple | None = None, time: tuple | None = None,
                      fee: tuple | None = None, out_total: tuple | None = None) -> DataFrame:
    """Transactions meeting every given condition; ranges are inclusive and a
    None bound is open. The id list becomes an IN predicate; a long list
    should be passed as a DataFrame and semi-joined instead."""
    cond = F.lit(True)
    if ids is not None:
        cond = cond & F.col("tx_id").isin(list(ids))
    for col, bounds in (("block_height", height), ("block_timestamp", time),
                        ("fee_amount", fee), ("out_total_amount", out_total)):
        if bounds is not None:
            cond = cond & _between(F.col(col), bounds)
    return facts.where(cond)


def transactions_by_time(facts: DataFrame, t0=None, t1=None) -> DataFrame:
    """Transactions in [t0, t1], ordered by time, height, index and id."""
    df = facts.where(_between(F.col("block_timestamp"), (t0, t1)))
    return df.withColumn("month", month_of(F.col("block_timestamp"))).orderBy(
        "block_timestamp", "block_height", "tx_index", "tx_id")


def blocks_between(headers: DataFrame, t0, t1) -> DataFrame:
    return headers.where(_between(F.col("block_time"), (t0, t1))).select("height", "hash", "block_time")
