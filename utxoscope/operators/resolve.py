"""Resolving inputs to the outputs they spend.

Both sides of the outpoint join are large, so it is an equi-join on the two
columns (tx_id, n) against sides made unique first. The index join and the
block-output join share one hash partitioning of the inputs, so the second
join adds no shuffle of the input side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spending_inputs(inputs: DataFrame) -> DataFrame:
    """Inputs of non-coinbase transactions that name a previous output."""
    return inputs.where(~F.col("is_coinbase") & F.col("prev_tx_id").isNotNull())


def spent_outpoints(inputs: DataFrame) -> DataFrame:
    """Distinct outpoints referred to, with how often (more than 1 is a
    double spend in the data). Partial aggregation runs before the shuffle."""
    return (spending_inputs(inputs).groupBy("prev_tx_id", "prev_n").agg(F.count("*").alias("times_spent"))
            .select(F.col("prev_tx_id").alias("tx_id"), F.col("prev_n").alias("n"), "times_spent"))


def first_occurrence(transactions: DataFrame) -> DataFrame:
    """Lowest height of each transaction id: (tx_id, created_height)."""
    return transactions.groupBy("tx_id").agg(F.min("block_height").alias("created_height"))


def block_outputs(outputs: DataFrame) -> DataFrame:
    """Outputs usable as a fallback lookup: for each id only the transaction
    at its lowest height counts, and one row per (tx_id, n)."""
    by_id = Window.partitionBy("tx_id")
    by_outpoint = Window.partitionBy("tx_id", "n").orderBy("pos")
    return (outputs.where(F.col("n").isNotNull())
            .withColumn("_first", F.min("block_height").over(by_id))
            .where(F.col("block_height") == F.col("_first"))
            .withColumn("_rn", F.row_number().over(by_outpoint)).where("_rn = 1")
            .select("tx_id", "n", "address", "amount", F.col("block_height").alias("created_height")))


def lookup_outputs(index: DataFrame, outpoints: DataFrame) -> DataFrame:
    """Index rows for the requested outpoints; misses are absent."""
    return index.join(outpoints.select("tx_id", "n"), ["tx_id", "n"], "left_semi") \
        .select("tx_id", "n", "address", "value")


def resolve_inputs(inputs: DataFrame, index: DataFrame, fallback: DataFrame) -> DataFrame:
    """Address and amount of the output each input spends: from the index
    (even with an empty address), else from the block documents, else
    ``('unknown-<prev_tx_id>', 0)``; ``resolved_from`` says which, and
    ``created_height`` is the height of the spent transaction for block hits."""
    req = spending_inputs(inputs).select("block_height", "tx_id", "pos", "prev_tx_id", "prev_n")
    idx = index.select(F.col("tx_id").alias("_i_tx"), F.col("n").alias("_i_n"),
                       F.col("address").alias("_i_address"), F.col("value").alias("_i_amount"))
    blk = fallback.select(F.col("tx_id").alias("_b_tx"), F.col("n").alias("_b_n"),
                          F.col("address").alias("_b_address"), F.col("amount").alias("_b_amount"),
                          F.col("created_height").alias("_b_created"))
    j = (req.join(idx, (F.col("prev_tx_id") == F.col("_i_tx")) & (F.col("prev_n") == F.col("_i_n")), "left")
         .join(blk, (F.col("prev_tx_id") == F.col("_b_tx")) & (F.col("prev_n") == F.col("_b_n")), "left"))
    in_index = F.col("_i_tx").isNotNull()
    in_blocks = F.col("_b_tx").isNotNull()
    return j.select(
        "block_height", "tx_id", "pos", "prev_tx_id", "prev_n",
        F.when(in_index, F.col("_i_address")).when(in_blocks, F.col("_b_address"))
        .otherwise(F.concat(F.lit("unknown-"), F.col("prev_tx_id"))).alias("address"),
        F.when(in_index, F.col("_i_amount")).when(in_blocks, F.col("_b_amount"))
        .otherwise(F.lit(0).cast("long")).alias("amount"),
        F.when(in_index, F.lit("index")).when(in_blocks, F.lit("block"))
        .otherwise(F.lit("unknown")).alias("resolved_from"),
        F.when(~in_index & in_blocks, F.col("_b_created")).alias("created_height"))
