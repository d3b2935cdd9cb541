"""Streaming duplicate-id audit with a first-seen table that survives
restarts. Each batch stores its (txid, height, pos) occurrences, computes
the repeats of the ids it touched over everything seen so far, and appends
the report lines not yet reported. The report view counts the reported ids
again over the winning document of each height, so an id whose lowest height
arrives late, or whose document loses to a later delivery, is still right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utxoscope.operators import audit as AU
from utxoscope.operators import blocks as B
from utxoscope.schemas import BLOCK
from utxoscope.sources.blocks import scan_blocks
from utxoscope.streaming.common import file_stream, read_store, run_available, write_batch

SEEN = T.StructType([T.StructField("txid", T.StringType()), T.StructField("height", T.LongType()),
                     T.StructField("pos", T.LongType())])
DOCUMENTS = T.StructType([f for f in BLOCK.fields if f.name in ("height", "hash", "previousblockhash", "time", "nonce")])


def duplicates_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    spark = batch.sparkSession
    docs = scan_blocks(batch)
    write_batch(docs.select(*DOCUMENTS.fieldNames()), store, "documents", batch_id)
    elements = B.transaction_elements(docs)
    occ = elements.where(F.col("t.txid").isNotNull()).select(
        F.col("t.txid").alias("txid"), F.col("block_height").alias("height"),
        F.col("pos").cast("long").alias("pos")).distinct()
    write_batch(occ, store, "seen", batch_id)
    ids = occ.select("txid").distinct()
    seen = read_store(spark, store, "seen", SEEN).join(ids, "txid", "left_semi") \
        .dropDuplicates(["txid", "height", "pos"])
    dups = AU.duplicate_txids(seen.select("txid", "height"))
    done = read_store(spark, store, "report", AU.DUPLICATE_SCHEMA, before=batch_id)
    write_batch(dups.join(done.select("txid", "duplicate_height"), ["txid", "duplicate_height"], "left_anti")
                .select("txid", "first_height", "duplicate_height"), store, "report", batch_id)


def duplicate_report(spark: SparkSession, store: str) -> DataFrame:
    # a batch stores one document per height, in the order of preference of scan_blocks
    rank = F.struct("hash", "previousblockhash", "time", "nonce", -F.col("batch_id"))
    winners = read_store(spark, store, "documents", DOCUMENTS).groupBy("height").agg(F.max_by("batch_id", rank).alias("batch_id"))
    ids = read_store(spark, store, "report", AU.DUPLICATE_SCHEMA).select("txid").distinct()
    seen = read_store(spark, store, "seen", SEEN).join(ids, "txid", "left_semi").join(winners, ["height", "batch_id"], "left_semi")
    return AU.duplicate_txids(seen.select("txid", "height"))


def stream_duplicate_txids(spark: SparkSession, source: str, store: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    stream = file_stream(spark, source, BLOCK, max_files)
    run_available(stream, lambda df, bid: duplicates_batch(df, store, bid), checkpoint)
    return duplicate_report(spark, store)
