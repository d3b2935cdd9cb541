"""Jobs over the progress set and backfill requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.config import NETWORK, TOPIC
from utxoscope.operators import progress as P
from utxoscope.operators.chain import BlockFrames
from utxoscope.plans.common import block_frames, chain_tip, new_run
from utxoscope.sources import sinks as S
from utxoscope.sources.tables import Tables
from utxoscope.schemas import MESSAGE
from utxoscope.sources.txlog import decode_messages, read_transactions, to_messages


def skip_indexed_blocks(spark: SparkSession, folder: str, topic: str = TOPIC,
                        network: str = NETWORK) -> DataFrame:
    bf = block_frames(spark, folder)
    return P.skip_indexed_blocks(bf.blocks, Tables(spark, folder).indexed_heights, topic, network) \
        .select("height", "hash")


def first_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.first_gap(t.backfill_requests, t.indexed_heights, chain_tip(t.block_docs))


def last_indexed_height(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.last_indexed_height(t.indexed_heights, t.backfill_requests, chain_tip(t.block_docs))


def mark_indexed(spark: SparkSession, folder: str, topic: str = TOPIC,
                 network: str = NETWORK) -> DataFrame:
    """The rows to append; they are appended to a copy of the progress set."""
    t = Tables(spark, folder)
    heights = t.block_docs.select(F.col("height").alias("block_height")).where(F.col("block_height").isNotNull())
    new = P.mark_indexed(heights, t.indexed_heights, topic, network)
    store = os.path.join(new_run(spark, "mark_indexed"), "progress")
    t.indexed_heights.select("block_height", "topic", "network").distinct() \
        .write.mode("overwrite").parquet(store)
    new = new.cache()
    S.append_new_rows(new, store, ["block_height", "topic", "network"])
    return new


def backfill_range(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Enriches and publishes the missing heights of every request, then
    records them for the request's network. Only the missing blocks are
    enriched; all blocks serve the lookup of the outputs they spend."""
    t = Tables(spark, folder)
    todo = P.missing_heights(t.block_docs, t.backfill_requests.where(F.col("topic") == topic), t.indexed_heights,
                             chain_tip(t.block_docs)).cache()
    run = new_run(spark, "backfill_range")
    heights = todo.select(F.col("block_height").alias("height")).distinct()
    missing = BlockFrames(t.block_docs.join(heights, "height", "left_semi"), t.dump_lines, node_docs=t.block_docs)
    S.append_messages(to_messages(missing.enriched), os.path.join(run, "log"))
    store = os.path.join(run, "progress")
    S.append_new_rows(todo.select("block_height", "topic", "network"), store,
                      ["block_height", "topic", "network"])
    todo.unpersist()
    return read_transactions(spark.read.parquet(os.path.join(run, "log")))


def republish_missing(blocks: DataFrame, dump_lines: DataFrame, messages: DataFrame, progress: DataFrame, store: str,
                      topic: str = TOPIC, network: str = NETWORK) -> DataFrame:
    """Publishes the transactions of recorded blocks that the log lacks, or holds only in
    messages that do not decode, and returns them.

    The log consists of ``messages`` and of what earlier runs appended to ``store``/log, so
    a second run has nothing to do. Recorded heights with neither a record nor a block
    are listed in ``store``/unrepairable."""
    spark, path = blocks.sparkSession, os.path.join(store, "log")
    log = messages.select(*MESSAGE.fieldNames()).unionByName(S.read_parquet_or_empty(spark, path, MESSAGE))
    done = P.recorded(progress, topic, network).select("block_height")
    held = decode_messages(log).where("decoded").select("r.block_height", "r.tx_id").join(done, "block_height", "left_semi").distinct().persist()
    heights = blocks.select(F.col("height").alias("block_height"))
    S.append_new_rows(done.join(held, "block_height", "left_anti").join(heights, "block_height", "left_anti"),
                      os.path.join(store, "unrepairable"), ["block_height"])
    chain = BlockFrames(blocks, dump_lines)
    due = chain.at(done.withColumnRenamed("block_height", "height"))
    lost = due.kept_transactions.select("block_height", "tx_id").join(held, ["block_height", "tx_id"], "left_anti").persist()
    damaged = chain.at(lost.select(F.col("block_height").alias("height")).distinct())
    records = damaged.enriched.join(lost, ["block_height", "tx_id"], "left_semi")
    last = messages.agg(F.max("offset")).first()[0]
    first = S.append_messages(to_messages(records, topic), path, 0 if last is None else last + 1)
    held.unpersist()
    lost.unpersist()
    return read_transactions(spark.read.schema(MESSAGE).parquet(path).where(F.col("offset") >= first))


def repair_log(spark: SparkSession, folder: str) -> DataFrame:
    """The records that the log lost although their blocks count as done."""
    t = Tables(spark, folder)
    return republish_missing(t.block_docs, t.dump_lines, t.tx_log, t.indexed_heights, new_run(spark, "repair_log"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written by brute force: ranges are enumerated.
# ---------------------------------------------------------------------------

SKIP_INDEXED_BLOCKS_SQL = """
SELECT DISTINCT height, max(hash) OVER (PARTITION BY height) AS hash FROM block_docs b
WHERE height IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM indexed_heights i WHERE i.block_height = b.height
    AND i.topic = 'transactions' AND i.network = 'bitcoin')"""

FIRST_GAP_SQL = """
WITH tip AS (SELECT max(height) AS tip FROM block_docs),
span AS (
  SELECT r.request_id, r.topic, r.network,
         unnest(generate_series(r.start_height, coalesce(r.end_height, tip.tip))) AS h
  FROM backfill_requests r, tip
  WHERE r.start_height <= coalesce(r.end_height, tip.tip))
SELECT r.request_id, (
  SELECT min(s.h) FROM span s WHERE s.request_id = r.request_id AND NOT EXISTS (
    SELECT 1 FROM indexed_heights i WHERE i.block_height = s.h AND i.topic = s.topic
      AND i.network = s.network)) AS first_gap
FROM backfill_requests r"""

LAST_INDEXED_HEIGHT_SQL = """
WITH pairs AS (SELECT DISTINCT topic, network FROM indexed_heights
               UNION SELECT DISTINCT topic, network FROM backfill_requests)
SELECT p.topic, p.network,
       coalesce((SELECT max(block_height) FROM indexed_heights i
                 WHERE i.topic = p.topic AND i.network = p.network), -1) AS last_height,
       coalesce((SELECT max(height) FROM block_docs), -1) AS chain_tip
FROM pairs p"""

MARK_INDEXED_SQL = """
SELECT DISTINCT height AS block_height, 'transactions' AS topic, 'bitcoin' AS network
FROM block_docs b WHERE height IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM indexed_heights i WHERE i.block_height = b.height
    AND i.topic = 'transactions' AND i.network = 'bitcoin')"""
