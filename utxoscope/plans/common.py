"""Shared plumbing for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.functions.ranges import range_id
from utxoscope.operators.chain import BlockFrames
from utxoscope.operators.txlog_frames import LogFrames
from utxoscope.session import run_folder
from utxoscope.sources.tables import Tables


def block_frames(spark: SparkSession, folder: str, **kw) -> BlockFrames:
    t = Tables(spark, folder)
    return BlockFrames(t.block_docs, t.dump_lines, **kw)


def log_frames(spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None) -> LogFrames:
    """The log's frames. With bounds, only the log partitions that can hold
    heights from ``lo`` to ``hi`` are read; they may hold other heights too."""
    messages = Tables(spark, folder).tx_log
    if lo is not None:
        messages = messages.where(F.col("partition") >= range_id(F.lit(lo)).cast("int"))
    if hi is not None:
        messages = messages.where(F.col("partition") <= range_id(F.lit(hi)).cast("int"))
    return LogFrames(messages=messages)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (a number, never
    table data)."""
    row = df.first()
    return None if row is None else row[0]


def chain_tip(block_docs: DataFrame):
    """Highest height in the block documents, or None."""
    return scalar(block_docs.agg(F.max("height")))


def log_height_span(records: DataFrame):
    row = records.agg(F.min("block_height"), F.max("block_height")).first()
    return row[0], row[1]


def new_run(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
