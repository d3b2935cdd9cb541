"""Helpers for iterative jobs: cutting lineage between rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.session import ensure_checkpoint_dir, run_folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder (reliable, so a
    lost executor does not lose the round) and return a frame reading it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a table in the checkpoint folder and reads it back. A checkpoint
    keeps what the optimizer knows about its columns, which doubles with every round
    that compares them with each other; a table starts afresh."""
    path = run_folder(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes (address, node) of a graph (src, dst, w), and the graph with these
    numbers for its addresses, so that rounds move numbers and not texts. Numbers
    follow the order of the addresses."""
    graph = stored(graph.select("src", "dst", "w"))
    addresses = graph.select(F.col("src").alias("address")).unionByName(graph.select(F.col("dst").alias("address"))).distinct()
    nodes = stored(addresses.orderBy("address").withColumn("node", F.monotonically_increasing_id()))
    ends = (nodes.select(F.col("address").alias(end), F.col("node").alias(f"{end}_node")) for end in ("src", "dst"))
    for end in ends:
        graph = graph.join(end, end.columns[0])
    return nodes, stored(graph.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"), "w"))
