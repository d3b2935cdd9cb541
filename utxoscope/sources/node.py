"""Pulling verbose block documents from a node in parallel batches.

Heights are spread over tasks with ``spark.range``; each task opens its own
client from ``transport_factory`` and asks the node, in batches of
``batch_size`` heights, first for the block hashes and then for the verbose
blocks. The raw JSON text is parsed on the JVM side with the explicit
``BLOCK`` schema, so amounts stay exact decimals.

A transport is a callable taking a list of ``(method, params)`` requests and
returning one raw JSON result text per request, or ``None`` where the node
has no such block (a height beyond its tip). Any other failure must raise:
the task fails and Spark retries it, rather than turning an outage into
missing data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.schemas import BLOCK

Transport = Callable[[list[tuple[str, list]]], list]


def _fetch_partition(transport_factory: Callable[[], Transport], batch_size: int):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = transport_factory()
        for pdf in batches:
            heights = [int(h) for h in pdf["id"]]
            for i in range(0, len(heights), batch_size):
                chunk = heights[i:i + batch_size]
                hashes = call([("getblockhash", [h]) for h in chunk])
                found = [(h, json.loads(x)) for h, x in zip(chunk, hashes) if x is not None]
                docs = call([("getblock", [bh, 2]) for _, bh in found]) if found else []
                yield pd.DataFrame({"height": pd.Series([h for h, _ in found], dtype="int64"),
                                    "doc": pd.Series(list(docs), dtype="object")})
    return fetch


def fetch_blocks(spark: SparkSession, lo: int, hi: int, transport_factory: Callable[[], Transport],
                 batch_size: int = 3, partitions: int | None = None) -> DataFrame:
    """Verbose block documents for heights ``lo..hi`` (inclusive)."""
    heights = spark.range(lo, hi + 1, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    raw = heights.mapInPandas(_fetch_partition(transport_factory, batch_size), "height long, doc string")
    return decode_documents(raw)


def decode_documents(raw: DataFrame) -> DataFrame:
    """Typed blocks from a node's JSON texts (column ``doc``, null where it has no such
    block). A text that does not parse fails the job."""
    return raw.where(F.col("doc").isNotNull()) \
        .select(F.from_json("doc", BLOCK, {"mode": "FAILFAST"}).alias("b")).select("b.*")
