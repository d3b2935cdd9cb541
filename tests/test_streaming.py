"""Streams over several files (later heights first, repeated messages, a
restart part-way) end equal to the batch jobs over the whole table."""

import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.chain_fixture import chain_rows
from tests.compare import rows_of_spark
from utxoscope.operators import audit as AU
from utxoscope.operators import graph as G
from utxoscope.operators.chain import BlockFrames
from utxoscope.schemas import BLOCK, ENRICHED
from utxoscope.sources.blocks import scan_blocks
from utxoscope.sources.dump import load_output_index
from utxoscope.sources.tables import Tables
from utxoscope.streaming import duplicates as SD


def split_table(src: str, dst: str, key: str, parts: int, reverse: bool = True, repeat: bool = False):
    """Writes ``src`` into ``parts`` files by ``key`` range, highest range
    first when ``reverse``; with ``repeat`` the first file is written again
    as a last file (a redelivery)."""
    os.makedirs(dst, exist_ok=True)
    con = duckdb.connect()
    lo, hi = con.execute(f"SELECT min({key}), max({key}) FROM '{src}'").fetchone()
    step = (hi - lo) // parts + 1
    order = list(range(parts))[::-1] if reverse else list(range(parts))
    paths = []
    for k, i in enumerate(order):
        p = os.path.join(dst, f"part-{k:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE {key} >= {lo + i * step} AND {key} < {lo + (i + 1) * step}"
                    f" OR ({i} = 0 AND {key} IS NULL)) TO '{p}' (FORMAT PARQUET)")
        paths.append(p)
        time.sleep(0.05)
    if repeat:
        con.execute(f"COPY (SELECT * FROM '{paths[0]}') TO '{os.path.join(dst, 'part-999.parquet')}' (FORMAT PARQUET)")
    return paths


def same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_stream_equals_batch(spark, data_dir, work, scale):
    folder = f"{data_dir}/{scale}"
    src = os.path.join(work, "src")
    split_table(f"{folder}/block_docs.parquet", src, "height", 3, repeat=True)
    store, cp = os.path.join(work, "store"), os.path.join(work, "cp")
    got = SD.stream_duplicate_txids(spark, src, store, cp, max_files=1)
    bf = BlockFrames(Tables(spark, folder).block_docs)
    same(got, AU.duplicate_txids(AU.txid_occurrences(bf.elements)))


def exchanges(df):
    """How often the physical plan of ``df`` shuffles rows."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_edges_are_compared_where_their_records_lie(spark):
    records = spark.createDataFrame([], ENRICHED)
    assert exchanges(G.transfer_edges(records)) == 1
    assert exchanges(G.address_flow_edges(records.repartition("block_height"))) == 1


def test_only_repeated_heights_of_streamed_documents_are_sorted(spark):
    docs = spark.createDataFrame(chain_rows(), BLOCK)
    one = docs.orderBy("height").limit(1).withColumn("hash", F.lit("~"))  # made up for the test: it wins at its height
    got = {r.height: r.hash for r in scan_blocks(docs.unionByName(one)).collect()}
    assert got == {r.height: r.hash for r in docs.collect()} | {r.height: r.hash for r in one.collect()}
    plan = scan_blocks(docs.unionByName(one))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
