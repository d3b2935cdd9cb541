"""Sinks: reruns append nothing, compaction is idempotent, guards hold."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from utxoscope.operators import graph as G
from utxoscope.operators.txlog_frames import LogFrames
from utxoscope.plans import block_jobs as BJ
from utxoscope.plans import log_jobs as LJ
from utxoscope.sources import sinks as S
from utxoscope.sources.tables import Tables


def test_duplicate_report_rerun_appends_nothing(spark):
    d = tempfile.mkdtemp()
    rows = spark.createDataFrame([("x", 1, 5), ("y", 2, 9)], "txid string, first_height bigint, duplicate_height bigint")
    path = os.path.join(d, "report.csv")
    assert S.write_duplicate_report(rows, path) == 2
    assert S.write_duplicate_report(rows, path) == 0
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["txid", "first_height", "duplicate_height"] and back.count() == 2


def test_compaction_twice_gives_same_rows(spark, sf001):
    d = tempfile.mkdtemp()
    from utxoscope.sources import dump as D
    versions = D.index_versions(D.parse_dump_lines(Tables(spark, sf001).dump_lines))
    S.write_output_index(versions, os.path.join(d, "v0"))
    once = BJ.compact_index(spark, os.path.join(d, "v0"), os.path.join(d, "v1"))
    twice = BJ.compact_index(spark, os.path.join(d, "v1"), os.path.join(d, "v2"))
    assert sorted(rows_of_spark(once)) == sorted(rows_of_spark(twice))
    assert once.count() == once.select("tx_id", "n").distinct().count()
    assert spark.read.parquet(os.path.join(d, "v0")).count() == versions.count()


def test_negative_balance_fails_the_write(spark):
    d = tempfile.mkdtemp()
    ch = spark.createDataFrame([("a", 1, "t", 0, "transfer", -5)],
                               "address string, block_height bigint, tx_id string, tx_index bigint, event string, balance_delta bigint")
    bad = spark.createDataFrame([("a", 1, -5)], "address string, block_height bigint, balance bigint")
    with pytest.raises(Exception):
        S.write_balances(ch, bad, d, version=1)


def test_graph_merge_is_idempotent(spark, sf001):
    d = os.path.join(tempfile.mkdtemp(), "graph")
    recs = LogFrames(messages=Tables(spark, sf001).tx_log).records
    LJ.merge_graph(recs, d)
    first = spark.read.parquet(os.path.join(d, "edges")).count()
    LJ.merge_graph(recs, d)
    assert spark.read.parquet(os.path.join(d, "edges")).count() == first
    tv = spark.read.parquet(os.path.join(d, "transaction_vertices"))
    assert tv.count() == tv.select("tx_id").distinct().count() == G.transaction_vertices(recs).count()


def test_ledger_writes_nothing_for_empty_input(spark):
    d = tempfile.mkdtemp()
    recs = LogFrames(messages=spark.createDataFrame(
        [], "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")).records
    from utxoscope.operators import ledger as L
    assert not S.write_ledger(L.block_dimension(recs), L.transaction_facts(recs), L.input_rows(recs),
                              L.output_rows(recs), d, version=1)
    assert os.listdir(d) == []


def test_published_messages_decode_back(spark, sf001):
    from utxoscope.sources.txlog import read_transactions
    msgs = BJ.publish_transactions(spark, sf001)
    enriched = BJ.enrich_transactions(spark, sf001)
    back = read_transactions(msgs.withColumn("offset", F.monotonically_increasing_id()))
    assert sorted(rows_of_spark(back), key=repr) == sorted(rows_of_spark(enriched), key=repr)
    assert msgs.where("topic <> 'transactions' OR key IS NULL").count() == 0


def test_large_month_is_written_by_several_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    from utxoscope.sources.sinks import write_ledger

    rows = spark.range(0, 60_000, 1, 4).select(
        F.col("id").alias("block_height"), F.sha2(F.col("id").cast("string"), 256).alias("tx_id"), F.lit(0).alias("tx_index"),
        F.timestamp_seconds(F.lit(1600000000)).alias("block_timestamp"), F.lit(0).alias("vin_index"), F.lit(0).alias("vout_index"))
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
    try:
        write_ledger(rows, rows, rows, rows, str(tmp_path), 1)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    assert len(list((tmp_path / "transactions").glob("month=202009/*.parquet"))) > 1
    for file in (tmp_path / "transactions").glob("month=*/*.parquet"):
        heights = [r[0] for r in spark.read.parquet(str(file)).select("block_height").coalesce(1).collect()]
        assert heights == sorted(heights)
