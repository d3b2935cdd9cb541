"""Inputs that are clean or nearly empty, and sessions outside UTC."""


import pytest
from pyspark.sql import functions as F

from utxoscope.operators.ledger import month_of
from utxoscope.operators.pagerank import pagerank
from utxoscope.plans import block_jobs
from utxoscope.sources import sinks, txlog
from utxoscope.sources.tables import read_table


def test_second_message_gets_a_new_offset(spark, tmp_path):
    one = spark.range(1).coalesce(1).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit("k").alias("key"), F.lit("{}").alias("value"),
        F.timestamp_seconds(F.lit(0)).alias("timestamp"))
    path = str(tmp_path / "log")
    sinks.append_messages(one, path)
    sinks.append_messages(one, path)
    assert sorted(r.offset for r in spark.read.parquet(path).collect()) == [0, 1]


def test_report_without_repeats_reads_back_empty(spark, tmp_path):
    rows = spark.createDataFrame([], "txid string, first_height long, duplicate_height long")
    path = str(tmp_path / "report")
    assert sinks.write_duplicate_report(rows, path) == 0
    assert spark.read.schema(rows.schema).option("header", True).csv(path).count() == 0


def test_months_are_utc_in_any_session(spark, sf001):
    first = block_jobs.blocks_between(spark, sf001).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(month_of(F.timestamp_seconds(F.lit(1612141200))).alias("m")).first()  # 2021-02-01 01:00 UTC
        assert row.m == "202102"
        assert block_jobs.blocks_between(spark, sf001).count() == first > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pagerank_says_when_it_has_not_converged(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1)], "src string, dst string, w long")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=1)


def test_unreported_sizes_survive_the_log(spark, sf001):
    records = txlog.read_transactions(read_table(spark, sf001, "tx_log")).limit(3) \
        .withColumn("size", F.lit(None).cast("long")).withColumn("vsize", F.lit(None).cast("long"))
    messages = txlog.to_messages(records).withColumn("offset", F.monotonically_increasing_id())
    back = txlog.read_transactions(messages)
    assert back.count() == 3 and back.where("size IS NULL AND vsize IS NULL").count() == 3
    broken = messages.withColumn("value", F.regexp_replace("value", '"size":null', '"size":"many"'))
    assert txlog.read_transactions(broken).count() == 0
    missing = messages.withColumn("value", F.regexp_replace("value", '"size":null,', ""))
    assert txlog.read_transactions(missing).count() == 0
