"""Records that the log lost are published again, once."""

from pyspark.sql import functions as F

from tests.chain_fixture import chain_docs, empty_dump
from tests.compare import rows_of_spark
from utxoscope.operators.chain import BlockFrames
from utxoscope.plans.progress_jobs import republish_missing
from utxoscope.sources import sinks
from utxoscope.sources.txlog import to_messages


def test_lost_and_damaged_records_return_once(spark, tmp_path):
    docs, dump = chain_docs(spark), empty_dump(spark)
    full = BlockFrames(docs, dump).enriched
    log = to_messages(full.where("tx_id != 't4'")).withColumn("offset", F.monotonically_increasing_id()) \
        .withColumn("value", F.when(F.col("key") == "t2", F.expr("left(value, 30)"))
                    .when(F.col("key") == "t5", F.regexp_replace("value", '"weight":600', '"weight":601')).otherwise(F.col("value"))).cache()
    # height 0 is not recorded, 7 has no block; other networks do not count
    done = spark.createDataFrame([(1, "transactions", "bitcoin"), (2, "transactions", "bitcoin"), (2, "transactions", "bitcoin"),
                                  (7, "transactions", "bitcoin"), (0, "transactions", "other")], "block_height long, topic string, network string")
    log = log.where("key != 't0'")
    got = republish_missing(docs, dump, log, done, str(tmp_path))
    want = full.where("tx_id IN ('t2', 't4')")
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want.select(*got.columns)))
    assert [r[0] for r in spark.read.parquet(str(tmp_path / "unrepairable")).collect()] == [7]
    assert republish_missing(docs, dump, log, done, str(tmp_path)).count() == 0


def test_documents_stay_in_place_while_damaged_blocks_are_picked(spark, tmp_path, monkeypatch):
    """Also with a block that comes twice and one without height."""
    docs, dump = chain_docs(spark), empty_dump(spark)
    path = str(tmp_path / "blocks")
    docs.unionByName(docs.where("height = 2")).unionByName(docs.where("height = 1").withColumn("height", F.lit(None).cast("long"))).write.parquet(path)
    full = BlockFrames(docs, dump).enriched
    log = to_messages(full.where("block_height = 1")).withColumn("offset", F.monotonically_increasing_id()).cache()
    done = spark.createDataFrame([(h, "transactions", "bitcoin") for h in (1, 2)], "block_height long, topic string, network string")
    plans, append = [], sinks.append_messages

    def seen(messages, *args):
        plans.append(messages._jdf.queryExecution().executedPlan().toString())
        return append(messages, *args)

    monkeypatch.setattr(sinks, "append_messages", seen)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = rows_of_spark(republish_missing(spark.read.parquet(path), dump, log, done, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert sorted(got) == sorted(rows_of_spark(full.where("block_height = 2")))
    assert len(plans) == 1 and "SortMergeJoin [height" not in plans[0]
