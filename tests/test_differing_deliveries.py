"""Streams equal the batch jobs when a later delivery differs from an earlier
one, and messages that are not whole records are set aside."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from utxoscope.sources.blocks import scan_blocks
from utxoscope.operators import audit as AU
from utxoscope.operators.chain import BlockFrames
from utxoscope.sources import txlog
from utxoscope.sources.tables import Tables
from utxoscope.streaming import duplicates


def same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def message(offset, tx, height, legs, **fields):
    record = {"tx_id": tx, "tx_index": 0, "timestamp": 1600000000, "block_height": height, "is_coinbase": False,
              "in_total_amount": 0, "out_total_amount": 1, "vins": [], "size": 1, "vsize": 1, "weight": 4,
              "vouts": [{"address": a, "amount": n, "tx_id": tx} for a, n in legs]} | fields
    return ("transactions", 0, offset, tx, record)


def frame(spark, messages):
    import json
    return spark.createDataFrame([(*m[:4], m[4] if isinstance(m[4], str) else json.dumps(m[4])) for m in messages],
                                 "topic string, partition int, offset long, key string, value string") \
        .withColumn("timestamp", F.timestamp_seconds(F.lit(1600000000)))


def test_repeats_in_a_losing_document_do_not_count(spark, sf001, tmp_path):
    docs = BlockFrames(Tables(spark, sf001).block_docs).blocks.orderBy("height").limit(2).cache()
    low, high = (r.height for r in docs.select("height").orderBy("height").collect())
    # made up for the test: the second height first arrives with the first one's transactions
    losing = docs.where(F.col("height") == low).withColumn("height", F.lit(high).cast("long")).withColumn("hash", F.lit("0"))
    store = os.path.join(str(tmp_path), "store")
    duplicates.duplicates_batch(docs.where(F.col("height") == low).unionByName(losing), store, 0)
    assert duplicates.duplicate_report(spark, store).count() > 0
    duplicates.duplicates_batch(docs.where(F.col("height") == high), store, 1)
    same(duplicates.duplicate_report(spark, store), AU.duplicate_txids(AU.txid_occurrences(BlockFrames(docs).elements)))


def test_only_whole_records_are_decoded(spark):
    import json
    good = message(0, "t0", 1, [('say "tx_id": 5', 2)])
    text = json.dumps(good[4])
    # corrupted texts made up for the test
    bad = [text + " trailing", text + text, text + "," + text, text[:-5], "", "null", text.replace('"tx_id": "t0"', '"tx_id": 7', 1),
           json.dumps(message(0, "t", 1, [], vouts=[{"address": "A", "amount": 1}])[4])]
    found = txlog.decode_messages(frame(spark, [good, *[("transactions", 0, i + 1, "k", b) for i, b in enumerate(bad)]]))
    assert [r.offset for r in found.where("decoded").collect()] == [0]
    assert txlog.quarantined_messages(found).count() == len(bad)


def test_documents_in_files_stay_where_they_lie(spark, data_dir):
    docs = Tables(spark, f"{data_dir}/odd").block_docs
    kept = scan_blocks(docs)
    plan = kept._jdf.queryExecution().toString()
    assert "Window" not in plan and "LeftAnti" in plan
    moved = scan_blocks(docs.union(docs))  # not straight from files, so whole documents are sorted
    columns = ["height", "hash", "previousblockhash", "time", "nonce"]
    assert "Window" in moved._jdf.queryExecution().toString()
    assert sorted(rows_of_spark(kept.select(columns)), key=repr) == sorted(rows_of_spark(moved.select(columns)), key=repr)
