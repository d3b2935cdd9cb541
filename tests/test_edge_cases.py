"""Boundary cases of single operators, on rows built here."""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from tests.chain_fixture import chain_rows, empty_dump
from utxoscope.functions import ranges as RG
from utxoscope.functions.amounts import to_satoshi
from utxoscope.operators import audit as AU
from utxoscope.operators import balances as BAL
from utxoscope.operators import blocks as B
from utxoscope.operators.chain import BlockFrames
from utxoscope.schemas import BLOCK
from utxoscope.sources import dump as D


def test_dump_lines_parse(spark):
    lines = spark.createDataFrame(
        [(1, 1, "aa;0;5000;76a9; A "), (2, 1, "bb;1;7;6a;"), (3, 1, "cc;0"), (4, 1, "dd;x;5;k;a"),
         (5, 1, " ee ; 2 ; 9 ; k ; B ;extra")], "line_id bigint, load_version bigint, line string")
    got = {r.line_id: r for r in D.scan_outputs_csv(lines).collect()}
    assert (got[1].ok, got[1].tx_id, got[1].n, got[1].value, got[1].address) == (True, "aa", 0, 5000, "A")
    assert (got[2].ok, got[2].address) == (True, "")
    assert (got[3].ok, got[3].tx_id) == (False, None)
    assert got[4].ok is False
    assert (got[5].tx_id, got[5].n, got[5].address) == ("ee", 2, "B")


def test_index_keeps_newest_version(spark):
    lines = spark.createDataFrame(
        [(1, 1, "aa;0;10;k;A"), (2, 2, "aa;0;20;k;B"), (3, 2, "aa;0;30;k;C"), (4, 1, "aa;0;10;k;A")],
        "line_id bigint, load_version bigint, line string")
    got = [tuple(r) for r in D.load_output_index(lines).collect()]
    assert got == [("aa", 0, 30, "C", 2)]


def test_malformed_rejected_and_positions_kept(spark):
    rows = chain_rows()
    rows[2]["tx"][1]["vout"][1]["value"] = None
    docs = spark.createDataFrame(rows, BLOCK)
    bf = BlockFrames(docs, empty_dump(spark))
    rej = [tuple(r) for r in B.reject_malformed(bf.elements).collect()]
    assert rej == [(2, 1, "t4", "bad_output")]
    kept = {(r.block_height, r.tx_id): r.tx_index for r in bf.transactions.collect()}
    assert kept[(2, "t5")] == 2 and (2, "t4") not in kept


def test_unknown_input_gives_negative_fee(spark):
    rows = chain_rows()
    rows[2]["tx"][2]["vin"][0]["txid"] = "zz"
    bf = BlockFrames(spark.createDataFrame(rows, BLOCK), empty_dump(spark))
    t5 = bf.resolved.where("tx_id = 't5'").first()
    assert (t5.address, t5.amount, t5.resolved_from) == ("unknown-zz", 0, "unknown")
    rec = bf.enriched.where("tx_id = 't5'").first()
    assert rec.vins == [] and rec.in_total_amount - rec.out_total_amount == -5990


def test_index_wins_over_blocks(spark):
    lines = spark.createDataFrame([(1, 1, "t4;0;7;k;Q")], "line_id bigint, load_version bigint, line string")
    bf = BlockFrames(spark.createDataFrame(chain_rows(), BLOCK), lines)
    t5 = bf.resolved.where("tx_id = 't5'").first()
    assert (t5.address, t5.amount, t5.resolved_from) == ("Q", 7, "index")


def test_known_duplicates(spark):
    ids = ["d5d27987d2a3dfc724e359870c6644b40e497bdc0589a033220fe15429d88599",
           "e3bf3d07d4b0375638d5f1db5255fe07ba2c4cb067cd81b84ee974b6585fb468"]
    df = spark.createDataFrame([(ids[0], 91722), (ids[1], 91812), (ids[0], 91842), ("x", 91722)],
                               "tx_id string, block_height bigint")
    got = sorted(tuple(r) for r in B.drop_known_duplicates(df).collect())
    assert got == [(ids[0], 91842), ("x", 91722)]


def test_latest_version(spark):
    st = spark.createDataFrame([("a", 1, 5, 1), ("a", 1, 7, 2), ("a", 1, 7, 2)],
                               "address string, block_height bigint, balance bigint, _version bigint")
    assert [tuple(r) for r in BAL.latest_version(st).collect()] == [("a", 1, 7, 2)]


def test_guard_forgets_refused_delta(spark):
    net = spark.createDataFrame([("a", 1, 10), ("a", 2, -15), ("a", 3, 3)],
                                "address string, block_height bigint, net bigint")
    run = {r.block_height: r.balance for r in BAL.running_balances(net, bucket_size=2).collect()}
    assert run == {1: 10, 2: -5, 3: -2}
    g = {r.block_height: r.balance for r in BAL.guarded_balances(net, bucket_size=2).collect()}
    assert g == {1: 10, 3: 13}


def test_duplicate_horizon(spark):
    occ = spark.createDataFrame([("x", 1), ("x", 2000), ("y", 1000), ("y", 2001)], "txid string, height bigint")
    exact = sorted(tuple(r) for r in AU.duplicate_txids(occ).collect())
    assert exact == [("x", 1, 2000), ("y", 1000, 2001)]
    limited = sorted(tuple(r) for r in AU.duplicate_txids(occ, horizon=1000).collect())
    assert limited == [("x", 1, 2000)]


def test_to_satoshi_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.3"),), (Decimal("0.29"),), (Decimal("0.00000001"),)],
                               "v decimal(16,8)")
    assert [r[0] for r in df.select(to_satoshi(F.col("v"))).collect()] == [30000000, 29000000, 1]


def test_height_ranges(spark):
    df = spark.createDataFrame([(52559,), (52560,), (9999999,)], "h bigint")
    got = df.select(RG.range_id(F.col("h")), RG.align_up(F.col("h"))).collect()
    assert [r[0] for r in got] == [0, 1, 38]
    assert got[1][1] == 105120


def test_balances_at_carries_forward_and_starts_late(spark):
    # a: rows at 3, 5, 12; b: only at 20; snapshots 4, 10, 12, 30
    bal = spark.createDataFrame([("a", 3, 7), ("a", 5, 9), ("a", 12, 1), ("b", 20, 4)],
                                "address string, block_height bigint, balance bigint")
    got = sorted(tuple(r) for r in BAL.balances_at(bal, [30, 4, 10, 12, 10]).collect())
    assert got == [("a", 4, 7, 3), ("a", 10, 9, 5), ("a", 12, 1, 12), ("a", 30, 1, 12),
                   ("b", 30, 4, 20)]
    assert BAL.balances_at(bal, []).count() == 0
    assert BAL.balances_at(bal, [1]).count() == 0


def test_fee_rate_buckets_at_edges(spark):
    from utxoscope.operators import analytics as AN
    # rates -1, 0, 0.5, 1, 999.9, 1000, 5000 sat/vB and one coinbase that is not counted
    facts = spark.createDataFrame(
        [(False, -10, 10), (False, 0, 10), (False, 5, 10), (False, 10, 10), (False, 9999, 10),
         (False, 10000, 10), (False, 50000, 10), (True, 0, 10)],
        "is_coinbase boolean, fee_amount bigint, vsize bigint") \
        .withColumn("block_height", F.lit(1).cast("long")) \
        .withColumn("block_timestamp", F.to_timestamp(F.lit("2021-03-04 05:06:07")))
    got = sorted(tuple(r) for r in AN.fee_rate_histogram(facts).collect())
    assert got == [("202103", 0, None, 0.0, 1), ("202103", 1, 0.0, 1.0, 2), ("202103", 2, 1.0, 2.0, 1),
                   ("202103", 10, 500.0, 1000.0, 1), ("202103", 11, 1000.0, None, 2)]


def test_differing_deliveries(spark):
    docs = spark.createDataFrame(chain_rows(), BLOCK)
    again = docs.where("height = 1")
    other = again.withColumn("nonce", F.col("nonce") + 1)
    got = AU.differing_deliveries(docs.unionByName(again).unionByName(other)).collect()
    assert sorted((r.height, r.nonce, r.copies, r.kept) for r in got) == [(1, 1, 2, False), (1, 2, 1, True)]
    assert AU.differing_deliveries(docs.unionByName(again)).count() == 0


def test_exploded_legs_leave_their_transaction_behind(spark):
    valid = BlockFrames(spark.createDataFrame(chain_rows(), BLOCK)).valid
    for legs, name in ((B.raw_outputs(valid), "vout"), (B.flatten_inputs(valid), "vin")):
        plan = legs._jdf.queryExecution().executedPlan().toString()
        carried = re.search(rf"Generate posexplode\({name}#\d+\), \[([^]]*)\]", plan)
        assert carried and not re.search(r"\bt#", carried[1])
