"""Taint, lost payments and reconciliation on small chains made up for the tests."""

import random
from collections import defaultdict

import pytest

from tests.chain_fixture import _tx, chain_rows, empty_dump
from utxoscope.operators import audit, reorgs, taint
from utxoscope.operators.analytics import utxo_set
from utxoscope.operators.chain import BlockFrames
from utxoscope.operators.resolve import block_outputs
from utxoscope.plans import block_jobs as BJ
from utxoscope.schemas import BLOCK

RESOLVED = "block_height long, tx_id string, pos long, prev_tx_id string, prev_n long, address string, amount long, resolved_from string"


def solved(inputs, watched):
    """Shares by repeating the rules for every transaction until nothing changes."""
    spends = defaultdict(list)
    for _, tx, _, prev, _, address, amount, source in inputs:
        spends[tx].append((prev, address, amount, source))
    share = defaultdict(float)
    for _ in range(2000):
        for tx, rows in spends.items():
            total = sum(r[2] for r in rows)
            gain = sum(a * (0 if s == "unknown" else 1 if w in watched else share[p]) for p, w, a, s in rows)
            share[tx] = gain / total if total else 0.0
    return {tx: s for tx, s in share.items() if s > 0}


@pytest.mark.parametrize("circular", [False, True])
def test_shares_equal_repeated_rules(spark, circular):
    rnd = random.Random(4)
    inputs = []
    for tx in range(1, 40):
        for pos in range(rnd.randrange(1, 4)):
            prev = rnd.randrange(40) if circular else rnd.randrange(tx)
            inputs.append((tx, f"t{tx}", pos, f"t{prev}", pos, rnd.choice(["w", "a", "b", "c", "d"]) if prev < 6 else "a",
                           rnd.choice([0, 1, 50, 900]), rnd.choice(["index", "block", "block", "unknown"])))
    transactions = spark.createDataFrame([(h, f"t{h}", h == 0) for h in range(40)] + [(90, "t7", False)],
                                         "block_height long, tx_id string, is_coinbase boolean")
    late = [(90, "t7", 0, "t1", 0, "w", 5, "block")]  # a repeated id counts at its lowest height only
    resolved = spark.createDataFrame(inputs + late, RESOLVED)
    watched = spark.createDataFrame([("w",), ("w",), ("W",)], "address string")
    got = taint.transaction_shares(*taint.spending_flows(resolved, transactions, watched))
    assert {r.tx_id: r.share for r in got.collect()} == pytest.approx(solved(inputs, {"w"}), abs=1e-9)


def test_tainted_outputs_are_unspent_and_weighted(spark):
    utxo = spark.createDataFrame([("t1", 0, "w", 10), ("t1", 1, "a", 10), ("t2", 0, "a", 7)], "tx_id string, n long, address string, amount long")
    shares = spark.createDataFrame([("t1", 0.5)], "tx_id string, share double")
    got = taint.tainted_outputs(utxo, shares, spark.createDataFrame([("w",)], "address string"))
    assert {tuple(r) for r in got.collect()} == {("t1", 0, "w", 10, 1.0, 10.0), ("t1", 1, "a", 10, 0.5, 5.0)}


def block(height, hash_, txs):
    return {"height": height, "hash": hash_, "previousblockhash": None, "time": 0, "nonce": 0, "difficulty": 1.0, "tx": txs}


def test_lost_id_that_returns_elsewhere_is_not_lost(spark):
    docs = [
        block(1, "a", [_tx("back", [("x", 0)], [("A", 5)]), _tx("gone", [("y", 1)], [("A", 6), ("B", 1)]), _tx("open", [("z", 0)], [("A", 2)]),
                       _tx("mint", None, [("P", 50)])]),
        block(1, "b", [_tx("other", [("y", 1)], [("C", 7)]), _tx("another", [("q", 0), ("y", 1)], [("C", 7)])]),
        block(2, "c", [_tx("back", [("x", 0)], [("A", 5)])]),
    ]
    got = reorgs.reorg_losses(reorgs.rival_transactions(spark.createDataFrame(docs + docs[:1], BLOCK)))
    assert {tuple(r) for r in got.collect()} == {
        (1, "gone", 7, False, "another"), (1, "open", 2, False, None), (1, "mint", 50, True, None)}


def unbalanced(spark, docs, dump):
    bf = BlockFrames(spark.createDataFrame(docs, BLOCK), dump)
    utxo = utxo_set(bf.index, block_outputs(bf.kept_outputs), bf.spent_outpoints)
    return {r.address: r.difference for r in audit.unbalanced_addresses(bf.index, bf.kept_outputs, bf.legs, utxo).collect()}


def test_each_cause_of_unbalanced_books_is_found(spark):
    docs = chain_rows()
    assert unbalanced(spark, docs, empty_dump(spark)) == {}
    assert unbalanced(spark, docs + docs, empty_dump(spark)) == {}
    old = spark.createDataFrame([(1, 1, "old;0;70;p;O")], "line_id long, load_version long, line string")
    assert unbalanced(spark, docs, old) == {}
    wrong = spark.createDataFrame([(1, 1, "t5;0;6000;p;E")], "line_id long, load_version long, line string")
    assert unbalanced(spark, docs, wrong) == {"E": -10}
    twice = chain_rows()
    twice[2]["tx"].append(_tx("t6", [("t4", 0)], [("F", 6000)]))
    assert unbalanced(spark, twice, empty_dump(spark)) == {"D": -6000}
    again = chain_rows()
    again[2]["tx"].append({**_tx("t0", None, [("A", 5000)])})
    assert unbalanced(spark, again, empty_dump(spark)) == {"A": 5000}


def test_last_cohorts_add_up_to_the_unspent_outputs(spark, sf001):
    rows = BJ.coin_cohorts(spark, sf001).collect()
    last = max(r.month for r in rows)
    utxo = BJ.utxo_set(spark, sf001).selectExpr("sum(amount) AS amount", "count(*) AS n").first()
    assert (sum(r.amount for r in rows if r.month == last), sum(r.outputs for r in rows if r.month == last)) == tuple(utxo)
