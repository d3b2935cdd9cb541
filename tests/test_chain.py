"""The hand-worked chain end to end: legs, fees, changes, balances, graph."""

import pytest
from pyspark.sql import functions as F

from tests.chain_fixture import chain_docs, empty_dump
from utxoscope.operators import balances as BAL
from utxoscope.operators import graph as G
from utxoscope.operators import ledger as L
from utxoscope.operators.chain import BlockFrames


@pytest.fixture(scope="module")
def records(spark):
    bf = BlockFrames(chain_docs(spark), empty_dump(spark))
    return bf.enriched.cache()


def test_enriched_legs_and_fees(records):
    facts = {r["tx_id"]: r for r in L.transaction_facts(records).collect()}
    assert {k: v["fee_amount"] for k, v in facts.items()} == \
        {"t0": 0, "t1": 0, "t2": 100, "t3": 0, "t4": 50, "t5": 10}
    t4 = records.where("tx_id = 't4'").first()
    assert [(x.address, x.amount) for x in t4.vins] == [("C", 1500), ("B", 5000)]
    assert [(x.address, x.amount) for x in t4.vouts] == [("D", 6000), ("C", 450)]
    t1 = records.where("tx_id = 't1'").first()
    assert [(x.address, x.amount) for x in t1.vouts] == [("B", 5000)]
    assert t1.vins == []


def test_changes_sum_to_minted_minus_fees(records):
    ch = BAL.balance_changes(records)
    assert ch.count() == 12
    assert ch.agg(F.sum("balance_delta")).first()[0] == 15000 - 160


def test_running_balances(records):
    net = BAL.block_net_changes(BAL.balance_changes(records))
    got = {(r.address, r.block_height): r.balance for r in BAL.running_balances(net, bucket_size=1).collect()}
    assert got == {("A", 0): 5000, ("A", 1): 3400, ("A", 2): 8400, ("B", 1): 5000, ("B", 2): 0,
                   ("C", 1): 1500, ("C", 2): 450, ("D", 2): 0, ("E", 2): 5990}
    guarded = {(r.address, r.block_height): r.balance for r in BAL.guarded_balances(net).collect()}
    assert guarded == got


def test_flow_edges(records):
    got = {tuple(r) for r in G.address_flow_edges(records).collect()}
    assert got == {("A", "C", 1500, 1), ("A", "A", 3400, 1), ("B", "D", 6000, 2), ("C", "D", 6000, 2),
                   ("B", "C", 450, 2), ("C", "C", 450, 2), ("D", "E", 5990, 2)}


def test_transfer_edges_and_vertices(records):
    assert G.transfer_edges(records).count() == 9
    assert G.transfer_edges(records, one_sided=True).count() == 12
    assert G.transaction_vertices(records).count() == 6


def test_spend_within_block_resolves_from_blocks(spark):
    bf = BlockFrames(chain_docs(spark), empty_dump(spark))
    t5 = bf.resolved.where("tx_id = 't5'").first()
    assert (t5.address, t5.amount, t5.resolved_from, t5.created_height) == ("D", 6000, "block", 2)
