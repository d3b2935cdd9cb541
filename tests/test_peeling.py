"""Peel chains against a walk from link to link, on transactions made up for the test."""

import random

from tests.chain_fixture import _tx
from utxoscope.operators.chain import BlockFrames
from utxoscope.operators.peeling import peel_chains, peel_links
from utxoscope.schemas import BLOCK


def walked(txs, min_links=2):
    """``txs``: {id: (height, spends or None, amounts)}"""
    links = {}
    for tx, (height, spends, amounts) in txs.items():
        paid = [(n, a) for n, a in enumerate(amounts) if a > 0]
        if spends is not None and len(spends) == 1 and len(paid) == 2:
            rest = max(paid, key=lambda x: (x[1], -x[0]))
            links[tx] = (height, spends[0], rest, min(a for _, a in paid))
    following = {}
    for tx in sorted(links, key=lambda t: (links[t][0], t)):
        parent, n = links[tx][1]
        if parent in links and links[parent][2][0] == n:
            following.setdefault(parent, tx)
    chains = set()
    for tx in links.keys() - set(following.values()):
        chain = [tx]
        while chain[-1] in following:
            chain.append(following[chain[-1]])
        if len(chain) >= min_links:
            last = chain[-1]
            chains.add((tx, last, links[tx][0], links[last][0], len(chain), sum(links[t][3] for t in chain), links[last][2][1]))
    return chains


def found(spark, docs, **kw):
    return {tuple(r) for r in peel_chains(peel_links(BlockFrames(spark.createDataFrame(docs, BLOCK)).kept), **kw).collect()}


def test_chains_equal_a_walk(spark):
    rnd = random.Random(3)
    txs = {"t0": (0, None, [500])}
    for i in range(1, 400):
        parent = f"t{max(0, i - rnd.choice([1, 1, 1, 1, 2, 9]))}"
        spends = [(parent, rnd.choice([0, 0, 0, 1]))] + ([("t0", 5)] if rnd.random() < 0.05 else [])
        txs[f"t{i}"] = (i // 7, spends, rnd.choice([[9, 4], [9, 4], [5, 5], [8, 0, 3], [2, 6], [4], [3, 2, 1]]))
    for i in range(1000, 1040):  # one long chain
        txs[f"t{i}"] = (90, [(f"t{i - 1}", 0)], [7, 1])
    for a, b in (("u", "v"), ("v", "w"), ("w", "u"), ("self", "self")):  # circles
        txs[a] = (91, [(b, 0)], [7, 1])
    docs = [{"height": h, "hash": f"h{h}", "time": 0, "tx": [_tx(t, s, [(f"a{n}", x) for n, x in enumerate(amounts)])
                                                            for t, (at, s, amounts) in txs.items() if at == h]}
            for h in sorted({x[0] for x in txs.values()})]
    again = {"height": 95, "hash": "again", "time": 0, "tx": [_tx("t1020", [("t1", 0)], [("A", 9)])]}  # counts at its lowest height only
    want = walked(txs)
    assert max(c[4] for c in want) >= 40
    assert found(spark, docs + docs[:3] + [again]) == want
    assert found(spark, docs, min_links=1) == walked(txs, 1)
    assert found(spark, [{**docs[0], "tx": None}]) == set()
