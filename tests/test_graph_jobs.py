"""The iterative graph jobs (PageRank, common-input clusters, downstream
reach) against plain-Python versions computed from the DuckDB formulation of
the same edges and legs."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tests.compare import duck
from utxoscope.operators import clusters as CL
from utxoscope.operators import pagerank as PR
from utxoscope.operators import reach as RE
from utxoscope.plans import log_jobs as LJ

SCALES = ["sf0.001", "odd"]


def brute_pagerank(pairs: dict, damping: float = 0.85, tol: float = 1e-13) -> dict:
    """Power iteration over {(src, dst): weight}; self-loops already removed."""
    nodes = sorted({s for s, _ in pairs} | {t for _, t in pairs})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (s, _), w in pairs.items():
        out[idx[s]] += w
    src = np.array([idx[s] for s, _ in pairs], dtype=int)
    dst = np.array([idx[t] for _, t in pairs], dtype=int)
    w = np.array(list(pairs.values()), dtype=float)
    keep = (w > 0) & (out[src] > 0)
    src, dst, p = src[keep], dst[keep], w[keep] / out[src[keep]]
    dangling = out <= 0
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        new = np.full(n, (1 - damping) / n + damping * r[dangling].sum() / n)
        np.add.at(new, dst, damping * p * r[src])
        done = np.abs(new - r).max() <= tol
        r = new
        if done:
            break
    return dict(zip(nodes, r))


def _pairs(folder: str) -> dict:
    _, rows = duck(folder, LJ.ADDRESS_FLOW_EDGES_SQL)
    pairs = defaultdict(float)
    for src, dst, amount, _h in rows:
        if src != dst:
            pairs[(src, dst)] += amount
    return pairs


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_matches_power_iteration(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = brute_pagerank(_pairs(folder))
    got = {r.address: r.rank for r in LJ.address_pagerank(spark, folder).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, r in want.items():
        assert abs(got[a] - r) < 1e-8, (a, got[a], r)


@pytest.mark.parametrize("partitions", [None, 1, 5])
def test_pagerank_dangling_and_cycle(spark, partitions):
    # a -> b (weight 3), a -> c (weight 1), b -> a, c has no out-edges, d -> d is dropped
    edges = spark.createDataFrame(
        [("a", "b", 2), ("a", "b", 1), ("a", "c", 1), ("b", "a", 5), ("d", "d", 9), ("e", "c", 4)],
        "src string, dst string, amount bigint")
    got = {r.address: r.rank for r in PR.pagerank(PR.payment_graph(edges), partitions=partitions).collect()}
    want = brute_pagerank({("a", "b"): 3.0, ("a", "c"): 1.0, ("b", "a"): 5.0, ("e", "c"): 4.0})
    assert set(got) == {"a", "b", "c", "e"}
    for a, r in want.items():
        assert abs(got[a] - r) < 1e-9


def brute_clusters(addresses: set, groups: list[list[str]]) -> dict:
    parent = {a: a for a in addresses}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in groups:
        g = [a for a in g if a is not None and not a.startswith("unknown-")]
        for a in g[1:]:
            ra, rb = find(g[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for a in addresses:
        comp[find(a)].append(a)
    out = {}
    for members in comp.values():
        cid = min(members)
        for a in members:
            out[a] = (cid, len(members))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_clusters_match_union_find(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    _, touched = duck(folder, LJ.TOUCHED_ADDRESSES_SQL)
    _, legs = duck(folder, LJ.LOG_RECORDS_SQL + """
        SELECT tx_id, block_height, list(address ORDER BY pos) FROM legs
        WHERE side = 'in' AND NOT is_coinbase GROUP BY ALL""")
    want = brute_clusters({a for (a,) in touched if a is not None}, [g for *_k, g in legs])
    got = {r.address: (r.cluster_id, r.size) for r in LJ.address_clusters(spark, folder).collect()}
    assert got == want


def test_clusters_chain_across_transactions(spark):
    links = spark.createDataFrame([("e", "d"), ("d", "c"), ("c", "b"), ("g", "f")], "a string, b string")
    addrs = spark.createDataFrame([(x,) for x in "bcdefgh"], "address string")
    got = {r.address: (r.cluster_id, r.size) for r in CL.address_clusters(addrs, links).collect()}
    assert got == {"b": ("b", 4), "c": ("b", 4), "d": ("b", 4), "e": ("b", 4),
                   "f": ("f", 2), "g": ("f", 2), "h": ("h", 1)}


def brute_reach(seeds: list[str], edges: list[tuple], max_hops: int = 3) -> dict:
    out_edges = defaultdict(list)
    for s, t, h in set(edges):
        out_edges[s].append((t, h))
    best = {}
    for seed in set(seeds):
        level = {seed: None}
        for hop in range(1, max_hops + 1):
            nxt = {}
            for u, r in level.items():
                for v, h in out_edges[u]:
                    if r is None or h >= r:
                        nxt[v] = min(nxt.get(v, h), h)
            for v, h in nxt.items():
                if (seed, v) not in best:
                    best[(seed, v)] = (hop, h)
            level = nxt
    return best


@pytest.mark.parametrize("scale", SCALES)
def test_reach_matches_level_walk(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    _, rows = duck(folder, LJ.ADDRESS_FLOW_EDGES_SQL)
    seeds = [a for (a,) in duckdb.sql(
        f"SELECT address FROM read_parquet('{folder}/watch_addresses.parquet')").fetchall()]
    want = brute_reach(seeds, [(s, t, h) for s, t, _a, h in rows])
    got = {(r.seed, r.address): (r.hops, r.reach_height)
           for r in LJ.downstream_reach(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_cluster_flows_match_union_find(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    _, touched = duck(folder, LJ.TOUCHED_ADDRESSES_SQL)
    _, legs = duck(folder, LJ.LOG_RECORDS_SQL + """
        SELECT block_height, tx_id, strftime(make_timestamp(timestamp * 1000000), '%Y%m'), side,
               address, amount
        FROM legs WHERE NOT is_coinbase""")
    ins, outs, month = defaultdict(list), defaultdict(list), {}
    for h, t, m, side, a, amount in legs:
        month[(h, t)] = m
        (ins if side == "in" else outs)[(h, t)].append((a, amount))
    _, recs = duck(folder, LJ.LOG_RECORDS_SQL + "SELECT block_height, tx_id FROM rec WHERE NOT is_coinbase")
    comp = brute_clusters({a for (a,) in touched if a is not None},
                          [[a for a, _ in v] for v in ins.values()])
    want = defaultdict(lambda: [0, set()])
    for h, t in recs:
        known = [a for a, _ in ins[(h, t)] if a is not None and not a.startswith("unknown-")]
        src = comp[min(known)][0] if known else None
        for a, amount in outs[(h, t)]:
            key = (month[(h, t)], src, comp[a][0])
            want[key][0] += amount
            want[key][1].add((h, t))
    want = {k: (v[0], len(v[1])) for k, v in want.items()}
    got = {(r.month, r.src_cluster, r.dst_cluster): (r.amount, r.tx_count)
           for r in LJ.cluster_flows(spark, folder).collect()}
    assert got == want


def test_reach_of_many_seeds_takes_one_row_per_busy_address(spark, monkeypatch):
    kept, store = [], RE.stored

    def keep(df):
        kept.append(store(df))
        return kept[-1]

    monkeypatch.setattr(RE, "stored", keep)
    leg = "array<struct<address:string>>"
    records = spark.createDataFrame(
        [(5, f"t{i}", [(f"s{i}",)], [("busy",)]) for i in range(40)] + [(4, "early", [("busy",)], [("x",)]), (6, "late", [("busy",)], [("y",)])],
        f"block_height long, tx_id string, vins {leg}, vouts {leg}")
    seeds = spark.createDataFrame([(f"s{i}",) for i in range(40)], "address string")
    got = {tuple(r) for r in RE.downstream_reach(seeds, records, 2).collect()}
    assert got == {(f"s{i}", a, hops, h) for i in range(40) for a, hops, h in (("busy", 1, 5), ("y", 2, 6))}
    assert [df.count() for df in kept if "seeds" in df.columns] == [1, 1]


def test_pagerank_rounds_move_numbers_only(spark, monkeypatch):
    kinds, store = [], PR.stored

    def keep(df):
        kinds.extend(t for _, t in df.dtypes)
        return store(df)

    monkeypatch.setattr(PR, "stored", keep)
    graph = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 2.0), ("b", "c", 2.0)], "src string, dst string, w double")
    assert sum(r["rank"] for r in PR.pagerank(graph, tol=1e-3).collect()) == pytest.approx(1)
    assert kinds and "string" not in kinds
