"""Communities against the sequential Louvain method."""

import random
from collections import defaultdict

import pytest

from utxoscope.operators import communities as CO
from utxoscope.operators.communities import communities
from utxoscope.operators.pagerank import payment_graph
from utxoscope.plans.common import log_frames


def neighbours(edges):
    near = defaultdict(lambda: defaultdict(float))
    for a, b, w in edges:
        if a != b:
            near[a][b] += w
            near[b][a] += w
    return near


def modularity(near, label):
    total = sum(w for n in near.values() for w in n.values())
    inside = sum(w for a, n in near.items() for b, w in n.items() if label[a] == label[b])
    weight = defaultdict(float)
    for a, n in near.items():
        weight[label[a]] += sum(n.values())
    return inside / total - sum((w / total) ** 2 for w in weight.values())


def louvain(edges):
    graph, label = neighbours(edges), {}
    whole = {n: n for n in graph}
    degree = {a: sum(n.values()) for a, n in graph.items()}
    total = sum(degree.values())
    while True:
        label, weight, moved = {n: n for n in graph}, dict(degree), True
        while moved:
            moved = False
            for a in graph:
                weight[label[a]] -= degree[a]
                into = defaultdict(float)
                for b, w in graph[a].items():
                    into[label[b]] += w
                best = max([label[a], *into], key=lambda c: into[c] - degree[a] * weight[c] / total)
                if into[best] - degree[a] * weight[best] / total > into[label[a]] - degree[a] * weight[label[a]] / total + 1e-9 * total:
                    label[a], moved = best, True
                weight[label[a]] += degree[a]
        if len(set(label.values())) == len(graph):
            return whole
        whole = {n: label[c] for n, c in whole.items()}
        merged, sums = defaultdict(lambda: defaultdict(float)), defaultdict(float)
        for a, n in graph.items():
            sums[label[a]] += degree[a]
            merged[label[a]]
            for b, w in n.items():
                if label[a] != label[b]:
                    merged[label[a]][label[b]] += w
        graph, degree = merged, sums


def check(df, edges):
    near = neighbours(edges)
    rows = df.collect()
    label = {r.address: r.community for r in rows}
    assert len(rows) == len(label) and label.keys() == near.keys()
    groups = defaultdict(set)
    for a, c in label.items():
        groups[c].add(a)
    for name, group in groups.items():
        seen, todo = {name}, [name]
        while todo:
            for b in near[todo.pop()]:
                if b in group and b not in seen:
                    seen.add(b)
                    todo.append(b)
        assert seen == group and name == min(group)
    assert {r.address: r.size for r in rows} == {a: len(groups[c]) for a, c in label.items()}
    mine, best = modularity(near, label), modularity(near, louvain(edges))
    print("modularity", mine, "of", best)
    assert mine >= 0.9 * best


@pytest.mark.parametrize("source", ["groups", "log"])
def test_modularity_comes_near_louvain(spark, data_dir, source):
    if source == "groups":
        rnd = random.Random(2)
        edges = [(f"n{a}", f"n{b}", float(rnd.randrange(1, 9))) for a in range(150) for b in range(a)
                 if rnd.random() < (0.3 if a % 6 == b % 6 else 0.02)] + [("n1", "n1", 50.0), ("n3", "n2", 0.0)]
        table = spark.createDataFrame(edges, "src string, dst string, w double")
    else:
        table = payment_graph(log_frames(spark, f"{data_dir}/sf0.01").flow_edges)
        edges = [tuple(r) for r in table.select("src", "dst", "w").collect()]
    check(communities(table), edges)


def test_empty_graph_has_no_communities(spark):
    assert communities(spark.createDataFrame([], "src string, dst string, w double")).count() == 0


def test_rounds_move_numbers_only(spark, monkeypatch):
    kinds, store = [], CO.stored

    def keep(df):
        kinds.extend(t for _, t in df.dtypes)
        return store(df)

    monkeypatch.setattr(CO, "stored", keep)
    table = spark.createDataFrame([("a", "b", 5.0), ("c", "d", 5.0)], "src string, dst string, w double")
    assert {tuple(r) for r in communities(table).collect()} == {("a", "a", 2), ("b", "a", 2), ("c", "c", 2), ("d", "c", 2)}
    assert kinds and "string" not in kinds
