"""Removal of repeated passages against brute force. All texts are made up."""

import random
from collections import Counter

from utxoscope.llm import passages

DOCS = "doc_id long, text string, bucket long"


def brute_force(rows, size):
    first = {}
    for i, text in rows:
        w = (text or "").encode().split()
        for a in range(len(w) - size + 1) if i is not None else ():
            k = tuple(w[a:a + size])
            first[k] = min(i, first.get(k, i))
    out = Counter()
    for i, text in rows:
        w = (text or "").encode().split()
        gone = set()
        for a in range(len(w) - size + 1) if i is not None else ():
            if first[tuple(w[a:a + size])] < i:
                gone |= set(range(a, a + size))
        out[i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()] += 1
    return out


def made_rows():
    rnd = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    rows = [(None, " ".join(passage)), (3, None), (4, ""), (5, " \t\n"), (6, "\x00 a\x00 a " * 9), (7, "a " * 3000), (8, "a " * 14),
            (9, "Ä b " * 13), (9, "other text under the same id " * 4), (9, "other text under the same id " * 4)]
    for i in range(10, 150):
        own = [rnd.choice("abcdefgh") for _ in range(rnd.randrange(40))]
        a = rnd.randrange(50)
        rows.append((i, " ".join(own + passage[a:a + rnd.randrange(40)] + own[::-1])))
    rows += [(1000 - i, t) for i, t in rows[20:60]]
    rnd.shuffle(rows)
    return rows


def test_repeats_equal_brute_force(spark, monkeypatch):
    rows = made_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], DOCS).repartition(5)
    for size in (13, 3, 1):
        got = passages.without_repeats(table, size=size).collect()
        assert Counter((r.id, r.n_words, r.n_removed, r.kept) for r in got) == brute_force(rows, size)
    assert passages.without_repeats(table.limit(0)).count() == 0


def test_buckets_go_on_over_batches(spark):
    rows = made_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], DOCS).repartition(40)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        got = passages.without_repeats(table, size=4).collect()
    finally:
        spark.conf.set(size, before)
    assert Counter((r.id, r.n_words, r.n_removed, r.kept) for r in got) == brute_force(rows, 4)
