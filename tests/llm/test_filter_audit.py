"""The filter audit against brute force over several batches. All texts are made up."""

import random
from collections import Counter
from itertools import permutations

from utxoscope.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, good long, bucket string"


def fails(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang in rows:
        t, w = text or "", (text or "").encode().split()
        yield i, lang or "", {f for f, bad in zip("ABCDE", (
            len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t),
            any(c in "#$%&*|" for c in t), i is not None and first[t] < i)) if bad}


def brute_force(rows, labels):
    docs = list(fails(rows))
    table, over_all = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {p for _, p, _ in docs}:
            for step, f in enumerate(order):
                c = Counter()
                for i, p, bad in docs:
                    if p != part:
                        continue
                    gone, quality, toxic = bool(bad & set(order[:step])), *labels.get(i, (0, 0))
                    c["kept"] += not gone and f not in bad
                    c["redundant"] += gone and f in bad
                    c["unique"] += bad == {f}
                    if f in bad and not gone:
                        c["removed"] += 1
                        c["good"] += quality == 1
                        c["toxic"] += toxic == 1
                over_all[part, f] += c["removed"]
                table[part, "".join(order), step + 1] = [c[k] for k in ("kept", "removed", "redundant", "unique", "good", "toxic")]
    return {k: (*v, over_all[k[0], k[1][k[2] - 1]]) for k, v in table.items()}


def result(counts):
    return {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.interactions(counts).collect()}


def test_batches_in_any_order_equal_brute_force(spark, tmp_path):
    rnd = random.Random(8)
    long = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", " ", "SHOUTED words", "price $5", long, long + " A&B", "a b " * 80, "ÄÖÜ é", *[f"{long} {i}" for i in range(5)]]
    rows = [(rnd.choice([None, *range(60)]), rnd.choice(texts), rnd.choice(["en", "de", None, ""])) for _ in range(150)]
    rows += rows[:20]
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 60, 2)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] * 2, "doc_id long, quality int, toxic int")
    source, store = str(tmp_path / "docs"), str(tmp_path / "store")
    # the first files hold the largest ids, so later ones take copies back
    later = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    for part in (later[90:], later[:90]):
        spark.createDataFrame([(*r, 1, "x") for r in part], SCHEMA).repartition(3).write.mode("append").parquet(source)
        counts = filter_audit.count_failures(spark, source, marks, store, buckets=7, batches=3)
    assert result(counts) == brute_force(rows, labels)
    again = filter_audit.count_failures(spark, source, marks, store, buckets=7)
    assert result(again) == brute_force(rows, labels)


def test_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "docs"))
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(spark, str(tmp_path / "docs"), marks, str(tmp_path / "store"), buckets=3)
    assert filter_audit.interactions(counts).count() == 0
