"""Token alignment against brute force. All texts are made up."""

import os
import random
from collections import Counter

import pytest

from utxoscope.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    (1, "The reading of things, whereas the unthinkable antidisestablishmentarianism!"), (2, None), (3, ""), (4, "  two  blanks \n\n end "),
    (5, "Größe ÉTÉ 😀 中文字符 ՘ ok"), (6, "<|endoftext|> plain </s> <0x41>"), (6, "<|endoftext|> plain </s> <0x41>"), (None, "x" * 3000),
    (7, "tab\tand\x00zero"), (8, " "), (9, "the the the reading"),
]


def brute_force(rows):
    tool = alignment.aligner(*FILES)
    whole = tool.exact
    made, count = [], Counter()
    for i, text in rows:
        a = whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tool.pieces.encode(text) if text else []
        spelled = [b"".join(t[x] for x in ids) for t, ids in ((tool.a_bytes, a), (tool.b_bytes, b))]
        if not text or spelled != [(" " + text).encode()] * 2:
            made.append((i, [], [], [], []))
            continue
        spans = []
        for table, ids in ((tool.a_bytes, a), (tool.b_bytes, b)):
            at, side = 0, []
            for x in ids:
                side.append((at, at + len(table[x]), x))
                at += len(table[x])
            spans.append(side)
        links = [(x, y) for s, e, x in spans[0] for t, f, y in spans[1] if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append("|".join(",".join(str(x) for s, e, x in side if start <= s and e <= end) for side in spans))
            start = end
        count.update(links)
        made.append((i, a, b, groups, links))
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return Counter((i, len(a), len(b), len(g), ";".join(g), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links))
                   for i, a, b, g, links in made)


@pytest.mark.parametrize("block", [1 << 19, 20])
def test_alignment_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block)
    table = spark.createDataFrame([(*r, 1) for r in TEXTS], "doc_id long, text string, pairs long").repartition(3)
    rows = alignment.align(table, *FILES)
    got = alignment.with_link_counts(rows).collect()
    assert Counter((r.id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_best, r.count_sum) for r in got) == brute_force(TEXTS)
    assert alignment.with_link_counts(alignment.align(table.limit(0), *FILES)).count() == 0


def test_quick_encoder_agrees_on_latin_text():
    tool, rnd = alignment.aligner(*FILES), random.Random(3)
    for _ in range(3000):
        text = "".join(chr(rnd.choice([32, 32, 39, 115, rnd.randrange(128), rnd.randrange(0x250)])) for _ in range(rnd.randrange(30)))
        assert tool.quick.encode_ordinary(text) == tool.exact.encode(text, add_special_tokens=False).ids, repr(text)


def test_no_stored_row_holds_more_than_one_text(spark, monkeypatch):
    stored = {}

    def keep(df, name, **options):
        stored[name] = store(df, name, **options)
        return stored[name]

    store = alignment.store
    monkeypatch.setattr(alignment, "store", keep)
    table = spark.range(400).selectExpr("id as doc_id", "concat('the reading of thing ', id) as text").coalesce(1)
    assert alignment.with_link_counts(alignment.align(table, *FILES)).count() == 400
    assert stored["alignment-blocks"].count() == 400
