"""Find benchmark passages in documents by a prefix-filtered set join.

An item is cut into windows of consecutive words; a window occurs in a document
if its words stand there in a row. Comparing every window with every position
is avoided:

1. A fixed-size Bloom filter of the items' five-word shingles goes to all tasks.
   They scan each document once and keep the places whose shingle may be an
   item's, with the words around them.
2. Shingles are ordered by how often they occur in the documents. A window that
   occurs in full contains its rarest shingle, so that one alone is joined (the
   prefix a containment of 1 needs).
3. The place of the shingle in window and document fixes where the window would
   start; starts outside the document are discarded by position and length.
4. The surviving windows are compared word by word with the stored context.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.frames import map_text, store, with_row
from utxoscope.llm.words import Words, run_hashes, split_words

SHINGLE = 5
FILTER_BITS = 26
FILTER_HASHES = 4

PLACE = "array<struct<shingle: bigint, size: int, at: int, before: int, around: string>>"


def _slots(h: np.ndarray, bits: int):
    for i in range(FILTER_HASHES):
        yield ((h >> np.uint64(i * 9)) * np.uint64(2 * i + 1) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _text(words: Words, a: int, b: int) -> str:
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.start[a:b], words.end[a:b])).decode("utf-8", "replace")


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(item_id, words, size, shingles): every window of every item, its words
    joined by spaces, with the hash of each shingle in order. An item with
    fewer words than ``window`` is one window; one without words has none."""
    def work(part: pa.RecordBatch) -> dict:
        w = split_words(part.column("text"))
        by_size = {}
        for size in range(1, SHINGLE + 1):
            at, h = run_hashes(w, size)
            by_size[size] = dict(zip(at.tolist(), h.view(np.int64).tolist()))
        out = []
        for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
            n = min(window, b - a)
            size = min(SHINGLE, n)
            out.append([{"words": _text(w, s, s + n), "size": n,
                         "shingles": [by_size[size][s + i] for i in range(n - size + 1)]}
                        for s in range(a, b - n + 1)] if n else [])
        return {"windows": out}

    src = items.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    return map_text(src, "text", "windows array<struct<words: string, size: int, shingles: array<bigint>>>", work,
                    ("item_id",)).select("item_id", F.inline("windows"))


def _filter_of(shingles: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of ``2 ** bits`` bits over the shingle hashes: tasks return
    the slots they fill, merged by a distinct before anything is gathered."""
    def fill(batches):
        for b in batches:
            h = b.column("shingle").to_numpy(zero_copy_only=False).view(np.uint64)
            for s in _slots(h, bits):
                yield pa.RecordBatch.from_arrays([pa.array(s >> 3), pa.array((1 << (s & 7)).astype(np.int32))], ["byte", "bit"])

    rows = shingles.mapInArrow(fill, "byte long, bit int").groupBy("byte").agg(F.bit_or("bit").alias("bit")).toArrow()
    table = np.zeros(1 << (bits - 3), np.uint8)
    table[rows.column("byte").to_numpy()] = rows.column("bit").to_numpy().astype(np.uint8)
    return table


def _places(docs: DataFrame, table: np.ndarray, sizes: list[int], window: int, bits: int) -> DataFrame:
    """(row, id, n_words, places): where a document may hold an item's shingle,
    with up to ``window`` words either side."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def work(part: pa.RecordBatch) -> dict:
        w = split_words(part.column("text"))
        places: list[list] = [[] for _ in range(part.num_rows)]
        text = w.text_of_word()
        for size in sizes:
            at, h = run_hashes(w, size)
            keep = np.ones(len(h), bool)
            for s in _slots(h, bits):
                keep &= (shared.value[s >> 3] >> (s & 7).astype(np.uint8)) & 1 == 1
            for i, x in zip(at[keep].tolist(), h[keep].view(np.int64).tolist()):
                d = int(text[i])
                a, b = max(int(w.first[d]), i - window + size), min(int(w.first[d + 1]), i + window)
                places[d].append({"shingle": x, "size": size, "at": i - int(w.first[d]), "before": i - a,
                                  "around": _text(w, a, b)})
        return {"n_words": np.diff(w.first), "places": places}

    return map_text(docs, "text", f"n_words bigint, places {PLACE}", work, ("row", "id"))


def find_benchmark(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                   filter_bits: int = FILTER_BITS) -> DataFrame:
    """(id, n_words, n_hit, item_ids) for every document row: its words, those
    inside an occurrence of any item window, and the sorted ids (as strings) of
    the items that occur.

    Null texts have no words; null item ids are never listed, though their
    windows count as hits. Repeated rows are judged one by one, repeated items
    count once. Empty tables on either side give rows without hits, or no rows.
    """
    windows = store(item_windows(items, item_id_col, item_text_col, window), "benchmark-windows")
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    sizes = [r[0] for r in windows.select(F.least("size", F.lit(SHINGLE))).distinct().collect()]
    table = _filter_of(shingles, filter_bits)
    src = with_row(docs, id=F.col(id_col), text=F.col(text_col))
    scanned = store(_places(src, table, sorted(sizes), window, filter_bits), "benchmark-places")
    places = scanned.select("row", "n_words", F.inline("places"))

    counts = places.groupBy("shingle").agg(F.count("*").alias("times"))
    texts = windows.groupBy("words", "size").agg(F.first("shingles").alias("shingles"))
    rarest = texts.select("words", "size", F.posexplode("shingles").alias("offset", "shingle")) \
        .join(counts, "shingle") \
        .groupBy("words", "size").agg(F.min(F.struct("times", "shingle", "offset")).alias("least")) \
        .select("words", F.col("size").alias("length"), "least.shingle", "least.offset")
    prefixes = store(rarest, "benchmark-prefixes")

    start = F.col("at") - F.col("offset")
    first = F.col("before") - F.col("offset")
    found = places.join(prefixes, "shingle") \
        .where((F.least("length", F.lit(SHINGLE)) == F.col("size"))
               & (start >= 0) & (start + F.col("length") <= F.col("n_words"))
               & (F.array_join(F.slice(F.split("around", " "), F.greatest(first, F.lit(0)) + 1, F.col("length")), " ")
                  == F.col("words"))) \
        .select("row", start.alias("start"), "length", "words")
    found = store(found, "benchmark-hits")
    hit = found.select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")) \
        .distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    named = found.select("row", "words").distinct() \
        .join(windows.where("item_id IS NOT NULL").select("words", "item_id").distinct(), "words") \
        .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return scanned.select("row", "id", "n_words").join(hit, "row", "left").join(named, "row", "left") \
        .select("id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
