"""Pack tokenized documents into fixed-length sequences with little padding.

Documents longer than a sequence are cut; their full pieces fill sequences of
their own. The remaining pieces are packed as a cutting-stock problem:

1. Their lengths are counted in classes, a histogram of bounded size.
2. Column generation finds how often to use which pattern (a combination of
   classes that fits a sequence): a linear program over the patterns found so far
   prices the classes, and a knapsack program looks for a better pattern.
3. Pattern counts are rounded down; the few pieces left over are packed first
   fit, longest first, again by class only.
4. Pieces are ranked within their class by the tasks that hold them, and each
   looks up by rank which slot of which sequence it fills.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from utxoscope.llm.frames import map_text, store, with_row
from utxoscope.llm.tokens import encoder

CLASSES = 256
END_ID = 2


def tokenized(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(row, id, doc_tokens, start, length, ids, ids_crc32): the pieces of each
    document of at most ``capacity`` ids, stored as little-endian 32-bit integers."""
    end = end_id.to_bytes(4, "little")

    def work(part: pa.RecordBatch) -> dict:
        enc, totals, pieces = encoder(tokenizer), [], []
        for text in part.column("text").to_pylist():
            ids = enc.encode(text or "") + end
            totals.append(len(ids) // 4)
            pieces.append([{"start": i // 4, "ids": ids[i:i + 4 * capacity]} for i in range(0, len(ids), 4 * capacity)])
        return {"doc_tokens": totals, "pieces": pieces}

    return map_text(docs, "text", "doc_tokens bigint, pieces array<struct<start: bigint, ids: binary>>", work, ("row", "id")) \
        .select("row", "id", "doc_tokens", F.inline("pieces")) \
        .select("row", "id", "doc_tokens", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
                F.crc32("ids").alias("ids_crc32"))


def good_patterns(prices: np.ndarray, sizes: np.ndarray, room: int, most: int) -> list[np.ndarray]:
    """Up to ``most`` multisets of sizes that fit ``room``: the most valuable one
    that holds each size (unbounded knapsack), best first."""
    price = np.full(room + 1, -1.0)
    price[sizes] = prices
    value, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for r in range(1, room + 1):
        gains = price[1: r + 1] + value[r - 1::-1]
        k = int(gains.argmax())
        value[r], last[r] = (gains[k], k + 1) if gains[k] > value[r - 1] else (value[r - 1], 0)
    index = np.zeros(room + 1, np.int64)
    index[sizes] = np.arange(len(sizes))
    with_each = prices + value[room - sizes]
    patterns = []
    for k in np.argsort(-with_each, kind="stable")[:most].tolist():
        pattern, r = np.zeros(len(sizes)), room - int(sizes[k])
        pattern[k] = 1
        while r > 0:
            if last[r]:
                pattern[index[last[r]]] += 1
            r -= int(last[r]) or 1
        patterns.append(pattern)
    return patterns


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, room: int, gap: float = 2e-3,
                   max_rounds: int = 1000) -> list[tuple[int, np.ndarray]]:
    """(times, pattern) covering ``counts`` pieces of each of the ascending
    ``sizes`` exactly. Stops improving within ``gap`` of the optimum, or after
    ``max_rounds`` (the cover found by then is valid too)."""
    if not len(sizes):
        return []
    basis = np.diag((room // sizes).astype(float))
    by_size, pull = sizes / room, 0.8
    for _ in range(max_rounds):
        inverse = np.linalg.inv(basis)
        used = np.maximum(inverse @ counts, 0)
        if used.sum() <= (1 + gap) * (by_size @ counts):  # no cover needs less than the pieces' own length
            break
        prices = inverse.sum(axis=0)
        # prices swing widely at first; pulled towards the pieces' share of a sequence, they settle sooner
        patterns = good_patterns(pull * by_size + (1 - pull) * prices, sizes, room, 50)
        if max(prices @ p for p in patterns) <= 1 + gap:
            if pull < 0.01:
                break
            pull /= 2
            continue
        for pattern in patterns:
            step = inverse @ pattern
            if step.sum() <= 1 + 1e-9:  # no gain any more at the present prices
                continue
            ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
            out = int(ratio.argmin())
            basis[:, out] = pattern
            row, amount = inverse[out] / step[out], ratio[out]
            inverse -= np.outer(step, row)
            inverse[out] = row
            used = np.maximum(used - amount * step, 0)
            used[out] = amount
    used = np.maximum(np.linalg.solve(basis, counts.astype(float)), 0)
    times = np.floor(used + 1e-6).astype(np.int64)
    plan = [(int(t), basis[:, i].astype(np.int64)) for i, t in enumerate(times) if t]
    left = counts - sum((t * p for t, p in plan), np.zeros(len(sizes), np.int64))
    while (left < 0).any():  # rounding took one sequence too many of some pattern
        i = next(i for i, (_, p) in enumerate(plan) if (p[left < 0] > 0).any())
        t, p = plan[i]
        plan[i], left = (t - 1, p), left + p
    return [x for x in plan if x[0]] + _first_fit(sizes, left, room)


def _first_fit(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    free, bins = np.full(int(counts.sum()), room), []
    for k in range(len(sizes) - 1, -1, -1):
        for _ in range(int(counts[k])):
            b = int((free >= sizes[k]).argmax())
            if b == len(bins):
                bins.append(np.zeros(len(sizes), np.int64))
            bins[b][k] += 1
            free[b] -= sizes[k]
    return [(1, b) for b in bins]


@dataclass
class Slots:
    """Which ranks of a class fill which sequences: from ``key`` (class and
    first rank) on, ranks go round ``times`` sequences from ``first``."""
    key: np.ndarray
    first: np.ndarray
    times: np.ndarray

    RANKS = 1 << 48

    @classmethod
    def of(cls, sizes: np.ndarray, plan: list[tuple[int, np.ndarray]]) -> Slots:
        rank, at, rows = np.zeros(len(sizes), np.int64), 0, []
        for times, pattern in plan:
            for k in np.flatnonzero(pattern):
                rows.append((int(sizes[k]) * cls.RANKS + int(rank[k]), at, times))
                rank[k] += times * pattern[k]
            at += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        return cls(table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy())

    def find(self, size: np.ndarray, rank: np.ndarray) -> np.ndarray:
        key = size * self.RANKS + rank
        i = np.searchsorted(self.key, key, side="right") - 1
        return self.first[i] + (key - self.key[i]) % self.times[i]


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank`` from 0 within ``size``. Rows are numbered within the input
    partition that made them (the upper bits of ``row``) and moved on by the
    counts of the partitions before, so that a common size is never one task."""
    pieces = pieces.withColumn("part", F.shiftright("row", 33))
    before = pieces.groupBy("size", "part").agg(F.count("*").alias("n")) \
        .withColumn("before", F.sum("n").over(W.partitionBy("size").orderBy("part")) - F.col("n")).drop("n")
    own = F.row_number().over(W.partitionBy("size", "part").orderBy("row", "start")) - 1
    return pieces.withColumn("own", own).join(before, ["size", "part"]) \
        .withColumn("rank", F.col("own") + F.col("before"))


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 4096, end_id: int = END_ID) -> DataFrame:
    """(id, start, length, ids, ids_crc32, doc_tokens, sequence_id, offset): one
    row per piece. ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text is the end id alone. Repeated rows are packed each.
    An empty table gives no rows. ``capacity`` must be a multiple of 256 or less
    than that.
    """
    width = max(1, capacity // CLASSES)
    room = capacity // width
    src = with_row(docs, id=F.col(id_col), text=F.col(text_col))
    pieces = store(tokenized(src, tokenizer, capacity, end_id), "packing-pieces")
    sized = pieces.select("row", "start", "length", F.ceil(F.col("length") / width).alias("size"))
    counts = {r[0]: r[1] for r in sized.groupBy("size").count().collect()}  # at most 256 classes
    full = counts.pop(room, 0)
    sizes = np.array(sorted(counts), np.int64)
    plan = solve_patterns(sizes, np.array([counts[s] for s in sizes.tolist()], np.int64), room)
    if full:
        sizes, plan = np.append(sizes, room), [(t, np.append(p, 0)) for t, p in plan]
        plan.append((full, np.eye(len(sizes), dtype=np.int64)[-1]))
    slots = Slots.of(sizes, plan)

    def assign(batches):
        for b in batches:
            size, rank = (b.column(c).to_numpy(zero_copy_only=False) for c in ("size", "rank"))
            cols = [b.column("row"), b.column("start"), b.column("length"), pa.array(slots.find(size, rank))]
            yield pa.RecordBatch.from_arrays(cols, ["row", "start", "length", "sequence_id"])

    placed = _ranked(sized).select("row", "start", "length", "size", "rank") \
        .mapInArrow(assign, "row long, start long, length long, sequence_id long")
    before = W.partitionBy("sequence_id").orderBy(F.desc("length"), "row", "start") \
        .rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = placed.withColumn("offset", F.sum("length").over(before) - F.col("length")).drop("length")
    return pieces.join(placed, ["row", "start"]) \
        .select("id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset")
