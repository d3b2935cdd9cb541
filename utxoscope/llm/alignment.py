"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut one byte string. Where a token of each ends at the same byte,
both id lists are cut too: the sorted intersection of their cumulative ends slices
the lists into groups. Tokens whose bytes overlap are linked; no link leaves its group.

``with_link_counts`` then says how common each link is in the whole table. Few
different id pairs make up most links, so documents are gathered into blocks, and a
block asks once for each of its pairs, however many links it has.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from utxoscope.llm.frames import map_text, store
from utxoscope.llm.tokens import byte_symbols

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 18
BLOCK_PAIRS = 1 << 19
BLOCK = "alignment_block"
# Lists of pairs are long: files in small row groups keep few of them in memory at once.
SMALL_GROUPS = {"parquet.block.size": 16 << 20}
LINKS = "pairs array<bigint>, times array<bigint>"


class Aligner:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        import sentencepiece
        import tiktoken

        self.path = byte_vocabulary
        with open(byte_vocabulary, encoding="utf-8") as f:
            vocabulary = json.load(f)
        special = {t["id"] for t in vocabulary["added_tokens"]}
        byte_of = byte_symbols()
        spelled = {i: bytes(byte_of[c] for c in s) for s, i in vocabulary["model"]["vocab"].items() if i not in special}
        self.a_bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.quick = tiktoken.Encoding("byte-level", pat_str=SPLIT, special_tokens={},
                                       mergeable_ranks={s: i for i, s in spelled.items()})
        # the quick encoder is only sure to know the same letters in the Latin blocks
        self.latin = re.compile(r"[\x00-ɏ]*").fullmatch

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.a_size, self.b_size = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.digits = _digit_table(max(len(self.a_bytes), len(self.b_bytes)))

    @cached_property
    def exact(self):
        """The vocabulary's own library, for texts beyond the Latin blocks."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a space and the text, or none where they do not spell it."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        whole = " " + text
        a = self.quick.encode_ordinary(whole) if self.latin(text) else self.exact.encode(whole, add_special_tokens=False).ids
        b = self.pieces.encode(text)
        want = whole.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != want or b"".join(map(self.b_bytes.__getitem__, b)) != want:
            return none, none
        return np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=2)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def _digit_table(size: int) -> np.ndarray:
    """The decimal digits of every number below ``size``, ended by zero bytes."""
    width = len(str(size)) + 1
    return np.frombuffer(b"".join(str(i).encode().ljust(width, b"\0") for i in range(size)), np.uint8).reshape(size, width)


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """After how many tokens of each side both end at the same byte."""
    shared = np.intersect1d(a_ends, b_ends)
    return np.searchsorted(a_ends, shared, side="right"), np.searchsorted(b_ends, shared, side="right")


def _written(tool: Aligner, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each group ends in it."""
    a_group, b_group = (np.repeat(np.arange(len(c)), np.diff(c, prepend=0)) for c in (a_cut, b_cut))
    a_at = np.arange(len(a)) + np.append(0, b_cut)[a_group]
    b_at = np.arange(len(b)) + a_cut[b_group]
    ids, mark = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[a_at], ids[b_at] = a, b
    mark[a_at[a_cut - 1]], mark[b_at[b_cut - 1]] = ord("|"), ord(";")
    text = tool.digits[ids]
    size = (text != 0).sum(axis=1)
    text[np.arange(len(ids)), size] = mark
    ends = np.cumsum(size + 1)
    return text[text != 0], ends[b_at[b_cut - 1]]


def _aligned(tool: Aligner, texts: list[str | None]) -> dict:
    """Groups and links of all texts, as one string of bytes: every text's end is
    an end of both sides, so no group joins two texts."""
    made = [tool.encode(t) for t in texts]
    a, b = (np.concatenate(side) for side in zip(*made))
    a_n, b_n = (np.array([len(ids) for ids in side]) for side in zip(*made))
    a_ends, b_ends = np.cumsum(tool.a_size[a]), np.cumsum(tool.b_size[b])
    a_cut, b_cut = common_cuts(a_ends, b_ends)
    doc_groups = np.searchsorted(a_cut, np.cumsum(a_n), side="right")
    out = {"n_a": a_n, "n_b": b_n, "n_groups": np.diff(doc_groups, prepend=0)}
    if not len(a):
        return out | {"groups": [""] * len(texts), "pairs": [[]] * len(texts), "times": [[]] * len(texts)}
    text, ends = _written(tool, a, b, a_cut, b_cut)
    raw, edge = text.tobytes().decode(), np.append(0, ends)[np.append(0, doc_groups)].tolist()
    out["groups"] = [raw[i:max(i, j - 1)] for i, j in zip(edge, edge[1:])]

    # within a group every end of either side closes one link
    end = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    end = end[np.append(True, end[1:] != end[:-1])]
    x, y = np.searchsorted(a_ends, end), np.searchsorted(b_ends, end)
    doc = np.repeat(np.arange(len(texts)), a_n)[x]
    pair = a[x] << 32 | b[y]
    order = np.lexsort((pair, doc))
    pair, doc = pair[order], doc[order]
    new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])))
    times = np.diff(np.append(new, len(pair)))
    offsets = pa.array(np.searchsorted(doc[new], np.arange(len(texts) + 1)).astype(np.int32))
    return out | {"pairs": pa.ListArray.from_arrays(offsets, pair[new]), "times": pa.ListArray.from_arrays(offsets, times)}


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, groups, pairs, times) for every row.

    ``n_a`` and ``n_b`` count the tokens of a space and the text, special tokens
    being plain text. ``groups`` writes both id lists group by group, as in
    ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked id pair once (the first id in
    the upper 32 bits), ``times`` how many links it has. Null and empty texts, and
    those that one of the tokenizers cannot spell back, have no tokens. Repeated
    rows are aligned each; an empty table gives no rows.
    """
    src = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def work(part: pa.RecordBatch) -> dict:
        return _aligned(aligner(byte_vocabulary, piece_model), part.column("text").to_pylist())

    return map_text(src, "text", f"n_a long, n_b long, n_groups long, groups string, {LINKS}", work, ("id",), SLICE_BYTES)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of a block: neighbours that hold about ``BLOCK_PAIRS`` pairs."""
    kind = T.StructType([*rows.schema, T.StructField(BLOCK, T.LongType())])
    arrow = to_arrow_schema(kind)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            # rows without pairs take room too
            ends = held + np.cumsum(batch.column("pairs").value_lengths().to_numpy(zero_copy_only=False) + 8)
            held = int(ends[-1]) if len(ends) else held
            made = [c.cast(f.type) for c, f in zip([*batch.columns, pa.array(first + ends // BLOCK_PAIRS)], arrow)]
            yield pa.RecordBatch.from_arrays(made, schema=arrow)

    return rows.mapInArrow(number, kind)


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pair of a block with its number of links there, once in every batch."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)).tolist()
        for start, end in zip(edges, edges[1:]):
            pairs, times = (batch.column(c).slice(start, end - start).flatten().to_numpy() for c in ("pairs", "times"))
            pair, at = np.unique(pairs, return_inverse=True)
            n = np.zeros(len(pair), np.int64)
            np.add.at(n, at, times)
            block = np.full(len(pair), blocks[start])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (block, pair, n)], ["block", "pair", "n"])


def with_link_counts(rows: DataFrame) -> DataFrame:
    """``rows`` of ``align`` (with any other columns) without ``pairs`` and
    ``times``, but with ``n_best`` and ``count_sum``.

    A pair's count is the number of its links in all rows. ``count_sum`` adds up the
    counts over a row's links; ``n_best`` counts the links whose pair is the most
    common one of its second id, ties included. Rows without links get zeros.

    Rows stay rows on the way and meet the answers of their block as a group, so a
    task holds one block at a time, however many it works through.
    """
    blocks = store(_in_blocks(rows), "alignment-blocks", **SMALL_GROUPS)
    asked = store(blocks.select(F.col(BLOCK).alias("block"), "pairs", "times").mapInArrow(_asked, "block long, pair long, n long"),
                  "alignment-pairs")
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("second", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    most = totals.groupBy("second").agg(F.max("total").alias("most"))  # no more rows than the vocabulary has ids
    marked = totals.join(F.broadcast(most), "second").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = asked.select("block", "pair").join(marked, "pair")
    kept = [f for f in rows.schema if f.name not in ("pairs", "times")]
    kind = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    arrow = to_arrow_schema(kind)

    def add_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        lists = docs.column("pairs").combine_chunks()
        pairs, times = lists.flatten().to_numpy(), docs.column("times").combine_chunks().flatten().to_numpy()
        edge = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
        sums = [np.zeros(len(docs), np.int64)] * 2
        if len(pairs):
            pair, total, best = (known.column(c).to_numpy() for c in ("pair", "total", "best"))
            order = np.argsort(pair)
            at = order[np.searchsorted(pair, pairs, sorter=order)]
            sums = [np.diff(np.append(0, np.cumsum(times * w[at]))[edge]) for w in (best.astype(np.int64), total)]
        made = [docs.column(f.name).cast(arrow.field(f.name).type) for f in kept]
        return pa.Table.from_arrays([*made, *map(pa.array, sums)], schema=arrow)

    return blocks.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(add_up, kind)
