"""Near-duplicate groups from SimHash fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles; fingerprints that
differ in few bits link their texts, and linked texts form groups. Copies share
a fingerprint, so only distinct fingerprints are compared:

1. A distance table holds every fingerprint's Hamming distance to fixed
   reference fingerprints.
2. Fingerprints are cut into ``max_bits + 2`` blocks. Two within ``max_bits``
   bits agree on at least two whole blocks, so an equi-join on pairs of blocks
   meets every link, each at its first two agreeing blocks only.
3. By the triangle inequality a pair whose distances to any reference differ by
   more than ``max_bits`` cannot link and is discarded; survivors are verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.frames import map_text, store
from utxoscope.operators.clusters import connected_components

REFERENCES = 16
HASH_SEED = 42


def _fingerprint(text: str | None, size: int) -> int:
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(words)) - 1:].tolist()
    h = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(h), 1 << 16):
        bits = np.unpackbits(h[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(h), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fingerprint bigint) for every row. A bit is 1 if it is set in over
    half of the hashes of the text's shingles (repeats included); a text with
    fewer words than ``shingle`` is one shingle, one without words gives zero."""
    src = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_text(src, "text", "fingerprint long", lambda part: {"fingerprint": pa.array(
        [_fingerprint(t, shingle) for t in part.column("text").to_pylist()], pa.int64())}, ("id",))


def _distance_table(distinct: DataFrame) -> DataFrame:
    """Adds the distances to the reference fingerprints, eight to a bigint."""
    fp = F.col("fingerprint")
    packed = []
    for group in range(0, REFERENCES, 8):
        total: Column = F.lit(0).cast("long")
        for i in range(8):
            reference = F.xxhash64(F.lit(group + i))
            total = total.bitwiseOR(F.shiftleft(F.bit_count(fp.bitwiseXOR(reference)).cast("long"), 7 * i))
        packed.append(total.alias(f"far{group // 8}"))
    return distinct.select("fingerprint", *packed)


def _blocks(count: int) -> list[int]:
    """Bit masks that cut 64 bits into ``count`` nearly equal blocks."""
    edges = [64 * i // count for i in range(count + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b) with a > b for all distinct fingerprints at most ``max_bits``
    bits apart."""
    masks = _blocks(max_bits + 2)
    keys = F.array(*[F.struct(F.lit((1 << i) | (1 << j)).alias("blocks"),
                              F.col("fingerprint").bitwiseAND(F.lit(_signed(masks[i] | masks[j]))).alias("bits"))
                     for i, j in combinations(range(len(masks)), 2)])
    rows = store(_distance_table(distinct), "simhash-distances") \
        .select("fingerprint", "far0", "far1", F.inline(keys))
    a, b = rows.alias("a"), rows.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    near = F.lit(True)
    for name in ("far0", "far1"):
        for i in range(8):
            x, y = (F.shiftright(F.col(f"{side}.{name}"), 7 * i).bitwiseAND(F.lit(127)) for side in "ab")
            near = near & (F.abs(x - y) <= max_bits)
    agree = F.lit(0)
    for i, m in enumerate(masks):
        agree = agree + F.when(differ.bitwiseAND(F.lit(_signed(m))) == 0, 1 << i).otherwise(0)
    rest = agree.bitwiseAND(agree - 1)
    first_two = agree - rest.bitwiseAND(rest - 1)
    return a.join(b, (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.bits") == F.col("b.bits"))
                  & (F.col("a.fingerprint") > F.col("b.fingerprint")) & near
                  & (F.bit_count(differ) <= max_bits) & (first_two == F.col("a.blocks"))) \
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row; ``component_id`` is the
    smallest id reachable over links, the row's own included.

    Null texts count as empty, and all empty texts share the fingerprint zero.
    Repeated rows give repeated results; a null id never names a component
    unless the whole component has none. An empty table gives no rows.
    """
    marked = store(fingerprints(docs, id_col, text_col, shingle), "simhash-fingerprints")
    first = store(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    groups = connected_components(links(first.select("fingerprint"), max_bits)) \
        .withColumnsRenamed({"node": "fingerprint", "component": "centre"})
    named = first.join(groups, "fingerprint", "left").withColumn("centre", F.coalesce("centre", "fingerprint"))
    smallest = named.groupBy("centre").agg(F.min("first_id").alias("component_id"))
    labels = store(named.join(smallest, "centre").select("fingerprint", "component_id"), "simhash-groups")
    return marked.join(labels, "fingerprint").select("id", "fingerprint", "component_id")
