"""Remove passages that an earlier document holds already.

Every run of ``size`` consecutive words is a window. Neighbouring windows mostly
share their minimiser, the smallest hash among the short word runs inside them,
and equal windows always do. So windows that follow each other with one minimiser
travel as one packed string to the bucket of that minimiser, where sorting finds
equal windows and the smallest document holding each:

1. A task first settles repeats within its own slice of documents. Only the first
   holder of a window goes on to the bucket, so a passage that a third of all
   documents share sends one row per slice, not one per document.
2. A packed string holds 48 bits of hash for each window. Two windows count as
   equal if these and the 64 bits of their minimiser agree.
3. Buckets are read in the order of document ids; a window met before under
   another id is a repeat. Memory grows with the distinct windows of one minimiser.
4. Repeated stretches return to their documents, which lose the words in them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.frames import map_text, sliced
from utxoscope.llm.words import mix, run_hashes, split_plain_words

SEED_WORDS = 4
SLICE_BYTES = 4 << 20
LONGEST = 1024
DIGEST_BITS = 21
STRETCH = "bucket long, id long, place long, packed binary"

# A place is one whole number, as most of what travels is places: the first word of a
# stretch, its number of windows (at most LONGEST), and a digest of the text, which
# tells apart texts under one id.


def _place(start: np.ndarray, length: np.ndarray, digest: np.ndarray) -> np.ndarray:
    return start << 32 | length << DIGEST_BITS | digest


def _digest(text: str | None) -> int:
    return zlib.crc32((text or "").encode()) % (1 << DIGEST_BITS)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, at the run's first index."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _repeats(keys: np.ndarray, ids: np.ndarray, also: np.ndarray | None = None) -> np.ndarray:
    """Marks keys met before under another id; ``ids`` ascend. Where ``also`` is
    given, it must agree too."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    found = np.zeros(len(keys), bool)
    found[order] = ids[first] != ids[order]
    if also is not None:
        found[order] &= also[first] == also[order]
    return found


def _rows(*columns) -> pa.RecordBatch:
    names = [f.split()[0] for f in STRETCH.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)


def _stretches(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Rows for the buckets, and with empty ``packed`` the repeats found already."""
    part = part.filter(part.column("id").is_valid())
    part = part.take(pa.array(np.argsort(part.column("id").to_numpy(zero_copy_only=False), kind="stable")))
    texts, ids = part.column("text"), part.column("id").to_numpy(zero_copy_only=False)
    words = split_plain_words(texts)
    seed = min(SEED_WORDS, size)
    at, key = run_hashes(words, size)
    if not len(at):
        return _rows(*[[]] * 3, pa.array([], pa.binary()))
    seeds = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
    own, hashes = run_hashes(words, seed)
    seeds[own] = hashes
    least = _smallest(seeds, size - seed + 1)[at]
    doc = words.text_of_word()[at]
    known = _repeats(key, ids[doc], least)

    index = np.arange(len(at))
    cut = np.ones(len(at), bool)
    cut[1:] = (np.diff(at) != 1) | (doc[1:] != doc[:-1]) | (known[1:] != known[:-1]) | (~known[1:] & (least[1:] != least[:-1]))
    cut |= (index - np.maximum.accumulate(np.where(cut, index, 0))) % LONGEST == 0
    first = np.flatnonzero(cut)
    length = np.diff(np.append(first, len(at)))
    packed = np.ascontiguousarray(key[~known].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
    sizes = np.where(known[first], 0, length * 6)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    digests = np.array([_digest(t) for t in texts.to_pylist()], np.int64)
    here = doc[first]
    spread = mix(ids.astype(np.uint64) ^ digests.astype(np.uint64))[here]  # settled repeats go anywhere
    bucket = np.where(known[first], spread, least[first]).view(np.int64)
    return _rows(bucket, ids[here], _place(at[first] - words.first[here], length, digests[here]),
                 pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of a partition that is sorted by bucket and id."""
    last, held_key, held_id = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for whole in batches:
        for i in range(0, whole.num_rows, 1 << 15):  # 16 bits number the buckets of a part
            part = whole.slice(i, 1 << 15)
            bucket, ids, place = (part.column(c).to_numpy() for c in range(3))
            raw = b"".join(part.column(3).to_pylist())
            open_ = pc.binary_length(part.column(3)).to_numpy(zero_copy_only=False) > 0
            if not open_.all():
                yield part.filter(pa.array(~open_)).drop_columns(["bucket", "packed"])
            if not open_.any():
                continue
            bucket, ids, place = (c[open_] for c in (bucket, ids, place))
            length = place >> DIGEST_BITS & (1 << 32 - DIGEST_BITS) - 1
            group = np.concatenate([[0], np.cumsum(bucket[1:] != bucket[:-1])]).astype(np.uint64)
            wide = np.zeros((len(raw) // 6, 8), np.uint8)
            wide[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
            key = wide.view("<u8")[:, 0] | np.repeat(group << np.uint64(48), length)
            row = np.repeat(np.arange(len(ids)), length)
            if bucket[0] != last:
                held_key, held_id = held_key[:0], held_id[:0]
            n = len(held_key)
            every, owner = np.concatenate([held_key, key]), np.concatenate([held_id, ids[row]])
            found = _repeats(every, owner)[n:]
            # the last bucket may go on in the next part
            last = bucket[-1]
            mine = np.flatnonzero(every >> np.uint64(48) == group[-1])
            held_key, at = np.unique(every[mine], return_index=True)
            held_key, held_id = held_key & np.uint64((1 << 48) - 1), owner[mine][at]

            before = np.zeros(len(row), bool)
            before[1:] = found[:-1] & (row[1:] == row[:-1])
            after = np.zeros(len(row), bool)
            after[:-1] = found[1:] & (row[1:] == row[:-1])
            begin, end = np.flatnonzero(found & ~before), np.flatnonzero(found & ~after)
            r = row[begin]
            offset = begin - (np.cumsum(length) - length)[r]
            found_at = _place((place[r] >> 32) + offset, end - begin + 1, place[r] % (1 << DIGEST_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(ids[r]), pa.array(found_at)], ["id", "place"])


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """(id, place): windows in a row that also start in a document with a smaller id."""
    src = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def pack(batches):
        for part in sliced(batches, "text", SLICE_BYTES):
            yield _stretches(part, size)

    return src.mapInArrow(pack, STRETCH).repartition("bucket").sortWithinPartitions("bucket", "id") \
        .mapInArrow(_settle, "id long, place long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row of ``docs``: ``kept`` holds the
    words, joined by one space, that no window repeated from a smaller id covers.

    Ids are whole numbers. A row without an id keeps all its words and takes none
    from others. Null, empty and blank texts have no words. Repeated rows are
    judged alike, and rows under one id never take words from each other. An empty
    table gives no rows.
    """
    found = repeated_stretches(docs, id_col, text_col, size) \
        .groupBy(F.col("id").alias("_id"), (F.col("place") % (1 << DIGEST_BITS)).alias("_digest")) \
        .agg(F.collect_list("place").alias("places"))
    src = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    digest = F.crc32(F.coalesce("text", F.lit(""))) % (1 << DIGEST_BITS)
    both = src.join(found, (F.col("id") == F.col("_id")) & (digest == F.col("_digest")), "left") \
        .select("id", "text", "places")

    def work(part: pa.RecordBatch) -> dict:
        counts, removed, kept = [], [], []
        for text, places in zip(part.column("text").to_pylist(), part.column("places")):
            words = (text or "").encode().split()
            counts.append(len(words))
            if places.is_valid:
                place, edge = places.values.to_numpy(), np.zeros(len(words) + 1, np.int64)
                start, length = place >> 32, place >> DIGEST_BITS & (1 << 32 - DIGEST_BITS) - 1
                np.add.at(edge, start, 1)
                np.add.at(edge, start + length + size - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return {"n_words": counts, "n_removed": removed, "kept": kept}

    return map_text(both, "text", "n_words long, n_removed long, kept string", work, ("id",))
