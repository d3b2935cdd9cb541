"""Identify the language of texts with a bit-sliced Bloom filter of n-grams.

Every slot of the filter is a bitmask with one bit per language, in as many
64-bit words as that takes. An n-gram's slots, combined by AND, name all
languages that contain it in one look-up a word. A
text's language is the one that contains most of its n-grams, after subtracting
the hits that the filter's false positives alone would give each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.frames import map_text, sliced
from utxoscope.llm.words import mix, text_bytes

SIZE = 4
HASHES = 3
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four UTF-8 bytes of each text (ASCII letters in lower case,
    other ASCII characters as spaces, a space added at both ends) that has no
    two spaces in a row, and where each text's runs start."""
    raw, at = text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " ", ""))
    data = _LETTERS[raw]
    n = max(len(data) - SIZE + 1, 0)
    value, ok = np.zeros(n, np.uint32), np.ones(n, bool)
    gap = data == 32
    double = gap[:-1] & gap[1:]
    for i in range(SIZE):
        value = value << np.uint32(8) | data[i: i + n]
        if i < SIZE - 1:
            ok &= ~double[i: i + n]  # texts meet in two spaces, so no run spans them
    kept = np.flatnonzero(ok)
    return value[kept], np.searchsorted(kept, at)


@dataclass
class LanguageFilter:
    """Languages by bit, the slots (a row for each word of the bitmasks), and
    each language's false-positive rate."""
    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @staticmethod
    def places(grams: np.ndarray, bits: int):
        h = mix(grams.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        for i in range(HASHES):
            yield (h >> np.uint64(i * 20) & np.uint64((1 << bits) - 1)).astype(np.int64)

    @classmethod
    def build(cls, members: dict[str, np.ndarray], bits: int = 20) -> LanguageFilter:
        names = sorted(members)
        kind = next((t for t, n in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32)) if len(names) <= n), np.uint64)
        slots, rates = np.zeros((-(-len(names) // 64), 1 << bits), kind), []
        for i, name in enumerate(names):
            word, bit = slots[i // 64], i % 64
            for place in cls.places(members[name], bits):
                word[place] |= kind(1 << bit)
            rates.append(((word >> kind(bit)) & kind(1)).mean() ** HASHES)
        return cls(names, slots, np.array(rates))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text (row) and language (column), the share of the text's
        n-grams in that language, corrected for false positives."""
        grams, at = ngrams(texts)
        bits, kind = self.slots.shape[1].bit_length() - 1, self.slots.dtype.type
        total = np.maximum(np.diff(at), 1)
        out = np.zeros((len(texts), len(self.languages)))
        for i, false in enumerate(self.false_rate):
            if i % 64 == 0:
                mask = np.full(len(grams), np.iinfo(kind).max, kind)
                for place in self.places(grams, bits):
                    mask &= self.slots[i // 64][place]
            seen = np.concatenate([[0], np.cumsum(mask >> kind(i % 64) & kind(1), dtype=np.int64)])
            out[:, i] = ((seen[at[1:]] - seen[at[:-1]]) / total - false) / (1 - false)
        return out.clip(0, 1)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 3000,
          least_share: float = 2e-5, contrast: float = 0.3) -> LanguageFilter:
    """Learns each language's n-grams from about ``per_language`` of its texts
    (all, if it has fewer), chosen by a hash of the text.

    A language contains an n-gram that makes up at least ``least_share`` of its
    n-grams (so at most 50,000) and ``contrast`` times its largest share in any
    language. Rows without a language (null or ``und``) are left out.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where(F.col("lang") != UNKNOWN)
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter([], np.zeros((0, 1), np.uint8), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text", F.length("text")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches):
        for part in sliced(batches, "text"):
            langs = part.column("lang").to_numpy(zero_copy_only=False)
            grams, at = ngrams(part.column("text"))
            owner = np.repeat(langs, np.diff(at))
            for lang in set(langs):
                g, n = np.unique(grams[owner == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(g), pa.string()), pa.array(g.astype(np.int64)), pa.array(n)],
                                                 ["lang", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counted.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share")) \
        .where(F.col("share") >= least_share)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    kept = shares.join(most, "gram").where(F.col("share") >= contrast * F.col("most"))
    # numbers instead of names keep the collected table small, however many languages there are
    number = F.create_map(*[F.lit(x) for i, k in enumerate(sizes) for x in (k, i)])
    found = kept.select(number[F.col("lang")].alias("lang"), "gram").toPandas()
    return LanguageFilter.build({k: found.gram[found.lang == i].to_numpy() for i, k in enumerate(sizes)})


def identify(docs: DataFrame, model: LanguageFilter, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
             lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """The ``keep`` columns of every row with its language and the share of its
    n-grams found in it. Ties go to the first language by name. A null text or
    one without letters is ``und`` with score 0; so is every text if no language
    was learned. Repeated rows give equal results, an empty table none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: pa.RecordBatch) -> dict:
        m, texts = shared.value, part.column("__text")
        plain = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
        if not m.languages:
            return {lang_name: [UNKNOWN] * len(texts), score_name: [0.0] * len(texts)}
        shares = m.shares(texts)
        best = shares.argmax(axis=1)
        return {lang_name: [m.languages[b] if letters else UNKNOWN for b, letters in zip(best, plain)],
                score_name: np.where(plain, shares.max(axis=1), 0.0)}

    src = docs.select(*keep, F.col(text_col).alias("__text"))
    return map_text(src, "__text", f"`{lang_name}` string, `{score_name}` double", work, keep)
