"""Score texts for toxicity with FTRL-proximal logistic regression.

Features are hashed words, pairs of neighbouring words and pairs with one word
between them (skip-grams); each counts once per text. FTRL-proximal gives every
coordinate its own learning rate, and its L1 term leaves most weights at exactly
zero, so that the model is small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utxoscope.llm.frames import map_text, sliced, store
from utxoscope.llm.words import mix, split_words

BITS = 20


def features(texts: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) for every word, pair and skip-gram, repeats included."""
    w = split_words(texts)
    text, h = w.text_of_word(), w.hash
    owner, value = [text], [h]
    for gap, salt in ((1, 3), (2, 5)):
        same = text[:-gap] == text[gap:]
        owner.append(text[:-gap][same])
        value.append(mix(h[:-gap][same] * np.uint64(salt) + h[gap:][same]))
    return np.concatenate(owner), (np.concatenate(value) & np.uint64((1 << bits) - 1)).astype(np.int64)


@dataclass
class Model:
    """The non-zero weights by feature, the bias, and the share of toxic examples."""
    index: np.ndarray
    weight: np.ndarray
    bias: float
    share: float
    bits: int = BITS

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << self.bits, np.float32)
        out[self.index] = self.weight
        return out


def fit(examples: list[tuple[np.ndarray, int]], bits: int = BITS, alpha: float = 0.3, beta: float = 1.0,
        l1: float = 2.0, l2: float = 0.1, passes: int = 3) -> Model:
    """FTRL-proximal over (distinct features, label) pairs, the bias being one
    more coordinate without L1."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
    penalty = np.full(len(z), l1)
    penalty[-1] = 0

    def weights(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= penalty[i], 0.0,
                        (np.sign(zi) * penalty[i] - zi) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(passes):
        for x, y in examples:
            i = np.append(x, 1 << bits)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weights(np.arange(len(z)))
    index = np.flatnonzero(w[:-1])
    return Model(index, w[index].astype(np.float32), float(w[-1]),
                 sum(y for _, y in examples) / max(len(examples), 1), bits)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 12_000,
          bits: int = BITS) -> Model:
    """Learns from at most about ``max_rows`` labelled texts, chosen by a hash of
    the text. That bounded sample is fitted by one task, since each step of FTRL
    builds on the one before. Rows without a label are left out; without any
    examples the model gives every text one half."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label IS NOT NULL")
    total = max(rows.select("label").count(), 1)
    order = F.pmod(F.xxhash64(F.lit(7), "text"), F.lit(1_000_000))
    chosen = rows.where(order < int(1_000_000 * min(1.0, max_rows / total)))

    def extract(batches):
        for part in sliced(batches, "text"):
            owner, value = features(part.column("text"), bits)
            key = np.unique(owner << bits | value)
            cut = np.searchsorted(key >> bits, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(key & ((1 << bits) - 1), pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("label"), lists], ["label", "x"])

    def learn(batches):
        examples = [(x.values.to_numpy().astype(np.int64), y.as_py())
                    for b in batches for x, y in zip(b.column("x"), b.column("label"))]
        order = np.random.default_rng(0).permutation(len(examples))
        m = fit([examples[i] for i in order], bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array([m.index.tolist()], pa.list_(pa.int64())), pa.array([m.weight.tolist()], pa.list_(pa.float32())),
             pa.array([m.bias]), pa.array([m.share])], ["index", "weight", "bias", "share"])

    sample = store(chosen.mapInArrow(extract, "label int, x array<int>"), "toxicity-sample")
    found = sample.coalesce(1).mapInArrow(learn, "index array<long>, weight array<float>, bias double, share double").collect()
    if not found:
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, 0.5, bits)
    return Model(np.array(found[0]["index"], np.int64), np.array(found[0]["weight"], np.float32), found[0]["bias"],
                 found[0]["share"], bits)


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``score``, the probability that its
    text is toxic. A text without words (null, empty) gives no evidence and gets
    the share of toxic examples. Repeated rows give equal scores, an empty table
    none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: pa.RecordBatch) -> dict:
        m = shared.value
        if not hasattr(m, "table"):
            m.table = m.dense()
        owner, value = features(part.column("__text"), m.bits)
        hit = m.table[value] != 0
        key = np.unique(owner[hit] << m.bits | value[hit])
        total = np.bincount(key >> m.bits, m.table[key & ((1 << m.bits) - 1)], part.num_rows) + m.bias
        worded = np.bincount(owner, minlength=part.num_rows) > 0
        return {"score": np.where(worded, 1 / (1 + np.exp(-np.clip(total, -30, 30))), m.share)}

    src = docs.select(*keep, F.col(text_col).alias("__text"))
    return map_text(src, "__text", "score double", work, keep)
