"""How quality filters overlap: what each removes, for every order of applying them.

The documents are read as a stream in a few micro-batches. Four filters judge a
text alone, the fifth rejects copies: texts that a document with a smaller id holds.
Which document that is can change with every batch, so Spark keeps the smallest id
of each text as keyed state, one bucket of texts to a key. When a smaller id arrives,
the counts of the document that held the text so far are taken back and given again
as those of a copy. A restart goes on from the stream's checkpoint.

What is left of each document is its part and the set of filters it fails, and those
counts suffice for all orders.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import permutations
from math import ceil

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from utxoscope.llm.frames import map_text

SHORT, REPETITIVE, LOUD, SYMBOLS, COPY = (1 << i for i in range(5))
LETTERS = "ABCDE"
UPPER, MARKS = bytes(range(65, 91)), b"#$%&*|"
SLICE_BYTES = 16 << 20
KIND = ["part", "failed", "good", "toxic"]
COUNTS = "part string, failed int, good int, toxic int, n long"


def failed_filters(text: str | None) -> int:
    """The filters that a text fails by itself, as a sum of their bits: under 100
    words, under 80 % distinct words, over 10 % capitals, any of ``#$%&*|``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    return (SHORT * (len(words) < 100) + REPETITIVE * (100 * len(set(words)) < 80 * len(words))
            + LOUD * (100 * (len(raw) - len(raw.translate(None, UPPER))) > 10 * len(text))
            + SYMBOLS * (len(raw) != len(raw.translate(None, MARKS))))


def _judge(buckets: int):
    def judge(part: pa.RecordBatch) -> dict:
        """``settled`` marks copies whose original lies in the same slice, and
        documents without an id, which are no copies. They may be counted anywhere,
        so that copies of one text do not meet in one task."""
        texts, ids = part.column("text").to_pylist(), part.column("id").to_pylist()
        keys = [hashlib.blake2b((t or "").encode(), digest_size=16).digest() for t in texts]
        first: dict[bytes, int] = {}
        for k, i in zip(keys, ids):
            if i is not None:
                first[k] = min(i, first.get(k, i))
        settled = [i is None or i > first[k] for k, i in zip(keys, ids)]
        return {"digest": keys, "settled": settled,
                "failed": [failed_filters(t) + COPY * (s and i is not None) for t, s, i in zip(texts, settled, ids)],
                "bucket": [(int.from_bytes(k[:8]) + row * s) % buckets for row, (k, s) in enumerate(zip(keys, settled))]}
    return judge


def _packed(rows: pd.DataFrame) -> bytes:
    table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _recount(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counts by new rows of one bucket. The state holds the rows with
    the smallest id of each text."""
    sure, new = [], []
    for frame in frames:
        sure.append(frame[frame.settled].groupby(KIND).size().rename("n").reset_index())
        rows = frame[~frame.settled].groupby(["digest", "id", *KIND]).size().rename("n").reset_index()
        new.append(rows)
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[0][:0]
    rows = pd.concat([held, *new])
    copy = rows["id"] > rows.groupby("digest")["id"].transform("min")
    if len(rows):
        state.update((_packed(rows[~copy].groupby(["digest", "id", *KIND], as_index=False)["n"].sum()),))
    rows["failed"] |= COPY * copy
    change = pd.concat([*sure, rows[[*KIND, "n"]], held[[*KIND, "n"]].assign(n=-held["n"])])
    change = change.groupby(KIND, as_index=False)["n"].sum()
    yield change[change["n"] != 0]


def count_failures(spark: SparkSession, source: str, labels: DataFrame, store: str, buckets: int, batches: int = 4,
                   id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(part, failed, good, toxic, n): the number of documents of each part by the set
    of filters they fail and by their labels. Reads the Parquet files at ``source`` in
    about ``batches`` micro-batches and keeps counts and the stream's checkpoint in
    ``store``; a later call with the same ``store`` and ``buckets`` adds new files
    only. A bucket's texts, some 60 bytes each, are one task's load at a time.

    Ids are whole numbers. Null texts count as empty and null parts as ''. A document
    without an id is never a copy, nor are others copies of it; rows that repeat the
    smallest id of their text are not copies either. Repeated labels count as one.
    """
    table = spark.read.parquet(source)
    files = max(1, ceil(len(table.inputFiles()) / batches))
    docs = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(source)
    judged = map_text(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                                  F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")),
                      "text", "digest binary, settled boolean, failed int, bucket long", _judge(buckets), ("id", "part"), SLICE_BYTES)
    marks = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(k) for c, k in (("quality", "good"), ("toxic", "toxic"))])
    rows = judged.join(marks, "id", "left").fillna(0, ["id", "good", "toxic"])
    changes = rows.groupBy("bucket").applyInPandasWithState(_recount, COUNTS, "held binary", "update", GroupStateTimeout.NoTimeout)
    counts = os.path.join(store, "counts")

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy(*KIND).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(os.path.join(counts, f"batch={number}"))

    changes.writeStream.outputMode("update").foreachBatch(keep).trigger(availableNow=True) \
        .option("checkpointLocation", os.path.join(store, "checkpoint")).start().awaitTermination()
    return spark.read.schema(COUNTS).parquet(counts).groupBy(*KIND).agg(F.sum("n").alias("n"))


def interactions(counts: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step: documents kept after the
    step, removed by its filter, failing it but removed before, and failing it alone;
    good and toxic ones it removed; and what its filter removes over all orders."""
    steps = []
    for order in permutations(range(len(LETTERS))):
        name, before = "".join(LETTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append(F.struct(F.lit(name).alias("filter_order"), F.lit(step).alias("step"), F.lit(1 << i).alias("own"),
                                  F.lit(before).alias("before")))
            before |= 1 << i
    each = counts.select("*", F.inline(F.array(*steps)))
    fails, gone = (F.col("failed").bitwiseAND(F.col(c)) != 0 for c in ("own", "before"))
    removed = fails & ~gone
    # each filter that a document fails comes first in an equal share of all orders
    share = (len(steps) / len(LETTERS) / F.bit_count("failed")).cast("long")

    def total(where: Column) -> Column:
        return F.sum(F.when(where, F.col("n")).otherwise(0)).cast("long")

    return each.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(removed & (F.col("good") == 1)).alias("good_lost"),
        total(removed & (F.col("toxic") == 1)).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * share).otherwise(0)).cast("long").alias("shapley"))
