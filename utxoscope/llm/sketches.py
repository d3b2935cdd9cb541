"""Threshold-scaled sketches: comparable fingerprints of whole documents.

A sketch keeps every shingle hash below a fixed fraction of the hash range. It
grows with its document, so a short text can be found inside a long one, and
the union of two sketches is the sketch of both texts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from utxoscope.llm.native import bind

SHINGLE = 5


def sketch(text: Column, fraction: float = 0.125, size: int = SHINGLE) -> Column:
    """The sorted distinct hashes of the text's shingles of ``size`` words that
    lie in the lowest ``fraction`` of the range. A text with fewer words is one
    shingle; if nothing lies below the threshold, the smallest hash alone is
    kept, so that only a text without words has an empty sketch."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    highest = min(-(1 << 63) + int(fraction * (1 << 64)), (1 << 63) - 1)

    def shingles(h: Column) -> Column:
        runs = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]))
        return F.slice(runs, 1, F.greatest(F.size(h) - (size - 1), F.lit(1)))

    def keep(runs: Column) -> Column:
        low = F.filter(runs, lambda x: x <= F.lit(highest))
        return bind(low, lambda k: F.when((F.size(k) == 0) & (F.size(runs) > 0), F.array(F.array_min(runs))).otherwise(k))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.array_sort(F.array_distinct(bind(bind(hashes, shingles), keep)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sketches' union, 0 to 1; two empty ones are alike."""
    shared, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(shared / either)


def containment(a: Column, b: Column) -> Column:
    """Part of sketch ``a`` that ``b`` holds too, 0 to 1, however much longer
    ``b`` is; an empty sketch is contained in any."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def printable(hashes: Column) -> Column:
    """A sketch as one string of fixed-width lower-case hex numbers."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, next_text): each document with the text of the one after it in
    descending id order; after the last comes the first.

    The ids are cut into ranges of about equal count, each sorted by itself.
    The documents at a range's upper end are also sent to the range above, where
    they only serve as the successor of its last document. Equal ids follow each
    other by text. A null id has no place in the order: its document has no next
    text and is no document's next.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.where("id IS NOT NULL").agg(
        F.percentile_approx("id", [i / ranges for i in range(1, ranges + 1)], 100 * ranges).alias("tops"),
        F.max("id").alias("top")).first()
    tops = sorted({*(ids["tops"] or []), *([ids["top"]] if ids["top"] is not None else [])})
    own = F.when(F.col("id").isNull(), -1).otherwise(
        F.size(F.filter(F.array(*map(F.lit, tops)), lambda b: b < F.col("id"))) if tops else F.lit(0))
    # the head of a range follows the tail of the range above; the overall head follows the overall tail
    above = F.when(own == len(tops) - 1, 0).otherwise(own + 1)
    head = F.coalesce(F.col("id").isin(tops), F.lit(False))
    place = F.struct(own.alias("part"), F.lit(False).alias("extra"))
    places = F.when(head, F.array(place, F.struct(above.alias("part"), F.lit(True).alias("extra")))) \
        .otherwise(F.array(place))
    order = W.partitionBy("part").orderBy("extra", F.desc("id"), "text")
    return rows.select("id", "text", F.inline(places)) \
        .withColumn("next_text", F.when(F.col("id").isNotNull(), F.lead("text").over(order))) \
        .where("NOT extra").select("id", "text", "next_text")
