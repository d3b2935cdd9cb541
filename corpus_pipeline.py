"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before kept and returns documents
with the same columns, the last one packed sequences. ``run`` writes every
stage's result as Parquet and reads it back, so a lost executor costs at most the
stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.llm import credentials, decontamination, language, packing, simhash
from utxoscope.llm.frames import store
from utxoscope.sources.tables import read_table

KEY = "_text_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a digest of each text. Equal texts get equal decisions,
    so these need neither ids, which may be null or repeated, nor a stored copy
    of the texts."""
    return docs.withColumn(KEY, F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select(F.col("id").alias(KEY)).distinct(), KEY, "left_anti").drop(KEY)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language is ``und``, which is the only ground for
    rejection: a null text or one without letters. If no document has a known
    language, none can be learned, and the letters alone decide."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model, keep=tuple(docs.columns), lang_name="_language", score_name="_share")
    return found.where(F.col("_language") != language.UNKNOWN).select(*docs.columns)


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates. Exact copies are
    merged within each task first, so a frequent text is never one task's load."""
    rows = _keyed(docs)
    copies = simhash.near_duplicates(rows, id_col=KEY).where("id != component_id")
    return _without(rows.dropDuplicates([KEY]), copies).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    rows = _keyed(docs)
    found = decontamination.find_benchmark(rows, read_table(spark, sf_dir, "benchmark"), id_col=KEY)
    return _without(rows, found.where("n_hit > 0"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    rows = _keyed(docs)
    found = credentials.find_credentials(rows, id_col=KEY).where("size(spans) > 0") \
        .select(F.col("id").alias(KEY), F.col("spans").alias("_spans")).dropDuplicates([KEY])
    clean = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(credentials.redact(F.col("text"), F.col("_spans")))
    changed = rows.join(found, KEY, "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4,096 tokens. The vocabulary lies in
    the folder that ``TOKENIZER_DIR`` names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) \
        .withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near_duplicates", unique_texts),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
