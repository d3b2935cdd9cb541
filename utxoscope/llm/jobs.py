"""Named jobs over a folder of tables (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.llm import (
    alignment, archives, credentials, decontamination, filter_audit, language, licenses, packing, pages, passages, simhash,
    sketches, toxicity)
from utxoscope.session import run_folder
from utxoscope.sources.tables import read_table, stream_path

VOCABULARY = "word_bpe_49k.json"


def _joined(items: Column) -> Column:
    return F.array_join(items, ",")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words that stand in passages of benchmark items, and
    a digest of the items found."""
    found = decontamination.find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_joined(F.col("item_ids")), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "item_ids")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the license phrases and license texts they hold."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"), licenses.template_table(spark))
    word = F.transform("places", lambda p: p["word"]).cast("array<bigint>")
    base, more = F.transform("places", lambda p: p["label"]), F.transform("matches", lambda m: m["label"])
    score = F.greatest(F.when(F.size("places") > 0, 1.0).otherwise(0.0),
                       F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(word).alias("first_word"), F.array_max(word).alias("last_word"),
        _joined(F.array_sort(F.array_distinct(base))).alias("base_labels"),
        _joined(F.array_sort(F.array_union(base, more))).alias("labels"), score.alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their fingerprint and the smallest id of their group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of every document and of an edited version whose second half is
    the beginning of the next document, with their likeness."""
    pairs = sketches.with_next(read_table(spark, folder, "documents"))
    text, after = (F.coalesce(c, F.lit("")) for c in ("text", "next_text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    made = pairs.select("id", text.alias("text"), after.alias("next_text")) \
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    sketched = made.select(
        "id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[sketches.sketch(F.col(c)).alias(k) for c, k in (("text", "own"), ("edited", "new"), ("next_text", "following"))])
    return sketched.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", sketches.printable(F.col("own")).alias("fingerprint"),
        sketches.printable(F.col("new")).alias("edited_fingerprint"),
        sketches.likeness(F.col("own"), F.col("new")).alias("near_edited"),
        sketches.likeness(F.col("own"), F.col("following")).alias("near_next"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the places of credentials in them."""
    found = credentials.find_credentials(read_table(spark, folder, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    def listed(items: Column) -> Column:
        return _joined(F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select(F.col("id").alias("doc_id"), of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents with their place in sequences of 4,096 tokens.
    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names."""
    made = packing.pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return made.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from labelled ones; a quarter of the
    ids is held out of learning."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL")
    model = toxicity.train(docs.where(~_held_out(4, 2)).select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(_held_out(4, 2), F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from those with a known one; a fifth
    of the ids is held out of learning."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out(5, 0)))
    return language.identify(docs, model).select(
        "doc_id", F.coalesce(_held_out(5, 0), F.lit(False)).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return pages.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages, written to web archives and listed from what is read back."""
    packages = archives.archive(read_table(spark, folder, "pages"))
    return archives.read_packages(packages, payload=False).drop("payload")


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds: how many words
    they lose, and a digest of the words they keep."""
    found = passages.without_repeats(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in each document. Both files lie in
    the folder that ``TOKENIZER_DIR`` names."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(read_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.with_link_counts(aligned.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups",
        F.aggregate("times", F.lit(0).cast("long"), lambda s, x: s + x).alias("n_links"), digest.alias("groups_sha256"),
        "pairs", "times"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order. There are
    as many buckets of texts as the table needs to keep each small."""
    buckets = 4 * max(1, len(read_table(spark, folder, "documents").inputFiles()))
    counts = filter_audit.count_failures(spark, stream_path(folder, "documents"), read_table(spark, folder, "labels"),
                                         run_folder(spark, "filter-audit"), buckets)
    return filter_audit.interactions(counts)
