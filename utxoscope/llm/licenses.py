"""Find license texts in documents by an exact set-similarity join.

A text block (lines up to a blank one) matches a template when it holds at least
``threshold`` of the template's distinct words. The join finds every such pair:

1. Template words are ordered by how many blocks of the whole corpus hold them.
2. A matching block must hold one of a template's rarest words (its prefix), so
   only those are joined. The first shared word and the lengths after it in both
   ordered sets bound the possible overlap, and blocks too short are left out.
3. Survivors are verified by counting the words they share with the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utxoscope.llm.frames import store, with_row
from utxoscope.llm.native import bind, word_array

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and wording of common license statements.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
]
MAX_TEMPLATE_WORDS = 10_000


def phrase_places(words: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Array of (word, label) for all places where a phrase's words stand
    consecutively; ``word`` is the index of its first word, from 0."""
    return F.array_sort(bind(words, lambda w: F.concat(*[_phrase(w, p.split(), label) for p, label in phrases.items()])))


def _phrase(words: Column, parts: list[str], label: str) -> Column:
    first = F.filter(F.transform(words, lambda x, i: F.when(x == parts[0], i)), lambda i: i.isNotNull())

    def whole(i: Column) -> Column:
        same = F.lit(True)
        for k, part in enumerate(parts):
            same = same & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return same

    return F.transform(F.filter(first, whole), lambda i: F.struct(i.alias("word"), F.lit(label).alias("label")))


def template_table(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    return spark.createDataFrame(templates, "label string, text string")


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.9) -> DataFrame:
    """(id, n_words, places, matches) for every row: the known phrases with their
    word positions, and the templates that some block of the text matches, as an
    array of (label, score) with the best score per label.

    Null and empty texts have no words, places or matches; repeated rows are
    judged one by one; empty tables give no rows or no matches. ``templates``
    (label, text) may hold at most 10,000 distinct words in all, since that
    vocabulary goes to every task.
    """
    known = templates.where("label IS NOT NULL").select(
        "label", F.array_distinct(word_array(F.col("text"))).alias("words")).distinct().where("size(words) > 0")
    known = store(known.withColumn("template", F.xxhash64("label", "words")), "license-templates")
    vocabulary = [r[0] for r in known.select(F.explode("words")).distinct().limit(MAX_TEMPLATE_WORDS + 1).collect()]
    if len(vocabulary) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates hold more than {MAX_TEMPLATE_WORDS} distinct words")
    wanted = F.array(*map(F.lit, sorted(vocabulary))).cast("array<string>")

    text = F.coalesce(F.col("text"), F.lit(""))
    likely = F.lower(text).contains("license")
    blocks = F.transform(F.split(text, r"\n[ \t\r]*\n"), lambda b: bind(word_array(b), lambda w: F.struct(
        F.size(w).alias("n"), F.array_intersect(w, wanted).alias("words"))))
    scanned = store(with_row(docs, id=F.col(id_col), text=F.col(text_col)).select(
        "row", "id", blocks.alias("blocks"),
        F.when(likely, phrase_places(word_array(F.col("text")))).alias("places")), "license-blocks")

    block = scanned.select("row", F.posexplode("blocks").alias("block", "b")).select("row", "block", "b.n", "b.words")
    counts = block.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("times"))
    ordered = known.select("template", "label", "words", F.explode("words").alias("word")) \
        .join(counts, "word", "left") \
        .groupBy("template", "label", "words").agg(F.array_sort(F.collect_list(F.struct(
            F.coalesce("times", F.lit(0)).alias("times"), "word"))).alias("ranked"))
    need = F.ceil(F.size("words") * F.lit(threshold) - 1e-9)
    prefixes = store(ordered.select("template", "label", F.col("words").alias("wanted"), need.alias("need"),
                                    F.posexplode("ranked").alias("at", "r"))
                     .where(F.col("at") <= F.size("wanted") - F.col("need"))
                     .select("template", "label", "wanted", "need", "at", "r.word"), "license-prefixes")
    shared = F.size(F.array_intersect("words", "wanted"))
    matches = block.select("row", "block", "words", F.explode("words").alias("word")) \
        .join(prefixes, "word") \
        .where((F.size("words") >= F.col("need")) & (F.size("wanted") - F.col("at") >= F.col("need"))
               & (shared >= F.col("need"))) \
        .groupBy("row", "label").agg(F.max(shared / F.size("wanted")).alias("score")) \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("label", "score"))).alias("matches"))
    none = F.array()
    n_words = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, b: a + b["n"])
    return scanned.select("row", "id", n_words.alias("n_words"), "places").join(matches, "row", "left").select(
        "id", "n_words", F.coalesce("places", none.cast("array<struct<word:int,label:string>>")).alias("places"),
        F.coalesce("matches", none.cast("array<struct<label:string,score:double>>")).alias("matches"))
