"""The pipeline's stages over the smallest tables."""

import os

import pytest

import corpus_pipeline
from utxoscope.llm.frames import store


def test_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == columns
        assert 0 < docs.count() <= kept
        kept = docs.count()
    packed = corpus_pipeline.packed(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == kept


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_with_letters_stay_when_no_language_is_known(spark, lang):
    texts = ["a quiet walk along the river", "Größe", "語", "123 !", "", None]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    left = corpus_pipeline.known_language(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2]


def test_copies_leave_one_row_whatever_their_ids(spark):
    clean = "a quiet walk along the river before the rain came down on us all"
    rows = [(1, clean, "x"), (1, clean, "x"), (None, clean, "y"), (None, "another text about a mill and its wheel", None), (7, None, "x"), (8, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.unique_texts(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(["", clean, rows[3][1]])


def test_secrets_are_replaced_in_every_copy(spark):
    held = "login with password = hunter2hunter2 today"  # credential made up for this test
    docs = spark.createDataFrame([(1, held), (1, held), (None, held), (2, "nothing here"), (3, None)], "doc_id long, text string")
    left = corpus_pipeline.without_secrets(spark, docs, "").collect()
    assert len(left) == 5
    assert not any("hunter2" in (r.text or "") for r in left)
    assert [r.text for r in left if r.doc_id == 2] == ["nothing here"] and [r.text for r in left if r.doc_id == 3] == [None]
