"""Every stage of the corpus pipeline on odd rows, and the whole of it on small tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm.storage import read_table


def test_stages_take_odd_and_empty_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    # Made-up rows: nulls everywhere, repeated rows, a very long text, a clashing column name.
    rows = [(None, None, None, "x"), (1, "", "a", "x"), (2, "some plain words here", None, "x"),
            (2, "some plain words here", None, "x"), (3, "word " * 40_000, "a", "x"),
            (4, "other text of a few words", "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score string")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        got = stage(spark, docs, folder)
        assert got.count() > 0, name
        if name != "tokens":
            assert got.columns == docs.columns, name


def test_toxic_documents_without_labels_are_dropped(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, folder, "labels").where("toxic = 1")
    new = (read_table(spark, folder, "documents").join(labels, "doc_id", "left_semi")
           .withColumn("doc_id", F.col("doc_id") + 10**12))
    assert corpus_pipeline.drop_toxic(spark, new, folder).count() < 0.2 * new.count()


def test_whole_pipeline(spark, small_dir):
    got = corpus_pipeline.run(spark, small_dir)
    ids = {r.doc_id for r in got.select("doc_id").distinct().collect()}
    assert 20 < len(ids) < read_table(spark, small_dir, "documents").count()


def test_tokens_come_with_the_text_they_stand_for(spark):
    docs = spark.createDataFrame([(1, "Some plain words"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    assert got[1].decoded.replace("</w>", " ").split() == ["some", "plain", "words"] and len(got[1].ids) >= 12
    assert got[2].decoded == "" and not got[2].ids
