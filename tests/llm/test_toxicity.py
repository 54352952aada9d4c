"""Held-out accuracy of the toxicity scores, and what clauses do to an insult's weight."""

from __future__ import annotations

import os

from pitwall.llm.storage import read_table
from pitwall.llm.toxicity import clause_weight, score_documents, toxicity_scores, without_toxic


def test_clauses_weigh_insults():
    weight = {"fool": 4.0}.get

    def total(clause):  # made-up insults
        return clause_weight(clause.split(), lambda w: weight(w, 0.0))

    assert total("a fool") == 4.0
    assert total("you fool") > total("a fool") > total("not a fool")
    assert total("she said fool") < total("you fool")
    assert total("kill you") > total("kill time") == 0


def test_held_out_accuracy(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    scores = toxicity_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    rows = scores.where("held_out").collect()
    right = [r for r in rows if r.predicted == r.toxic]
    assert len(right) / len(rows) > 0.98
    caught = [r.predicted for r in rows if r.toxic == 1]
    assert sum(caught) / len(caught) > 0.9


def test_odd_rows(spark):
    rows = [(i, "you awful blockhead" if i % 3 == 0 else "a fine day", "x") for i in range(60)]
    rows += [(None, None, "x"), (7, "", "x"), (7, "", "x"), (8, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(None, 1), (1, None)],
                                   "doc_id long, toxic int")
    got = score_documents(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.text[:5] for r in kept.collect() if r.text} == {"a fin", "word "}
    assert score_documents(docs, labels.limit(0)).where("predicted = 1").count() == 0
    assert score_documents(docs.limit(0), labels).count() == 0
