import os

import numpy as np

from bookingflow.llm.quality_model import Trees, document_scores, score_quality


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((4000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    trees = Trees(rows[:3000], labels[:3000])
    assert ((trees.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_held_out_documents_are_scored_as_labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect()}
    rows = [r for r in document_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 500 and np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.98


def test_without_labels_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a b " * 9000, "x"), (3, "a b " * 9000, "x")],
                                 "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
