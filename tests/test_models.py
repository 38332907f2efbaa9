"""Learned jobs meet their quality bars on held-out data."""

from pyspark.ml.clustering import LDA

from feedyard.plans import models
from tests.conftest import data_dir


def test_language_identification_accuracy(spark):
    accuracy = models.held_out_language_accuracy(spark, data_dir("sf0.01"))
    assert accuracy >= 0.9


def test_language_labels_and_topics(spark):
    root = data_dir("sf0.01")
    labelled = models.language_identification(spark, root).collect()
    assert all(r["predicted"] in models.LANGUAGES and 0.0 <= r["score"] <= 1.0 for r in labelled)
    clusters = models.post_topic_clusters(spark, root, topics=4)
    rows = clusters.collect()
    assert rows and all(0 <= r["topic"] < 4 and len(r["terms"]) == 8 for r in rows)


def test_topics_are_fitted_to_posts_prepared_once(spark, monkeypatch):
    read, fit = [], LDA.fit
    monkeypatch.setattr(LDA, "fit", lambda self, docs: read.append(docs.inputFiles()) or fit(self, docs))
    assert models.post_topic_clusters(spark, data_dir("sf0.001"), topics=2).count() > 0
    assert read == [[]]
