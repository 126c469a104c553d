"""The co-trained classifier is accurate and calibrated on documents with held-out labels."""

import numpy as np
import pytest

from inboxframe.llm import quality_classifier
from inboxframe.llm.corpus import read_corpus
from inboxframe.llm.quality_classifier import CoTrainingConfig, score_quality
from tests.llm.odd_corpus import EDGE_CASE_ROWS, make_document, documents
from tests.support import to_multiset, collect_column


def make_labels(spark, values):
    return spark.sql(f"FROM VALUES {values} AS t(doc_id, quality) SELECT *")


def test_held_out_accuracy_and_calibration(spark, data_root):
    docs, labels = (
        read_corpus(spark, f"{data_root}/sf0.01", table)
        for table in ("documents", "labels")
    )
    scores_df = score_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = scores_df.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert np.mean(held_out.kept[held_out.quality == 1]) >= 0.95
    assert np.mean(held_out.kept[held_out.quality == 0]) <= 0.1
    for score in (held_out.score, held_out.content_score, held_out.metadata_score):
        assert np.mean((score - held_out.quality) ** 2) < np.var(held_out.quality) / 3


def test_few_labels_require_co_training_for_unseen_source_and_vocabulary(spark):
    """Labels separate two sources, whose pseudo-labeled documents then supply the new vocabulary."""
    templates = [
        ("press", "alpha beta."),
        ("farm", "gamma zeta."),
        ("press", "river hill."),
        ("farm", "cheap pill."),
        ("forum", "river hill."),
        ("forum", "cheap pill."),
    ]
    rows = [
        make_document(doc_id, *reversed(templates[doc_id % 6])) for doc_id in range(60)
    ]
    labels = make_labels(spark, "(0, 1), (1, 0), (6, 1), (7, 0)")

    def count_errors(exchanges):
        config = CoTrainingConfig(exchanges=exchanges, calibration_share=0.0)
        scores_df = score_quality(documents(spark, rows), labels, plan=config)
        return scores_df.where("kept != (doc_id % 2 = 0)").count()

    assert (count_errors(exchanges=0), count_errors(exchanges=1)) == (10, 0)


def test_view_gets_pseudo_labels_when_only_the_other_view_is_confident(spark):
    scores_df = spark.sql(
        """FROM VALUES (0.1, 5, 0), (0.2, 1, -5), (0.3, 5, -5), (0.4, 1, 1)
           AS t(draw, content_log_odds, metadata_log_odds)
           SELECT *, int(draw * 10) AS content, int(draw * 10) AS metadata"""
    )
    pseudo_labels = quality_classifier._pseudo_labels(scores_df, CoTrainingConfig())
    assert pseudo_labels["metadata"].drop("draw").collect() == [(1, 1.0)]
    assert pseudo_labels["content"].drop("draw").collect() == [(2, 0.0)]


def test_scores_all_edge_case_rows(spark, odd_docs):
    invalid_labels = "(7, 0), (7, 1), (8, NULL), (NULL, 1)"
    labels = make_labels(spark, f"(1, 1), (6, 1), (2, 0), (3, 0), {invalid_labels}")
    config = CoTrainingConfig(exchanges=1, iterations=5, calibration_share=0.0)
    rows = score_quality(odd_docs, labels, plan=config).collect()
    assert to_multiset([row[:1] for row in rows]) == to_multiset(
        [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    predictions = {row.doc_id: row.kept for row in rows}
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 6)] == [
        True,
        False,
        False,
        True,
    ]


def test_scores_fall_back_to_prior_with_single_class_labels(spark, odd_docs, no_docs):
    labels = make_labels(spark, "(1, 1), (5, 1)")
    assert collect_column(score_quality(odd_docs, labels), "score") == pytest.approx(
        [0.75] * len(EDGE_CASE_ROWS)
    )
    assert score_quality(no_docs, labels).isEmpty()
