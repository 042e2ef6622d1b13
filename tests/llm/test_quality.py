"""Test k-NN voting against a full sort, and quality scoring on held-out texts."""

from __future__ import annotations

import numpy as np
import pytest

from pledgebook.llm.quality import fit_quality, score_quality, knn_vote
from tests.llm.corpus_rows import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
    words,
)


def generate_document_text(seed):
    """Generate synthetic text. Every fourth seed yields one of three kinds of low-quality text."""
    tokens = words(30 + seed % 200, seed, vocabulary=2000)
    low_quality_texts = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * len(tokens)),
    ]
    return " ".join(tokens) if seed % 4 else low_quality_texts[seed % 3]


def test_knn_vote_matches_full_sort_by_cosine_similarity():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(20, 6))
    examples = rng.normal(size=(300, 6))
    labels = rng.integers(0, 2, 300)
    for query, score in zip(queries, knn_vote(queries, examples, labels, neighbours=7)):
        similarities = (
            examples @ query / np.linalg.norm(examples, axis=1) / np.linalg.norm(query)
        )
        nearest = np.argsort(-similarities)[:7]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=similarities[nearest] ** 4)
        )


def test_knn_vote_includes_ties_and_returns_mean_label_for_orthogonal_query():
    examples = np.array([[1.0, 0, 0]] * 3 + [[0, 1.0, 0]])
    labels = np.array([1, 0, 0, 1])
    assert knn_vote(
        np.array([[2.0, 0, 0], [0, 0, 1.0]]), examples, labels, neighbours=1
    ) == pytest.approx([1 / 3, 1 / 2])


def test_detects_held_out_low_quality_text_and_scores_edge_cases_deterministically(
    spark,
):
    documents_df = create_documents_df(
        spark,
        [
            *((seed, generate_document_text(seed)) for seed in range(400)),
            *edge_case_documents(),
        ],
    )
    labels = [(seed, int(seed % 4 > 0)) for seed in range(200)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (9001, 0),
    ]
    model = fit_quality(
        documents_df, spark.createDataFrame(labels, "doc_id long, label int")
    )
    assert len(model.labels) == 200

    scores = count_rows(score_quality(documents_df, model))
    assert scores == count_rows(score_quality(documents_df.repartition(5), model))
    assert scores.total() == 400 + len(edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores.keys())
    assert all(
        (scores_by_id[seed] >= 0.5) == (seed % 4 > 0) for seed in range(200, 400)
    )
    assert scores_by_id[9000] == scores_by_id[9001] < 0.5


def test_fit_respects_max_examples_and_untrained_model_returns_neutral_score(spark):
    documents_df = create_documents_df(
        spark, [(seed, generate_text(20, seed)) for seed in range(30)]
    )
    labels_df = documents_df.selectExpr("doc_id", "1 AS label")
    assert len(fit_quality(documents_df, labels_df, max_examples=5).labels) == 5
    untrained_model = fit_quality(create_documents_df(spark, []), labels_df)
    assert {
        row.score for row in score_quality(documents_df, untrained_model).collect()
    } == {0.5}
    assert score_quality(create_documents_df(spark, []), untrained_model).isEmpty()
