"""Shared training utilities: bounded sampling of labelled documents and a lightweight optimizer."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `doc_id`, `text` and `label` of at most `max_examples` labelled documents, sampled by id hash.

    `labels` has `doc_id` and `label`. Labels other than 0, 1 or booleans are ignored, and ids with conflicting labels
    are dropped. Documents that share an id are deduplicated by keeping the lexicographically greatest text.
    """
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND double(label) IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"),
            F.max("label").cast("int").alias("highest"),
        )
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.make_valid_utf8(F.coalesce(F.max("text"), F.lit(""))).alias("text"))
    )


def minimize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    upper_bounds: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Minimize by resilient backpropagation (Igel and Hüsken, 2000), which needs no loss values or learning rate."""
    weights = initial_weights.astype(float)
    step_sizes = np.full_like(weights, 0.1)
    prev_signs = np.zeros_like(weights)
    for _ in range(steps):
        signs = np.sign(gradient_fn(weights))
        signs[(weights >= upper_bounds) & (signs < 0)] = 0.0
        sign_agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            2.0,
        )
        prev_signs = np.where(sign_agreement < 0, 0.0, signs)
        weights = np.minimum(weights - prev_signs * step_sizes, upper_bounds)
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Fit logistic regression weights with L2 regularization towards `prior`. With no examples, they equal `prior`."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return features.T @ (
            sample_weights * (sigmoid(features @ weights) - labels)
        ) + l2_penalty * (weights - prior)

    return minimize_rprop(compute_gradient, prior, steps=200)
