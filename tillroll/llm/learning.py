"""Shared classifier utilities: bounded sampling of labelled documents, and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import sanitise_text

_MAX_NEWTON_STEPS = 50


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    content: Column | str,
) -> DataFrame:
    """Return the ``content`` and ``label`` of up to ``max_rows`` documents labelled 0 or 1, sampled by id hash.

    ``content`` is ``text`` or an expression derived from it. Texts are deduplicated so that no large group dominates
    the sample, and conflicting labels resolve to 1. ``text_hash`` is a sort key that depends only on the text.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    # The limit bounds the size of this broadcast.
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    )
    texts = docs.select("doc_id", sanitise_text("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = texts.select(F.xxhash64("text").alias("text_hash"), content, "label")
    return examples.groupBy(examples.columns[:-1]).agg(F.max("label").alias("label"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit by damped Newton's method and return the coefficients, intercept last. ``targets`` may be soft labels in [0, 1]."""
    design = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], ridge), 1e-3)

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalties @ coefficients**2 / 2
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (sample_weights * (probabilities - targets))
            + penalties * coefficients
        )
        hessian = (
            design.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ design + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients
