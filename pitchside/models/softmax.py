"""Multinomial logistic regression over low-cardinality inputs.

A single aggregation reduces the training data to a count per combination of inputs and label.
These counts are sufficient statistics, so training takes one pass over the data. Because counts
are exact, the fitted model does not depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

MAX_COMBINATIONS = 500_000


@dataclass(frozen=True)
class SoftmaxModel:
    """Softmax classifier. `weights` has a row per term (SQL expression) and a column per class."""

    terms: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        terms: Sequence[str],
        classes: int,
    ) -> SoftmaxModel:
        """Fit to `df`. `label` must be zero-based, and `terms` must depend only on `input_cols`."""
        term_exprs = (
            f"double({term}) AS term_{index}" for index, term in enumerate(terms)
        )
        counts = (
            df.groupBy(*input_cols, "label")
            .count()
            .selectExpr("count", "label", *term_exprs)
            .limit(MAX_COMBINATIONS + 1)
            .toArrow()
        )
        if len(counts) > MAX_COMBINATIONS:
            raise ValueError(
                f"The inputs take over {MAX_COMBINATIONS} values; bin them coarser."
            )
        matrix = np.column_stack([column.to_numpy() for column in counts.columns])
        matrix = matrix[np.lexsort(matrix.T)]
        one_hot_labels = np.eye(classes)[matrix[:, 1].astype(int)]
        return cls(terms, _fit_newton(matrix[:, 2:], one_hot_labels, matrix[:, 0]))

    def predict(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add one probability column per class, named by `output_cols`."""
        logit_cols = [f"{name}_logit" for name in output_cols]
        logit_exprs = (
            " + ".join(
                f"{weight:.12e}D * ({term})" for weight, term in zip(column, self.terms)
            )
            for column in self.weights.T
        )
        probability_exprs = (
            f"1 / ({' + '.join(f'exp({other} - {logit})' for other in logit_cols)}) AS {name}"
            for name, logit in zip(output_cols, logit_cols)
        )
        scored = df.selectExpr(
            "*", *(f"{sql} AS {logit}" for sql, logit in zip(logit_exprs, logit_cols))
        )
        return scored.selectExpr(*df.columns, *probability_exprs)


def _fit_newton(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Minimise log loss with a unit L2 penalty, which keeps weights finite on little or no data."""
    num_features = features.shape[1]
    num_classes = targets.shape[1]

    def compute_log_probs(weights: np.ndarray) -> np.ndarray:
        logits = features @ weights
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def compute_loss(weights: np.ndarray) -> float:
        return (weights**2).sum() / 2 - counts @ (
            targets * compute_log_probs(weights)
        ).sum(axis=1)

    weights = np.zeros((num_features, num_classes))
    for _ in range(100):
        probs = np.exp(compute_log_probs(weights))
        gradient = features.T @ (counts[:, None] * (probs - targets)) + weights
        covariances = (
            counts[:, None, None]
            * probs[:, :, None]
            * (np.eye(num_classes) - probs[:, None, :])
        )
        blocks = [
            [(features.T * cov) @ features for cov in row] for row in covariances.T
        ]
        hessian = np.block(blocks) + np.eye(num_features * num_classes)
        step = (
            np.linalg.solve(hessian, gradient.T.ravel())
            .reshape(num_classes, num_features)
            .T
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
