"""Logistic regression on a bounded sample of examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with nonzero entries sorted by row and then by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def minus(self, other: SparseMatrix) -> SparseMatrix:
        n_cols = max(self.shape[1], 1)
        flat_indices = np.concatenate(
            [matrix.rows * n_cols + matrix.columns for matrix in (self, other)]
        )
        indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return SparseMatrix(
            indices[values != 0] // n_cols,
            indices[values != 0] % n_cols,
            values[values != 0],
            self.shape,
        )

    def curvature_bound(self, row_weights: np.ndarray | float) -> np.ndarray:
        """Return a diagonal upper bound on ``M' diag(row_weights) M``, in the positive semidefinite sense."""
        abs_matrix = self._replace(values=np.abs(self.values))
        return abs_matrix.transposed_times(
            row_weights * abs_matrix.times(np.ones(self.shape[1]))
        )


def fit_with_logit_pairing(
    features: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    penalties: np.ndarray,
    lasso: float = 0.5,
    ridge: float = 0.05,
    iterations: int = 600,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to non-negative features.

    Minimises log loss plus an elastic net penalty and ``sum(penalties * (pair_diffs @ weights)**2)``, using accelerated
    projected gradient descent (FISTA; Beck and Teboulle, 2009) with a safe step size per weight. One pseudo-example
    with no features and a label of 0.1 keeps the bias finite, and low when there are no examples.
    """
    row_sums = 1 + features.times(np.ones(features.shape[1]))
    hessian_bound = (
        features.transposed_times(row_sums / 4)
        + pair_diffs.curvature_bound(2 * penalties)
        + ridge
    )
    steps = 1 / np.append(hessian_bound, (row_sums.sum() + 1) / 4)
    params = lookahead = np.zeros(features.shape[1] + 1)
    for iteration in range(iterations):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = sigmoid(features.times(weights) + bias) - labels
        reg_grad = (
            pair_diffs.transposed_times(2 * penalties * pair_diffs.times(weights))
            + ridge * weights
            + lasso
        )
        updated = lookahead - steps * np.append(
            features.transposed_times(errors) + reg_grad,
            errors.sum() + sigmoid(bias) - 0.1,
        )
        prev_params = params
        params = np.append(np.maximum(updated[:-1], 0), updated[-1])
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
    return params[:-1], float(params[-1])


def fit_dense(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to a few dense features using damped Newton steps. Expects examples of both classes."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).sum()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + ridge * weights
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights[:-1] / scale, float(weights[-1] - weights[:-1] / scale @ mean)
