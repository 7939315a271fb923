"""Linear models and optimisers for fitting classifiers on bounded-size samples."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from orderflow.llm.words import counts_to_offsets, concat_ranges


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with ``width`` columns, where row ``r`` holds entries ``bounds[r]:bounds[r+1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def stack(cls, matrices: Iterable[np.ndarray], width: int) -> "SparseRows":
        """Stack dense matrices vertically, holding only one in memory at a time."""
        columns = [np.empty(0, np.int32)]
        values = [np.empty(0, np.float32)]
        counts = []
        for matrix in matrices:
            row_indices, col_indices = np.nonzero(matrix)
            columns.append(col_indices.astype(np.int32))
            values.append(matrix[row_indices, col_indices])
            counts.extend(np.bincount(row_indices, minlength=len(matrix)))
        return cls(
            np.concatenate(columns),
            np.concatenate(values),
            counts_to_offsets(counts),
            width,
        )

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.columns[row_slice], self.values[row_slice]

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        counts = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], counts)
        return SparseRows(
            self.columns[indices],
            self.values[indices],
            counts_to_offsets(counts),
            self.width,
        )

    def dense(self) -> np.ndarray:
        """Convert to a dense matrix."""
        counts = np.diff(self.bounds)
        matrix = np.zeros((len(counts), self.width), self.values.dtype)
        matrix[np.repeat(np.arange(len(counts)), counts), self.columns] = self.values
        return matrix

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        product = np.zeros((len(self.bounds) - 1, matrix.shape[1]), matrix.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        terms = matrix.take(self.columns, axis=0) * self.values[:, None]
        product[nonempty_rows] = np.add.reduceat(terms, self.bounds[nonempty_rows])
        return product


def fit_svm(
    features: SparseRows,
    rows: np.ndarray,
    is_positive: np.ndarray,
    cost: float = 1,
    epochs: int = 4,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss and return its weights. Rows must have unit length.

    Uses dual coordinate descent (Hsieh et al., 2008) with balanced class weights.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    upper_bounds = cost / (
        2 * np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    )
    weights = np.zeros(features.width)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            columns, values = features.row(rows[i])
            margin_violation = 1 - signs[i] * (values @ weights[columns])
            step = min(max(margin_violation, -duals[i]), upper_bounds[i] - duals[i])
            if step:
                duals[i] += step
                weights[columns] += step * signs[i] * values
    return weights


def fit_logistic(
    features: np.ndarray,
    is_positive: np.ndarray,
    l2_penalty: Sequence[float],
    prior: Sequence[float] | float = 0,
) -> np.ndarray:
    """Fit a small logistic regression with a per-coefficient ``l2_penalty`` centred on ``prior``."""
    l2_penalty = np.asarray(l2_penalty, float)
    coefficients = np.zeros(len(l2_penalty))
    for _ in range(50):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - is_positive) + l2_penalty * (
            coefficients - prior
        )
        hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(l2_penalty)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to every parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
