"""Sparse feature rows, and logistic regression on a bounded sample of them."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from quayside.llm.tasks import counts_to_offsets, counts_to_segment_ids, concat_ranges

SPARSE_TYPE = "struct<features: array<int>, amounts: array<float>>"


@dataclass
class SparseRows:
    """A CSR-style sparse matrix of (feature, amount) entries; `sizes` holds the number of entries per row."""

    sizes: np.ndarray
    features: np.ndarray
    amounts: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, features: np.ndarray, num_rows: int
    ) -> SparseRows:
        """Build a count matrix with `num_rows` rows from (row, feature) pairs. Features are sorted within each row."""
        pairs, counts = np.unique(
            rows.astype(np.int64) << 32 | features, return_counts=True
        )
        return cls(
            np.bincount(pairs >> 32, minlength=num_rows),
            pairs & 0xFFFFFFFF,
            counts.astype(float),
        )

    @classmethod
    def of_columns(cls, *columns: np.ndarray) -> SparseRows:
        num_rows, width = len(columns[0]), len(columns)
        return cls(
            np.full(num_rows, width),
            np.tile(np.arange(width), num_rows),
            np.column_stack(columns).ravel(),
        )

    @classmethod
    def from_arrow(cls, rows: pa.Array | pa.ChunkedArray) -> SparseRows:
        features, amounts = (
            rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
        ).flatten()
        return cls(
            features.value_lengths().to_numpy(),
            features.flatten().to_numpy(),
            amounts.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.Array:
        """Convert the rows to an Arrow array of `SPARSE_TYPE`."""
        fields = [
            self.nest(self.features.astype(np.int32)),
            self.nest(self.amounts.astype(np.float32)),
        ]
        return pa.StructArray.from_arrays(fields, ["features", "amounts"])

    def nest(self, values: np.ndarray | pa.Array) -> pa.Array:
        """Group per-entry `values` into one list per row."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def offsets(self) -> np.ndarray:
        return counts_to_offsets(self.sizes)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return counts_to_segment_ids(self.sizes)

    def take(self, rows: np.ndarray) -> SparseRows:
        entries = concat_ranges(self.offsets[rows], self.sizes[rows])
        return SparseRows(
            self.sizes[rows], self.features[entries], self.amounts[entries]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors by row."""
        totals = np.zeros((len(self), *values.shape[1:]))
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(values, self.offsets[:-1][is_nonempty])
        return totals

    def at_unit_length(self, amounts: np.ndarray) -> SparseRows:
        """Return L2-normalized rows with the same features and the given positive `amounts`."""
        return SparseRows(
            self.sizes,
            self.features,
            amounts / np.sqrt(self.sums(amounts**2))[self.rows],
        )


@dataclass
class LogisticModel:
    """A binary logistic regression model, with label 1 as the positive class."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, rows: SparseRows, targets: np.ndarray, width: int, penalty: float
    ) -> LogisticModel:
        """Minimize summed log loss plus the L2 term `penalty * ||weights||^2 / 2`. Empty input gives probability 0.5."""

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:-1]
            logits = cls(weights, params[-1]).log_odds(rows)
            errors = sigmoid(logits) - targets
            gradient = (
                np.bincount(
                    rows.features, rows.amounts * np.repeat(errors, rows.sizes), width
                )
                + penalty * weights
            )
            loss = (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + penalty * weights @ weights / 2
            )
            return loss, np.append(gradient, errors.sum())

        params = _minimize(compute_loss_and_gradient, np.zeros(width + 1))
        return cls(params[:-1], params[-1])

    @classmethod
    def calibration(cls, labels: np.ndarray, *scores: np.ndarray) -> LogisticModel:
        """Fit Platt scaling to held-out `scores`. Targets are smoothed away from 0 and 1, more so for small samples."""
        num_positives = labels.sum()
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        return cls.fit(
            SparseRows.of_columns(*scores), targets, len(scores), penalty=1e-3
        )

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return rows.sums(self.weights[rows.features] * rows.amounts) + self.bias

    def probability(self, rows: SparseRows) -> np.ndarray:
        return sigmoid(self.log_odds(rows))

    def calibrated(self, rows: SparseRows, labels: np.ndarray) -> LogisticModel:
        """Return a copy of this model with its probabilities calibrated on held-out `rows`."""
        calibrator = LogisticModel.calibration(labels, self.log_odds(rows))
        return LogisticModel(
            self.weights * calibrator.weights[0],
            self.bias * calibrator.weights[0] + calibrator.bias,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize(
    objective: Callable,
    params: np.ndarray,
    max_iterations: int = 60,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex `objective` that returns its value and gradient."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-6:
            break
        direction, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        else:
            direction /= np.linalg.norm(gradient)
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params - direction))[0] > loss - 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        improvement = loss - trial[0]
        history.append((direction, gradient - trial[1]))
        params, (loss, gradient) = params - direction, trial
        if improvement <= tolerance * loss:
            break
    return params
