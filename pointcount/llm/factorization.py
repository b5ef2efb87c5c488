"""A second-order factorization machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent vector, and the interaction of two features is the
dot product of their vectors. All interactions are summed in time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from pointcount.llm import arrays

STEPS = 1200
BATCH_ROWS = 128

_LEARNING_RATE = 0.05
_DECAY = 0.999


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    # Make NumPy defer ``array @ rows`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __pow__(self, exponent: int) -> SparseRows:
        return replace(self, values=self.values**exponent)

    def __matmul__(self, right: np.ndarray) -> np.ndarray:
        products = (right.take(self.columns, axis=0).T * self.values).T
        sums = np.zeros((len(self.offsets) - 1, *right.shape[1:]), products.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(products, self.offsets[nonempty_rows])
        return sums

    def __rmatmul__(self, left: np.ndarray) -> np.ndarray:
        sums = np.empty((*left.shape[:-1], self.width), left.dtype)
        sizes = np.diff(self.offsets)
        for row in np.ndindex(left.shape[:-1]):
            sums[row] = np.bincount(
                self.columns, left[row].repeat(sizes) * self.values, self.width
            )
        return sums

    def narrowed(self) -> tuple[np.ndarray, SparseRows]:
        """Return the indices of the non-empty columns and the matrix restricted to them."""
        is_active = np.zeros(self.width, bool)
        is_active[self.columns] = True
        active = np.flatnonzero(is_active)
        index_map = np.empty(self.width, np.int32)
        index_map[active] = np.arange(len(active))
        columns = index_map.take(self.columns).astype(np.intp)
        return active, replace(self, columns=columns, width=len(active))


class FactorizationMachine(NamedTuple):
    """Model parameters: a global ``bias``, plus a weight and a row of ``factors`` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, x: np.ndarray | SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        return self._probabilities(x, x @ self.factors)

    def gradients(
        self, x: np.ndarray | SparseRows, y: np.ndarray
    ) -> FactorizationMachine:
        """Return the gradients of the mean log loss on a batch."""
        sums = x @ self.factors
        errors = (self._probabilities(x, sums) - y) / len(y)
        factor_grads = np.ascontiguousarray(((errors * sums.T) @ x).T)
        factor_grads -= (errors @ x**2)[:, None] * self.factors
        return FactorizationMachine(errors.sum(keepdims=True), errors @ x, factor_grads)

    def _probabilities(
        self, x: np.ndarray | SparseRows, sums: np.ndarray
    ) -> np.ndarray:
        self_interactions = x**2 @ np.einsum("ij,ij->i", self.factors, self.factors)
        interactions = (np.square(sums).sum(axis=1) - self_interactions) / 2
        return arrays.sigmoid(self.bias + x @ self.weights + interactions)


def _sample_minibatches(dice: np.random.Generator, num_rows: int) -> np.ndarray:
    """Return the row indices for each step, drawn from shuffled epochs so every row is used."""
    steps = max(STEPS, -(-num_rows // BATCH_ROWS))
    epochs = [
        dice.permutation(num_rows) for _ in range(-(-steps * BATCH_ROWS // num_rows))
    ]
    return np.concatenate(epochs)[: steps * BATCH_ROWS].reshape(steps, BATCH_ROWS)


def _put_rows(table: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``table[places] = rows``. Viewing each row as one element is several times faster."""
    if rows.size:
        row_dtype = f"V{rows[0].nbytes}"
        table.view(row_dtype).put(places, rows.view(row_dtype))


def fit(
    get_features: Callable[[np.ndarray], SparseRows],
    y: np.ndarray,
    feature_counts: np.ndarray,
    precisions: tuple[np.ndarray, np.ndarray],
    rank: int,
) -> FactorizationMachine:
    """Fit with mini-batch RMSProp. ``get_features`` returns the features for given row indices.

    For each feature, ``feature_counts`` is the number of rows containing it, and ``precisions`` are
    the L2 regularization strengths of its weight and factors. A step updates only the features in
    its batch, so each penalty is split across the rows containing the feature. It is applied as
    shrinkage after the step; in the gradient, it would make rare features oscillate around 0.
    """
    rng = np.random.default_rng(0)
    num_features = len(feature_counts)
    bias = np.log([(y.sum() + 1) / (len(y) - y.sum() + 1)], dtype=np.float32)
    factors = rng.standard_normal((num_features, rank), np.float32)
    factors *= 0.01
    factors[feature_counts == 0] = 0
    model = FactorizationMachine(bias, np.zeros(num_features, np.float32), factors)
    penalties = [
        (p / np.maximum(feature_counts, 1) / BATCH_ROWS).astype(np.float32)
        for p in precisions
    ]
    mean_squares = [np.zeros(len(param), np.float32) for param in model]
    update_counts = np.zeros(num_features, np.float32)
    batches = _sample_minibatches(rng, len(y))
    for step, batch in enumerate(batches):
        active, x = get_features(batch).narrowed()
        batch_model = FactorizationMachine(
            bias, model.weights.take(active), factors.take(active, axis=0)
        )
        grads = batch_model.gradients(x, y[batch].astype(np.float32))
        lr = _LEARNING_RATE * (1 - step / len(batches))
        update_counts[active] = num_updates = update_counts.take(active) + 1
        batch_counts = np.bincount(x.columns, minlength=len(active)).astype(np.float32)
        bias -= (
            lr
            * grads.bias
            / _update_running_rms(mean_squares[0], [0], grads.bias**2, step + 1)
        )
        squared_grads = grads.weights**2, np.einsum(
            "ij,ij->i", *[grads.factors] * 2
        ) / max(rank, 1)
        for k, (penalty, squared_grad) in enumerate(
            zip(penalties, squared_grads, strict=True), start=1
        ):
            step_size = lr / _update_running_rms(
                mean_squares[k], active, squared_grad, num_updates
            )
            updated = (batch_model[k].T - step_size * grads[k].T) / (
                1 + step_size * batch_counts * penalty.take(active)
            )
            _put_rows(model[k], active, updated.T)
    return model


def _update_running_rms(
    mean_squares: np.ndarray,
    places: np.ndarray,
    squared_grads: np.ndarray,
    num_updates: np.ndarray | int,
) -> np.ndarray:
    """Update the moving averages of squared gradients and return the bias-corrected RMS."""
    mean_squares[places] = means = (
        _DECAY * mean_squares.take(places) + (1 - _DECAY) * squared_grads
    )
    return np.sqrt(means / (1 - _DECAY**num_updates)) + 1e-8
