"""A second-order factorisation machine with logistic loss, based on Rendle, "Factorization Machines" (2010)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tollmark.llm.quality.features import SparseRows

_BATCH_ROWS = 64
_MIN_STEPS = 300
_WEIGHT_LEARNING_RATE = 0.1
_FACTOR_LEARNING_RATE = 0.02
_INIT_SCALE = 0.02
_REGULARIZATION = 0.01


@dataclass
class FactorizationMachine:
    """Models each pairwise feature interaction as the dot product of the corresponding rows of ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        targets: np.ndarray,
        width: int,
        rank: int,
        epochs: int,
        seed: int,
    ) -> Self:
        """Fit targets between 0 and 1 with mini-batch AdaGrad. With no training rows, the model always predicts 0.5."""
        model = cls(
            0.0, np.zeros(width, np.float32), np.zeros((width, rank), np.float32)
        )
        if not len(targets):
            return model
        rng = np.random.default_rng(seed)
        is_seen = np.zeros(width, bool)
        is_seen[rows.features] = True
        model.factors[is_seen] = rng.normal(0, _INIT_SCALE, (is_seen.sum(), rank))
        model.bias = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
        # Initialise the accumulators to 1 so that a rare word does not get a full-size update from a single document.
        squared_gradients = np.ones((width, 1 + rank), np.float32)
        num_batches = -(-len(targets) // _BATCH_ROWS)
        for _ in range(max(epochs, _MIN_STEPS // num_batches)):
            for batch in np.array_split(rng.permutation(len(targets)), num_batches):
                model._step(rows.take(batch), targets[batch], squared_gradients)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of the positive class for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning the probabilities, the scaled factors and their per-row sums.

        Pairwise interactions are summed in linear time as (square of the sum - sum of the squares) / 2.
        """
        starts = rows.bounds[:-1]
        scaled_factors = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        factor_sums = np.add.reduceat(scaled_factors, starts)
        per_feature_terms = (
            self.weights.take(rows.features) * rows.values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        logits = (
            self.bias
            + np.add.reduceat(per_feature_terms, starts, dtype=np.float64)
            + np.square(factor_sums).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, scaled_factors, factor_sums

    def _step(
        self, rows: SparseRows, targets: np.ndarray, squared_gradients: np.ndarray
    ) -> None:
        predictions, scaled_factors, factor_sums = self._forward(rows)
        sizes = np.diff(rows.bounds)
        linear_gradients = np.repeat(predictions - targets, sizes) * rows.values
        other_factor_sums = np.repeat(factor_sums, sizes, axis=0) - scaled_factors
        active_features, inverse_indices = np.unique(rows.features, return_inverse=True)
        gradients = np.column_stack(
            [
                np.bincount(inverse_indices, component)
                for component in (
                    linear_gradients,
                    *(other_factor_sums.T * linear_gradients),
                )
            ]
        )
        gradients += _REGULARIZATION * np.column_stack(
            [self.weights[active_features], self.factors[active_features]]
        )
        squared_gradients[active_features] = accumulator = squared_gradients[
            active_features
        ] + np.square(gradients)
        updates = gradients / np.sqrt(accumulator)
        self.weights[active_features] -= _WEIGHT_LEARNING_RATE * updates[:, 0]
        self.factors[active_features] -= _FACTOR_LEARNING_RATE * updates[:, 1:]
