"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a low-rank factor vector, and the interaction of two features
is the dot product of their factors. The sum over all pairs equals half the difference between the
square of the sum and the sum of the squares, so scoring is linear in the number of active features.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, tanh

import numpy as np

# The unique indices of the active features, and their values.
SparseFeatures = tuple[np.ndarray, np.ndarray]

LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-3
INIT_STDDEV = 0.01
LEAST_EPOCHS, LEAST_STEPS = 4, 10_000


class FactorisationMachine:
    """Binary classifier. `table` has one row per feature: its linear weight, then its factors."""

    def __init__(self, bias: float, table: np.ndarray):
        self.bias, self.table = bias, table

    @classmethod
    def fit(
        cls,
        examples: Sequence[SparseFeatures],
        labels: Sequence[int],
        n_features: int,
        rank: int,
    ) -> FactorisationMachine:
        """Minimise the logistic loss with AdaGrad. Training is deterministic."""
        rng = np.random.default_rng(0)
        table = np.zeros((n_features, 1 + rank), np.float32)
        # Features unseen in training keep zero factors, so they add no noise at inference time.
        is_seen = np.zeros(n_features, bool)
        for indices, _ in examples:
            is_seen[indices] = True
        table[is_seen, 1:] = rng.normal(0, INIT_STDDEV, (is_seen.sum(), rank))
        n_positive = sum(labels)
        model = cls(log((n_positive + 1) / (len(labels) - n_positive + 1)), table)

        grad_sq_sums = np.full_like(table, 0.1)
        bias_grad_sq_sum = 0.1
        for _ in range(max(LEAST_EPOCHS, LEAST_STEPS // max(len(labels), 100))):
            for i in rng.permutation(len(labels)):
                indices, values = examples[i]
                params = table[indices]
                logit, sums = model._forward(params, values)
                error = _sigmoid(logit) - labels[i]

                partials = sums - values[:, None] * params
                partials[:, 0] = 1
                gradient = values[:, None] * (error * partials) + WEIGHT_DECAY * params
                grad_sq_sums[indices] = accumulated = (
                    grad_sq_sums[indices] + gradient**2
                )
                table[indices] = params - LEARNING_RATE * gradient / np.sqrt(
                    accumulated
                )
                bias_grad_sq_sum += error**2
                model.bias -= LEARNING_RATE * error / bias_grad_sq_sum**0.5
        return model

    def probability(self, features: SparseFeatures) -> float:
        """Return the predicted probability of the positive class (label 1)."""
        indices, values = features
        return _sigmoid(self._forward(self.table.take(indices, axis=0), values)[0])

    def _forward(
        self, params: np.ndarray, values: np.ndarray
    ) -> tuple[float, np.ndarray]:
        sums = values @ params
        sq_sums = values**2 @ params**2
        return (
            float(self.bias + sums[0] + (sums[1:] ** 2 - sq_sums[1:]).sum() / 2),
            sums,
        )


def _sigmoid(value: float) -> float:
    return (1 + tanh(value / 2)) / 2
