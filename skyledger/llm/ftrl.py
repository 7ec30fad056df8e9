"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL), and temperature scaling.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013), and Guo et al., "On calibration of
modern neural networks" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import log_softmax

# A sparse training example: (feature indices, feature values, class label).
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL optimiser with per-weight learning rate ``alpha / (beta + sqrt(n))`` and elastic net (``l1``, ``l2``)."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``; 0 if ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(
        self, examples: Sequence[Example], features: int, classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on one example at a time, shuffled with a fixed seed, and return the accumulators ``z`` and ``n``."""
        z, n = np.zeros((2, features, classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                indices, values, label = examples[example_idx]
                old_z = z.take(indices, 0)
                old_n = n.take(indices, 0)
                weights = self.weights(old_z, old_n)
                error = np.exp(log_softmax(values @ weights))
                error[label] -= 1
                gradient = np.outer(values, error)
                n[indices] = new_n = old_n + gradient**2
                z[indices] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        return z, n


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that best fits the held-out examples, or 1 if there are none.

    Labels are smoothed as if one additional example had been misclassified, so that a perfectly classified sample
    does not drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    return float(
        max(
            np.geomspace(0.05, 20, 241),
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )
