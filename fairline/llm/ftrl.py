"""Sparse multinomial logistic regression using follow-the-regularised-leader (McMahan, 2013).

The optimiser state is two arrays shaped like the weights: ``z``, the sum of gradients minus their
proximal corrections, and ``n``, the sum of squared gradients. Weights are derived in closed form.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fairline.llm.arrays import offsets_to_row_indices


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def between(self, start: int, stop: int) -> "SparseRows":
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            self.features[entries], self.values[entries], offsets - offsets[0]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_row_indices(self.offsets), terms, len(self.offsets) - 1
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix of shape (n_features, n_classes)."""
        sums = [
            self.row_sums(column[self.features] * self.values) for column in weights.T
        ]
        return np.stack(sums, axis=1)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with ``l1`` and ``l2`` regularisation.

    The per-coordinate learning rate is ``rate / (smoothing + sqrt(n))``.
    """

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    batch_rows: int = 16

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the state. A weight is exactly 0 unless ``abs(z)`` exceeds ``l1``."""
        z, n = state
        denominator = (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update ``state`` in place for one pass. Each mini-batch updates only its active features."""
        for start in range(0, len(labels), self.batch_rows):
            batch = examples.between(start, start + self.batch_rows)
            active_features, local_indices = np.unique(
                batch.features, return_inverse=True
            )
            z, n = active_state = state[:, active_features]
            weights = self.weights(active_state)
            errors = np.exp(
                log_softmax(batch._replace(features=local_indices).times(weights))
            )
            errors[np.arange(len(errors)), labels[start : start + self.batch_rows]] -= 1
            gradient_terms = (
                errors[offsets_to_row_indices(batch.offsets)].T * batch.values
            )
            gradient = np.stack(
                [np.bincount(local_indices, terms) for terms in gradient_terms], axis=1
            )
            updated_n = n + gradient**2
            correction = (np.sqrt(updated_n) - np.sqrt(n)) / self.rate * weights
            state[:, active_features] = z + gradient - correction, updated_n
