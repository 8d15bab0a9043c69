"""The subsequence string kernel (Lodhi et al., 2002) and an SVM that uses its Nystroem approximation.

Two words are similar if they share subsequences of three symbols. The symbols need not be adjacent,
but every gap lowers the weight, so "idiot" is still similar to "idiiot" and "idxot". A word's start and
end markers also count as symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vitaweave.llm.arrays import flatten_bytes

# Start and end markers. Words must consist of bytes below 128, excluding these two.
START, END = 0, 1
_SYMBOL_BITS = 7
_MAX_BATCH_CELLS = 1 << 17


@dataclass(frozen=True)
class FeatureVectors:
    """Vectors in the kernel's feature space. ``values`` has one row per id in ``subsequences`` and one column per vector."""

    subsequences: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """A normalized subsequence kernel in which each skipped symbol multiplies the weight by ``decay``."""

    decay: float = 0.7

    def embed(self, words: pa.Array) -> FeatureVectors:
        """Compute explicit feature vectors for a small set of words."""
        feature_batches = list(self._features(words, 1))
        subsequences = np.unique(
            np.concatenate([[0], *(ids.ravel() for _, ids, _, _ in feature_batches)])
        )
        values = np.zeros((len(subsequences), len(words)), np.float32)
        for rows, ids, weights, norms in feature_batches:
            np.add.at(
                values,
                (np.searchsorted(subsequences, ids), rows),
                weights[:, None] / norms,
            )
        return FeatureVectors(subsequences, values)

    def products(self, words: pa.Array, vectors: FeatureVectors) -> np.ndarray:
        """Compute the inner product of each word with each vector. For an embedded word, this is the kernel value."""
        values = np.pad(vectors.values, [(1, 0), (0, 0)])
        row_by_id = np.zeros(1 << 3 * _SYMBOL_BITS, np.int32)
        row_by_id[vectors.subsequences] = np.arange(1, len(values))
        products = np.empty((len(words), values.shape[1]), np.float32)
        for rows, ids, weights, norms in self._features(words, values.shape[1]):
            products[rows] = (
                np.tensordot(weights, values.take(row_by_id.take(ids), axis=0), 1)
                / norms[:, None]
            )
        return products

    def _features(
        self, words: pa.Array, num_vectors: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices, subsequence ids, subsequence weights and norms for each batch of equal-length words."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            positions = np.arange(length + 2)
            first, second, third = np.nonzero(
                (positions[:, None, None] < positions[:, None])
                & (positions[:, None] < positions)
            )
            weights = (self.decay ** (third - first - 2)).astype(np.float32)
            gap_weights = np.tril(
                self.decay ** np.abs(positions[:, None] - positions - 1), -1
            ).astype(np.float32)
            word_indices, batch_size = np.flatnonzero(lengths == length), max(
                _MAX_BATCH_CELLS // max(len(weights) * num_vectors, 1), 16
            )
            for rows in (
                word_indices[i : i + batch_size]
                for i in range(0, len(word_indices), batch_size)
            ):
                symbols = np.empty((len(positions), len(rows)), np.int32)
                symbols[0], symbols[1:-1], symbols[-1] = (
                    START,
                    data[offsets[rows] + positions[:-2, None]],
                    END,
                )
                ids = (
                    (symbols << 2 * _SYMBOL_BITS)[first]
                    | (symbols << _SYMBOL_BITS)[second]
                    | symbols[third]
                )
                yield rows, ids, weights, np.sqrt(_self_kernel(symbols, gap_weights))


def _self_kernel(symbols: np.ndarray, gap_weights: np.ndarray) -> np.ndarray:
    """Compute each column's unnormalized kernel with itself by dynamic programming over subsequence end positions."""
    end_weights = matches = (symbols[:, None] == symbols).astype(np.float32)
    for _ in range(2):
        end_weights = matches * (
            gap_weights @ np.tensordot(gap_weights, end_weights, 1)
        )
    return end_weights.sum(axis=(0, 1))


@dataclass(frozen=True)
class KernelSVM:
    """A support vector machine that classifies words.

    ``direction`` is the weight vector in feature space: the sum of the ``landmarks`` weighted by their ``coefficients``.
    """

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    direction: FeatureVectors
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        words: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> KernelSVM:
        """Fit on words labelled 1 or -1 by minimizing the squared hinge loss within the span of the landmarks."""
        basis = kernel.embed(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.products(landmarks, basis).astype(float)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = np.column_stack(
            [kernel.products(words, basis) @ whitening, np.ones(len(words))]
        )
        *weights, bias = _minimize_squared_hinge(features * labels[:, None], costs)
        coefficients = (whitening @ weights).astype(np.float32)
        direction = FeatureVectors(
            basis.subsequences, (basis.values @ coefficients)[:, None]
        )
        return cls(kernel, landmarks, coefficients, direction, float(bias))

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value. Values above 0 indicate the positive class."""
        return self.kernel.products(words, self.direction)[:, 0] + self.bias


def _minimize_squared_hinge(
    signed_features: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal problem by Newton's method (Keerthi and DeCoste, 2005) with a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        violates_margin = signed_features @ weights < 1
        weighted_features = signed_features[violates_margin].T * costs[violates_margin]
        step = (
            np.linalg.solve(
                np.eye(len(weights))
                + weighted_features @ signed_features[violates_margin],
                weighted_features.sum(axis=1),
            )
            - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights + step) >= loss(weights) * (1 - 1e-6):
            return weights + step
        weights = weights + step
