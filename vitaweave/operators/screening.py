"""Prune a tile of an exact top-k search to the few candidate pairs that need exact scoring.

A single-precision matrix product estimates every score within a known error bound. An item whose
estimate is more than twice that bound below the ``k``-th highest can't be in the top ``k``. Only the
remaining items are scored exactly, which gives the same result as scoring all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vitaweave.operators import kernels

# Prepares a block of items and returns a factory that, given a stripe of queries, builds a scorer for selected pairs.
PairScorer = Callable[[pa.Table], Callable[[pa.Table], kernels.PairScoreFn]]

_RUN_COLUMNS = 64


@dataclass(frozen=True)
class Screen:
    """A prefilter that replaces full cosine scoring when a query's top scores are positive and well separated.

    ``estimate`` computes single-precision scores. Apart from rounding, they are accurate to within the
    optional per-query ``error`` bound. ``pair_scorer`` computes the exact scores.
    """

    estimate: kernels.Scorer
    pair_scorer: PairScorer
    error: Callable[[pa.Table], np.ndarray] | None = None

    def helps(self, items: pa.Table, k: int) -> bool:
        """Return whether there are enough items for most of them to be pruned."""
        return 0 < 2 * k * _RUN_COLUMNS < len(items)

    def close_pairs(
        self, queries: pa.Table, items: pa.Table, k: int, batch_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and item indices of candidate pairs that cover each query's top ``k``, sorted by query.

        Items are processed ``batch_size`` at a time. No pairs are returned for a query whose estimates
        are inconclusive, for example when very many items tie.
        """
        # Each term adds one rounding error. The extra 8 cover type conversions and ties at ranking precision.
        error_bounds = (kernels.list_sizes(queries["terms"]) + 8.0) * np.finfo(
            np.float32
        ).eps
        if self.error:
            error_bounds += self.error(queries)
        # Estimates at or below ``cutoffs`` are dropped: the true score may be 0, or the candidate limit was reached.
        top_k = np.zeros((len(queries), k), np.float32)
        cutoffs = error_bounds.copy()
        candidates = []
        for offset in range(0, len(items), batch_size):
            estimate_stripe = self.estimate(queries, items.slice(offset, batch_size))
            for stripe in kernels.iter_stripes(queries):
                estimates = estimate_stripe(stripe)
                maxima = np.maximum.reduceat(
                    estimates, np.arange(0, estimates.shape[1], _RUN_COLUMNS), axis=1
                )
                top_k[stripe] = np.partition(np.hstack([top_k[stripe], maxima]), -k)[
                    :, -k:
                ]
                thresholds = np.maximum(
                    top_k[stripe].min(axis=1) - 2 * error_bounds[stripe],
                    cutoffs[stripe],
                )
                rows, columns, values = _candidates_above_threshold(
                    estimates, maxima, thresholds
                )
                keep_mask = (
                    np.arange(len(rows)) - np.searchsorted(rows, rows)
                    < k * _RUN_COLUMNS
                )
                np.maximum.at(
                    cutoffs[stripe],
                    rows[~keep_mask],
                    values[~keep_mask].astype(np.float64),
                )
                candidates.append(
                    (
                        rows[keep_mask] + stripe.start,
                        columns[keep_mask] + offset,
                        values[keep_mask],
                    )
                )

        rows, columns, values = map(np.concatenate, zip(*candidates))
        thresholds = top_k.min(axis=1) - 2 * error_bounds
        selected = np.flatnonzero(
            (thresholds > cutoffs)[rows] & (values > thresholds[rows])
        )
        selected = selected[np.argsort(rows[selected], kind="stable")]
        return rows[selected], columns[selected]


def _candidates_above_threshold(
    estimates: np.ndarray, maxima: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row indices, column indices and values of the estimates above each row's threshold.

    Only scans chunks of ``_RUN_COLUMNS`` columns whose ``maxima`` exceed the threshold. Results are
    sorted by row, then by descending estimate.
    """
    rows, chunks = np.nonzero(maxima > thresholds[:, None])
    columns = chunks[:, None] * _RUN_COLUMNS + np.arange(_RUN_COLUMNS)
    n_columns = estimates.shape[1]
    values = estimates.take(rows[:, None] * n_columns + columns, mode="clip")
    chunk_idx, offsets = np.nonzero(
        (values > thresholds[rows, None]) & (columns < n_columns)
    )
    order = np.lexsort([-values[chunk_idx, offsets], rows[chunk_idx]])
    chunk_idx = chunk_idx[order]
    offsets = offsets[order]
    return rows[chunk_idx], columns[chunk_idx, offsets], values[chunk_idx, offsets]


def _estimate_cosine_scores(left: pa.Table, right: pa.Table) -> kernels.StripeScorer:
    return kernels.inner_products(
        left, kernels.unit_weights(left), right, kernels.unit_weights(right), np.float32
    )


def _build_cosine_pair_scorer(
    items: pa.Table,
) -> Callable[[pa.Table], kernels.PairScoreFn]:
    lookup = kernels.RowLookup(items, kernels.unit_weights(items))

    def build_scorer(queries: pa.Table) -> kernels.PairScoreFn:
        dot_products = lookup.products(queries, kernels.unit_weights(queries))
        return lambda rows, columns: dot_products(rows, columns)[0]

    return build_scorer


COSINE_SCREEN = Screen(_estimate_cosine_scores, _build_cosine_pair_scorer)
