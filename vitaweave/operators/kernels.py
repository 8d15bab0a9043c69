"""Numeric kernels that score one tile of a search, i.e. two bounded-size blocks of rows.

A block is an Arrow table with a list column ``terms`` and other list columns parallel to it. A *scorer*
takes two blocks and returns a function that scores a *stripe* (a slice of left rows) against all
right rows. Scores are between -1 and 1, or equal to ``EXCLUDED_SCORE``. A stripe's output buffer is
reused for the next stripe and may be modified in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vitaweave.functions.numbers import RANKING_DECIMALS

StripeScorer = Callable[[slice], np.ndarray]
Scorer = Callable[[pa.Table, pa.Table], StripeScorer]
# Takes equal-length arrays of left and right row indices, and returns a result for each pair.
PairScoreFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

EXCLUDED_SCORE = -2.0
STRIPE_ROWS = 128
_DENSE_TERMS = 256
_RUN_COLUMNS = 64
_PAIR_BATCH_SIZE = 1_024


def flatten_column(block: pa.Table, column: str) -> np.ndarray:
    """Flatten a numeric list column into a float64 array, in row order."""
    return pc.list_flatten(block[column]).to_numpy().astype(np.float64)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a list column, counting null as 0."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the row index of each element of a flattened list column."""
    return np.repeat(np.arange(len(lists)), list_sizes(lists))


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    return np.repeat(starts + counts - counts.cumsum(), counts) + np.arange(
        counts.sum()
    )


def factorize_columns(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> list[np.ndarray]:
    """Encode two non-null columns as integer codes from a shared dictionary."""
    combined = pa.chunked_array(left.chunks + right.chunks).combine_chunks()
    return np.split(combined.dictionary_encode().indices.to_numpy(), [len(left)])


def dense_rows(terms: pa.Array, weights: pa.Array, width: int) -> np.ndarray:
    """Convert sparse vectors with 1-based term ids to the rows of a dense matrix."""
    matrix = np.zeros((len(terms), width))
    matrix[parent_indices(terms), pc.list_flatten(terms).to_numpy() - 1] = (
        pc.list_flatten(weights).to_numpy()
    )
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_stripes(block: pa.Table) -> Iterator[slice]:
    """Yield row slices small enough for their scores to fit in memory."""
    return (
        slice(start, start + STRIPE_ROWS) for start in range(0, len(block), STRIPE_ROWS)
    )


def inner_products(
    left: pa.Table,
    left_values: np.ndarray,
    right: pa.Table,
    right_values: np.ndarray,
    dtype: type = np.float64,
) -> StripeScorer:
    """Return a stripe scorer that computes sparse dot products between left and right rows.

    The most frequent terms use one dense matrix multiplication. The long tail uses an
    inverted index, so the vocabulary size doesn't matter.
    """
    encoded = pc.list_flatten(right["terms"]).combine_chunks().dictionary_encode()
    right_terms = encoded.indices.to_numpy()
    right_rows = parent_indices(right["terms"])
    left_terms = (
        pc.index_in(pc.list_flatten(left["terms"]), encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    shared = left_terms >= 0
    left_terms, left_rows, left_values = (
        left_terms[shared],
        parent_indices(left["terms"])[shared],
        left_values[shared],
    )

    term_counts = np.bincount(left_terms, minlength=len(encoded.dictionary))
    dense_terms = np.argsort(-term_counts)[
        : min(_DENSE_TERMS, np.count_nonzero(term_counts))
    ]
    term_to_column = np.full(len(term_counts), -1)
    term_to_column[dense_terms] = np.arange(len(dense_terms))

    def to_dense(
        num_rows: int, rows: np.ndarray, terms: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, len(dense_terms)), dtype)
        is_dense = term_to_column[terms] >= 0
        matrix[rows[is_dense], term_to_column[terms[is_dense]]] = values[is_dense]
        return matrix

    left_dense = to_dense(len(left), left_rows, left_terms, left_values)
    right_dense = to_dense(len(right), right_rows, right_terms, right_values)
    tail = np.flatnonzero(term_to_column[left_terms] < 0)
    tail_rows = left_rows[tail]
    inverted_index = np.argsort(right_terms) if len(tail) else tail
    posting_counts = np.bincount(right_terms)
    posting_offsets = posting_counts.cumsum() - posting_counts
    buffer = np.empty((STRIPE_ROWS, len(right)), dtype)

    def score_stripe(rows: slice) -> np.ndarray:
        products = np.matmul(
            left_dense[rows], right_dense.T, out=buffer[: len(left_dense[rows])]
        )
        entries = tail[slice(*np.searchsorted(tail_rows, [rows.start, rows.stop]))]
        starts = posting_offsets[left_terms[entries]]
        counts = posting_counts[left_terms[entries]]
        postings = inverted_index[runs(starts, counts)]
        flat_indices = (
            np.repeat((left_rows[entries] - rows.start) * len(right), counts)
            + right_rows[postings]
        )
        np.add.at(
            products.ravel(),
            flat_indices,
            np.repeat(left_values[entries], counts) * right_values[postings],
        )
        return products

    return score_stripe


class RowLookup:
    """A right block indexed once and reused across stripes to compute :func:`inner_products` of selected pairs."""

    def __init__(self, block: pa.Table, values: np.ndarray):
        encoded = pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._terms = pd.Index(encoded.dictionary.to_pandas())
        self._values = values
        self._sizes = list_sizes(block["terms"])
        self._starts = self._sizes.cumsum() - self._sizes

    def products(
        self, stripe: pa.RecordBatch, *coefficients: np.ndarray
    ) -> PairScoreFn:
        """Return a pair scorer that sums ``coefficients[i] * value ** (i + 1)`` over shared terms, for each ``i``."""
        codes = self._terms.get_indexer(
            pc.list_flatten(stripe["terms"]).to_numpy(zero_copy_only=False)
        )
        shared = codes >= 0
        unique_codes, columns = np.unique(codes[shared], return_inverse=True)
        # Column 0 stays zero and is reserved for terms that are not in the stripe.
        width = len(unique_codes) + 1
        term_to_column = np.zeros(len(self._terms), np.intp)
        term_to_column[unique_codes] = np.arange(1, width)
        dense = np.zeros((len(coefficients), len(stripe) * width))
        dense[:, parent_indices(stripe["terms"])[shared] * width + columns + 1] = (
            np.array(coefficients)[:, shared]
        )

        def score_pairs(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(dense), len(left_rows)))
            non_empty = np.flatnonzero(self._sizes[right_rows])
            for start in range(0, len(non_empty), _PAIR_BATCH_SIZE):
                batch = non_empty[start : start + _PAIR_BATCH_SIZE]
                counts = self._sizes[right_rows[batch]]
                right_idx = runs(self._starts[right_rows[batch]], counts)
                left_idx = np.repeat(
                    left_rows[batch] * width, counts
                ) + term_to_column.take(self._codes.take(right_idx))
                powers = accumulate(repeat(self._values.take(right_idx)), np.multiply)
                for total, factors, power in zip(sums, dense, powers):
                    total[batch] = np.add.reduceat(
                        factors.take(left_idx) * power, counts.cumsum() - counts
                    )
            return sums

        return score_pairs


def pair_products(
    left: pa.Table,
    left_values: np.ndarray,
    right: pa.Table,
    right_values: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute :func:`inner_products` of a stripe's ``rows`` paired with right ``columns``, for each row of values."""
    scorers = (
        RowLookup(right, rhs).products(left, lhs)
        for lhs, rhs in zip(left_values, right_values)
    )
    return np.concatenate([score_pairs(rows, columns) for score_pairs in scorers])


def cosine(left: pa.Table, right: pa.Table) -> StripeScorer:
    """Return a cosine similarity scorer for unit vectors stored in ``terms`` and ``weights``."""
    return inner_products(left, unit_weights(left), right, unit_weights(right))


def cosine_ceiling(queries: pa.Table, cells: pa.Table) -> StripeScorer:
    """Return an upper-bound scorer for unit vectors against cells, which hold the maximum weight per term."""
    weights = unit_weights(queries)
    max_weight_bound = inner_products(
        queries, np.abs(weights), cells, unit_weights(cells)
    )
    norm_bound = projected_norms(queries, weights, cells)
    return lambda rows: np.minimum(max_weight_bound(rows), norm_bound(rows))


def projected_norms(
    queries: pa.Table, weights: np.ndarray, cells: pa.Table
) -> StripeScorer:
    """Return a scorer for the norm of each query projected onto a cell's terms, an upper bound on its cosines."""
    squared_norms = inner_products(
        queries, weights**2, cells, np.ones(len(parent_indices(cells["terms"])))
    )
    return lambda rows: np.sqrt(squared_norms(rows))


def unit_weights(block: pa.Table) -> np.ndarray:
    """Return the flattened weights of sparse unit vectors."""
    return flatten_column(block, "weights")


def mask_scores(scores: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Set the masked scores to ``EXCLUDED_SCORE`` in place and return the array."""
    np.copyto(scores, EXCLUDED_SCORE, where=mask)
    return scores


def top_k_pairs(
    left: pa.Table, right: pa.Table, scorer: Scorer, k: int
) -> tuple[np.ndarray, ...]:
    """Return left rows, right rows and scores of each left row's top ``k`` pairs. Later right rows win ties."""
    width, limit = len(right), min(k, len(right))
    columns = np.empty((len(left), limit), np.int64)
    scores = np.empty((len(left), limit))
    if scores.size:
        score_stripe = scorer(left, right)
        for rows in iter_stripes(left):
            stripe = score_stripe(rows)
            # The top k columns must be in the k runs of columns with the highest maxima.
            top_runs = _top_k_positions(
                np.maximum.reduceat(stripe, np.arange(0, width, _RUN_COLUMNS), axis=1),
                k,
            )
            cands = (
                top_runs[:, :, None] * _RUN_COLUMNS + np.arange(_RUN_COLUMNS)
            ).reshape(len(top_runs), -1)
            cand_scores = mask_scores(
                np.take_along_axis(stripe, np.minimum(cands, width - 1), axis=1),
                cands >= width,
            )
            top_k = _top_k_positions(cand_scores, limit)
            columns[rows], scores[rows] = (
                np.take_along_axis(values, top_k, axis=1)
                for values in (cands, cand_scores)
            )
    is_valid = scores > EXCLUDED_SCORE
    return np.nonzero(is_valid)[0], columns[is_valid], scores[is_valid]


def _top_k_positions(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted positions of each row's top ``k`` scores at ranking precision. Later positions win ties."""
    width = scores.shape[1]
    # Pack the rounded score and the position into one integer sort key, which a double represents exactly.
    keys = np.rint(scores * 10.0**RANKING_DECIMALS) * width + np.arange(width)
    kth = max(width - k, 0)
    return np.sort(np.argpartition(keys, kth, axis=1)[:, kth:])
