"""Test the nearest-neighbour graph and the persisted posting index against exact search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from vitaweave.operators import kernels


def check_and_compute_recall(approx, exact) -> float:
    """Return recall against exact search, asserting that top-k lists are full and sorted and shared pairs' scores match."""
    approx, exact = (
        df.toArrow().to_pandas().sort_values(["cv_id", "match_rank"])
        for df in (approx, exact)
    )
    assert (
        approx[["cv_id", "match_rank"]].values.tolist()
        == exact[["cv_id", "match_rank"]].values.tolist()
    )
    sort_keys = list(zip(approx.cv_id, -approx.score.round(9), -approx.row_pos))
    assert sort_keys == sorted(set(sort_keys))
    shared_pairs = approx.merge(exact, on=["cv_id", "row_pos"])
    assert np.allclose(shared_pairs.score_x, shared_pairs.score_y, rtol=0, atol=1e-12)
    min_exact_score = approx.cv_id.map(exact.groupby("cv_id").score.min())
    return ((approx.score > 0) & (approx.score >= min_exact_score - 1e-9)).sum() / (
        exact.score > 0
    ).sum()


def test_pair_products_match_full_tile_inner_products():
    rng = random.Random(5)
    left, right = (
        pa.table(
            {"terms": [rng.sample(range(40), rng.randrange(12)) for _ in range(90)]}
        )
        for _ in "lr"
    )
    left_weights, right_weights = (
        np.random.default_rng(6).normal(
            size=len(kernels.parent_indices(table["terms"]))
        )
        for table in (left, right)
    )
    rows, columns = np.random.default_rng(7).integers(90, size=(2, 40_000))
    (products,) = kernels.pair_products(
        left, left_weights[None], right, right_weights[None], rows, columns
    )
    assert np.allclose(
        products,
        kernels.inner_products(left, left_weights, right, right_weights)(slice(0, 90))[
            rows, columns
        ],
    )
