"""Test that an exact search task processes a tile's queries one batch at a time."""

from __future__ import annotations

import numpy as np
import pytest

from tests.rows import collect_sorted_tuples
from vitaweave.operators import kernels, search
from vitaweave.session import session_settings


@pytest.mark.parametrize("block_rows", [(1_024, 32_768), (8, 24)])
def test_batched_queries_return_exact_top_k(spark, frame, monkeypatch, block_rows):
    monkeypatch.setattr(search, "BLOCK_ROWS", block_rows)
    points = np.random.default_rng(5).random((160, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries, items = points[:100], points[100:]

    def make_vectors_df(key: str, matrix: np.ndarray):
        rows = (
            (i, list(range(1, 7)), point.tolist()) for i, point in enumerate(matrix)
        )
        return frame(f"{key} long, terms array<int>, weights array<double>", *rows)

    def batch_limited_cosine(left, right):
        if len(left) > 7:
            raise MemoryError(f"{len(left)} queries at once")
        return kernels.cosine(left, right)

    inputs = make_vectors_df("cv_id", queries), make_vectors_df("row_pos", items)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = search.top_partners(
            *inputs,
            batch_limited_cosine,
            3,
            query_key="cv_id",
            item_order=["row_pos"],
            rank="at",
        )
        rows = collect_sorted_tuples(result, "cv_id", "at", "row_pos", "score")
    scores = queries @ items.T
    top_k = (
        (cv, rank, item)
        for cv in range(100)
        for rank, item in enumerate(np.argsort(-scores[cv])[:3], 1)
    )
    assert rows == [
        (cv, rank, item, pytest.approx(scores[cv, item], abs=1e-12))
        for cv, rank, item in top_k
    ]
