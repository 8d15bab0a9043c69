"""Test that a search task's working memory, excluding the packed items, does not grow with tile size."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from vitaweave.operators import kernels, search
from vitaweave.operators.screening import COSINE_SCREEN


def dense_vectors(count: int, seed: int) -> pa.Table:
    points = np.random.default_rng(seed).normal(size=(count, 48))
    terms = np.tile(np.arange(1, 49, dtype=np.int32), (count, 1))
    weights = points / np.linalg.norm(points, axis=1, keepdims=True)
    return pa.table(
        {"terms": kernels.as_lists(terms), "weights": kernels.as_lists(weights)}
    )


def measure_peak_memory(queries: pa.Table, items: pa.Table) -> int:
    tracemalloc.start()
    try:
        search.top_k_in_tile(queries, items, kernels.cosine, 3, COSINE_SCREEN)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_grow_with_item_count(monkeypatch):
    monkeypatch.setattr(search, "PATCH_ROWS", (256, 1_024))
    queries = dense_vectors(300, 1)
    small_peak, large_peak = (
        measure_peak_memory(queries, dense_vectors(count, 2))
        for count in (2_048, 32_768)
    )
    assert large_peak < 1.2 * small_peak
