"""Test that exact search with score-based pruning matches brute-force scoring on large tiles."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.rows import collect_sorted_tuples
from tests.test_matching import best, random_texts, refit_scores
from vitaweave.operators import kernels, matching, search
from vitaweave.operators.personal import PERSONAL_SCREEN, PostingIndex
from vitaweave.operators.screening import COSINE_SCREEN
from vitaweave.session import materialize


def unit_vectors(points: np.ndarray) -> pa.Table:
    points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    return pa.table(
        {
            "terms": list(map(np.flatnonzero, points)),
            "weights": [point[point != 0] for point in points],
        }
    )


@pytest.mark.parametrize(("terms", "k"), [(30, 1), (30, 5), (400, 5)])
def test_screening_preserves_top_k_and_reduces_exact_scoring(monkeypatch, terms, k):
    monkeypatch.setattr(search, "PATCH_ROWS", (200, 700))
    rng = np.random.default_rng(terms)
    queries, items = (
        rng.normal(size=(count, terms)) * (rng.random((count, terms)) < 0.4)
        for count in (300, 2_000)
    )
    # Add many exact ties, plus a few near ties that are indistinguishable in single precision.
    items[:500], items[500::100] = queries[0], queries[1] * (
        1 + 2e-4 * rng.normal(size=(15, terms))
    )
    queries[2] = 0
    left = unit_vectors(queries)
    right = unit_vectors(items)
    scored_pair_counts = []

    def counting_cosine(
        query_batch: pa.Table, item_batch: pa.Table
    ) -> kernels.StripeScorer:
        scored_pair_counts.append(len(query_batch) * len(item_batch))
        return kernels.cosine(query_batch, item_batch)

    actual = sorted(
        zip(*search.top_k_in_tile(left, right, counting_cosine, k, COSINE_SCREEN))
    )
    expected = sorted(zip(*kernels.top_k_pairs(left, right, kernels.cosine, k)))
    assert actual == [
        (row, column, pytest.approx(score, abs=1e-12))
        for row, column, score in expected
    ]
    assert 0 < sum(scored_pair_counts) < 0.35 * len(left) * len(right)


def test_screened_shortlists_match_per_cv_refit(frame):
    rng = random.Random(8)
    texts = random_texts(rng, 600, 40, 30)
    cvs = [
        *random_texts(rng, 16, 12, 40),
        *random_texts(rng, 6, 45, 200),
        "",
        "t1 t2 " + "unknown " * 300,
    ]
    postings = frame(
        "job_postings",
        *({"row_pos": pos, "title": text} for pos, text in enumerate(texts)),
    )
    index = PostingIndex.build(postings, frame("entry string"), size=25)
    models = materialize(index.fit(frame("cv_id long, text string", *enumerate(cvs))))
    query_indices, _ = PERSONAL_SCREEN.close_pairs(
        models.toArrow(), index.vectors.toArrow(), 2, 256
    )
    assert (
        10 < len(set(query_indices)) < len(cvs)
        and len(query_indices) < len(cvs) * len(texts) / 20
    )

    reference = [refit_scores(texts, cv, 25) for cv in cvs]

    def expected_shortlists(factor) -> list[tuple]:
        scaled = [
            {pos: score * factor(cv, pos) for pos, score in enumerate(scores)}
            for cv, scores in enumerate(reference)
        ]
        ranked = (
            (cv, rank, pos)
            for cv, scores in enumerate(scaled)
            for rank, pos in enumerate(best(scores, 2), 1)
        )
        return [
            (cv, rank, pos, pytest.approx(scaled[cv][pos], abs=1e-12))
            for cv, rank, pos in ranked
        ]

    assert collect_sorted_tuples(
        matching.best_postings(models, index.vectors, 2)
    ) == expected_shortlists(lambda cv, pos: 1)
    cv_years = frame("cv_id long, years double", *((cv, float(cv)) for cv in range(8)))
    required_years = frame(
        "row_pos long, min_years int",
        *((pos, pos % 9 or None) for pos in range(len(texts))),
    )
    weighted = matching.best_postings_for_experience(
        models, index.vectors, cv_years, required_years, 2
    )
    expected = expected_shortlists(lambda cv, pos: min((cv + 1) / (pos % 9 + 1), 1))
    assert (
        collect_sorted_tuples(weighted, "cv_id", "match_rank", "row_pos", "score")
        == expected
    )
