"""Tests for cover tree invariants and pruning, and for hard negative mining against a brute-force reference."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import with_clashing_columns
from tests.rows import collect_sorted_tuples
from vitaweave.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    RangeQueries,
    project_to_unit_sphere,
)
from vitaweave.llm.hard_negatives import MiningConfig, mine_hard_negatives

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
ANCHOR_PREDICATE = "vec_id % 5 = 0"


def make_clustered_vectors(
    num_vectors: int, dim: int, noise: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, dim)) * rng.uniform(0.5, 1.5, (40, 1))
    points = centres[rng.integers(40, size=num_vectors)] + rng.normal(
        0, noise, (num_vectors, dim)
    )
    return np.floor(256 * points).astype(int)


def brute_force_negatives(rows: list[tuple], config: MiningConfig) -> list[tuple]:
    valid_rows = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            row = label, [
                math.floor(config.scale * float(np.float32(x))) for x in embedding
            ]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % 5 == 0):
        label, vector = valid_rows[anchor]
        scores = {
            other: sum(map(int.__mul__, vector, valid_rows[other][1]))
            for other in valid_rows.keys() - {anchor}
        }
        ranking = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranking if valid_rows[other][0] == label][
            : config.positives
        ]:
            low, high = (
                config.least_percent * scores[positive],
                config.most_percent * scores[positive],
            )
            candidates = [
                other
                for other in ranking
                if valid_rows[other][0] != label and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(candidates[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = np.vstack([make_clustered_vectors(600, 5, 0.1), np.full((50, 5), 7)])
    tree = CoverTree.build(vectors, leaf_points=1)
    points = project_to_unit_sphere(vectors)
    assert np.allclose(np.linalg.norm(points, axis=1), 1)
    assert sorted(tree.point[tree.children == 0]) == list(range(len(vectors)))
    first_child = np.append(0, tree.children.cumsum()) + 1

    def check_subtree(node: int) -> list[int]:
        children = range(first_child[node], first_child[node + 1])
        leaves = [leaf for child in children for leaf in check_subtree(child)] or [
            tree.point[node]
        ]
        radius = np.linalg.norm(points[leaves] - points[tree.point[node]], axis=1).max()
        assert radius <= 2 * math.sin(tree.angle[node] / 2)
        if radius:
            assert tree.point[children[0]] == tree.point[node]
            centres = points[tree.point[children]]
            child_radius = 2.0 ** (math.ceil(math.log2(radius)) - 1)
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (distances[np.triu_indices(len(centres), 1)] > child_radius).all()
            assert (2 * np.sin(tree.angle[children] / 2) <= child_radius + 1e-5).all()
        return leaves

    assert len(check_subtree(1)) == len(vectors)


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    "width, noise, coarse", [(1, 1, 1), (3, 0.3, 100), (8, 0.05, 1), (48, 2, 1)]
)
def test_tree_search_matches_full_scan(width, noise, coarse, same_label):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(1_500, width, noise) // coarse
    ids = rng.permutation(1_500)
    labels = rng.integers(3, size=1_500)
    scores = vectors[:300] @ vectors.T
    low, high = np.sort(
        np.take_along_axis(scores, rng.integers(1_500, size=(300, 2)), axis=1)
    ).T
    queries = RangeQueries(vectors[:300], ids[:300], labels[:300], low, high)
    result = CoverTree.build(vectors, leaf_points=8).search(
        vectors, ids, labels, queries, 4, same_label
    )
    for i, row in enumerate(scores):
        is_eligible = (
            (row >= low[i])
            & (row <= high[i])
            & ((labels == labels[i]) == same_label)
            & (ids != ids[i])
        )
        has_score = result.scores[i] > NO_SCORE
        assert (
            list(zip(-result.scores[i][has_score], result.ids[i][has_score]))
            == sorted(zip(-row[is_eligible], ids[is_eligible]))[:4]
        )


def test_tree_search_prunes_most_clustered_candidates_above_and_below_score_range():
    vectors = make_clustered_vectors(20_000, 16, 0.02)
    ids = np.arange(20_000)
    median_scores = np.median(vectors[:200] @ vectors.T, axis=1).astype(int)
    queries = RangeQueries(
        vectors[:200], ids[:200], ids[:200], np.full(200, NO_SCORE + 1), median_scores
    )
    result = CoverTree.build(vectors).search(
        vectors, ids, ids, queries, 3, same_label=False
    )
    assert (result.scores > NO_SCORE).all() and result.products < 0.2 * 200 * 20_000


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 4, 0, 100, scale=2, block_rows=40)],
    ids=["default", "tied"],
)
def test_mined_negatives_match_brute_force(frame, many_partitions, mining):
    vectors = (make_clustered_vectors(400, 6, 0.6) / 256).tolist()
    # A third of the rows share the same vector.
    rows = [
        (vec_id - 20, vectors[vec_id if vec_id % 3 else 0], vec_id % 4)
        for vec_id in range(400)
    ]
    rows += [
        rows[25],
        (10, [9.0] * 6, 3),
        (None, vectors[1], 1),
        (500, None, 1),
        (505, vectors[2], None),
    ]
    rows += [
        (510 + 5 * i, [1.0, invalid_value], 1)
        for i, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        (600, [], 2),
        (605, [0.0] * 6, 2),
        (610, [1.5], 0),
        (615, vectors[4], 77),
        (2**63 - 3, vectors[5], 1),
    ]
    rows += [(700, [-5.0, -4.0], 88), (705, [5.0, 4.0], 88)]
    base_df = with_clashing_columns(frame(EMBEDDINGS_SCHEMA, *rows).repartition(3))
    embeddings_df = base_df.withColumns(
        dict.fromkeys(["id", "vector", "is_anchor", "rank"], lit(None).cast("int"))
    )
    negatives_df = mine_hard_negatives(embeddings_df, expr(ANCHOR_PREDICATE), mining)
    assert (
        collect_sorted_tuples(negatives_df) == brute_force_negatives(rows, mining) != []
    )


def test_scores_are_exact_beyond_double_precision(frame):
    config = MiningConfig(scale=2**29 + 1)
    rows = [
        (i, vector, i % 2)
        for i, vector in enumerate(
            np.random.default_rng(3).uniform(0, 1, (60, 4)).tolist()
        )
    ]
    embeddings_df = frame(EMBEDDINGS_SCHEMA, *rows)
    assert (
        collect_sorted_tuples(
            mine_hard_negatives(embeddings_df, expr(ANCHOR_PREDICATE), config)
        )
        == brute_force_negatives(rows, config)
        != []
    )
    with pytest.raises(ValueError, match="too long"):
        mine_hard_negatives(
            embeddings_df, expr(ANCHOR_PREDICATE), replace(config, scale=2**40)
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0)]], ids=len
)
def test_too_few_rows_return_empty_result(frame, rows):
    negatives_df = mine_hard_negatives(
        frame(EMBEDDINGS_SCHEMA, *rows), expr(ANCHOR_PREDICATE)
    )
    assert (
        collect_sorted_tuples(negatives_df) == []
        and [dtype for _, dtype in negatives_df.dtypes]
        == ["bigint"] * 2 + ["int"] + ["bigint"] * 3
    )
