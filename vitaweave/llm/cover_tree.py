"""A cover tree (Beygelzimer, Kakade and Langford, 2006) for exact inner-product search within score ranges.

Each candidate is augmented with one extra component so that all norms equal the maximum norm, and queries
are padded with 0 (Bachrach et al., 2014). This preserves inner products and places the candidates on a
sphere. A node at level ``i`` covers its descendants within ``2 ** i``, its children are separated by more
than half that distance, and its first child is the node's own point. A covering radius defines a spherical
cap, and the angle between a query and the cap gives upper and lower bounds on every score in it.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

from vitaweave.llm.arrays import lengths_to_offsets

# Sentinel score for an unfilled result slot.
NO_SCORE = -np.iinfo(np.int64).max
# A node that covers at most this many points stores them all as leaves.
LEAF_SIZE = 32

_STRIPE_ROWS = 256
# Floating-point tolerance, used both in radians and relative to a bound. Scores themselves are exact.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class RangeQueries:
    """Queries as parallel arrays. Each matches candidates scoring from ``low`` to ``high``, excluding its own id."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class SearchResult:
    """Candidate ``ids`` and ``scores`` (one row per query, best first) and the number of inner products computed."""

    ids: np.ndarray
    scores: np.ndarray
    products: int


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as arrays in breadth-first order. Node 0 is a sentinel whose only child is the root.

    For each node, ``point`` is its candidate's row index, ``angle`` the angular radius of its cap, and
    ``children`` its child count. Every candidate appears as exactly one leaf.
    """

    point: np.ndarray
    angle: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, leaf_points: int = LEAF_SIZE) -> CoverTree:
        """Build a tree over one or more integer vectors. Any number of duplicates become leaves of a single node."""
        points = project_to_unit_sphere(vectors)
        # The points covered by each node, center first. The list doubles as the BFS queue and grows during iteration.
        node_members, angles, child_counts = [np.arange(len(points))], [math.pi], [1]
        for members in node_members:
            radius = (
                np.linalg.norm(points[members] - points[members[0]], axis=1).max()
                if len(members) > 1
                else 0.0
            )
            if len(members) > leaf_points and radius > _TOLERANCE:
                child_groups = _partition_by_radius(
                    points, members, 2.0 ** (math.ceil(math.log2(radius)) - 1)
                )
            else:
                child_groups = list(members[:, None]) if len(members) > 1 else []
            node_members += child_groups
            angles.append(2 * math.asin(min(radius / 2, 1.0)) + _TOLERANCE)
            child_counts.append(len(child_groups))
        return cls(
            np.array([0, *(members[0] for members in node_members)]),
            np.array(angles),
            np.array(child_counts),
        )

    def search(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        queries: RangeQueries,
        k: int,
        same_label: bool,
    ) -> SearchResult:
        """Return each query's top ``k`` candidates with the same or a different label, breaking ties by smaller id.

        Queries traverse the tree in batches, so expanding a node is one matrix product. The node with
        the highest upper bound is expanded next, only for the queries whose score range overlaps its
        bounds and whose ``k``-th best score it could still match.
        """
        first_child = lengths_to_offsets(self.children) + 1
        score = _exact_scorer(queries.vectors, vectors)
        max_scores = np.maximum(
            _l2_norms(queries.vectors) * _l2_norms(vectors).max(), 1.0
        )
        best_ids = np.zeros((len(max_scores), k), np.int64)
        best_scores = np.full((len(max_scores), k), NO_SCORE)

        def update_top_k(query_idx: np.ndarray, leaves: np.ndarray) -> None:
            scores = score(query_idx, leaves)
            min_scores = np.maximum(queries.low[query_idx], best_scores[query_idx, -1])
            eligible = (scores >= min_scores[:, None]) & (
                scores <= queries.high[query_idx, None]
            )
            eligible &= (
                labels[leaves] == queries.labels[query_idx, None]
            ) == same_label
            eligible &= ids[leaves] != queries.ids[query_idx, None]
            if len(matched := np.flatnonzero(eligible.any(axis=1))):
                idx = query_idx[matched]
                new_scores = np.where(eligible, scores, NO_SCORE)[matched]
                best_ids[idx], best_scores[idx] = _merge_top_k(
                    best_ids[idx], best_scores[idx], ids[leaves], new_scores
                )

        def compute_upper_bounds(
            query_idx: np.ndarray, nodes: np.ndarray
        ) -> np.ndarray:
            """Return the score upper bound per query and node, or -inf if the whole subtree scores above the range."""
            scale = max_scores[query_idx, None]
            angles = np.arccos(
                np.clip(score(query_idx, self.point[nodes]) / scale, -1.0, 1.0)
            )
            upper = scale * (
                np.cos(np.maximum(angles - self.angle[nodes], 0.0)) + _TOLERANCE
            )
            lower = scale * (
                np.cos(np.minimum(angles + self.angle[nodes], math.pi)) - _TOLERANCE
            )
            return np.where(lower <= queries.high[query_idx, None], upper, -np.inf)

        num_products = 0
        valid_queries = np.flatnonzero(queries.low <= queries.high)
        for start in range(0, len(valid_queries) if k else 0, _STRIPE_ROWS):
            batch = valid_queries[start : start + _STRIPE_ROWS]
            heap = [(0.0, 0, batch, np.full(len(batch), np.inf))]
            while heap:
                _, node, query_idx, upper = heapq.heappop(heap)
                if not len(query_idx := query_idx[upper >= best_scores[query_idx, -1]]):
                    continue
                children = np.arange(first_child[node], first_child[node + 1])
                leaves, internal = (
                    self.point[children[self.children[children] == 0]],
                    children[self.children[children] > 0],
                )
                num_products += len(query_idx) * len(children)
                update_top_k(query_idx, leaves[np.argsort(ids[leaves])])
                for child, upper in zip(
                    internal.tolist(),
                    (
                        compute_upper_bounds(query_idx, internal).T
                        if len(internal)
                        else ()
                    ),
                ):
                    if len(active := np.flatnonzero(upper >= queries.low[query_idx])):
                        priority = (upper[active] / max_scores[query_idx[active]]).max()
                        heapq.heappush(
                            heap, (-priority, child, query_idx[active], upper[active])
                        )
        return SearchResult(best_ids, best_scores, num_products)


def project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale the vectors by the maximum norm and append a component that gives each unit length."""
    norms = _l2_norms(vectors)
    max_norm = max(norms.max(), 1.0)
    return np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _partition_by_radius(
    points: np.ndarray, members: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Partition ``members`` into two or more groups, each listing its center first.

    Every member is within ``radius`` of its center, and the centers are more than ``radius`` apart.
    """
    points, min_cosine = points[members], 1 - radius**2 / 2
    centers = [0, int(np.linalg.norm(points - points[0], axis=1).argmax())]
    batches = np.array_split(
        np.arange(len(points)), math.ceil(len(points) / _STRIPE_ROWS)
    )
    for batch in batches:
        unassigned = batch[(points[batch] @ points[centers].T).max(axis=1) < min_cosine]
        covers = points[unassigned] @ points[unassigned].T >= min_cosine
        uncovered = np.ones(len(unassigned), bool)
        for i, row in enumerate(unassigned.tolist()):
            if uncovered[i]:
                centers.append(row)
                uncovered &= ~covers[i]
    center_vectors = points[centers].T
    nearest = np.concatenate(
        [(points[batch] @ center_vectors).argmax(axis=1) for batch in batches]
    )
    is_non_center = np.ones(len(points), bool)
    nearest[centers], is_non_center[centers] = np.arange(len(centers)), False
    return np.split(
        members[np.lexsort([is_non_center, nearest])],
        np.bincount(nearest).cumsum()[:-1],
    )


def _exact_scorer(queries: np.ndarray, candidates: np.ndarray):
    """Return a function that computes exact integer inner products of the selected rows.

    Uses float64 where possible, since it is much faster and is exact for sums below 2 ** 53.
    """
    dtype = (
        np.float64
        if _l2_norms(queries).max(initial=0) * _l2_norms(candidates).max() < 2.0**52
        else np.int64
    )
    queries, candidates = queries.astype(dtype), candidates.astype(dtype)
    return lambda query_idx, candidate_idx: (
        queries[query_idx] @ candidates[candidate_idx].T
    ).astype(np.int64, copy=False)


def _merge_top_k(
    best_ids: np.ndarray, best_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Merge new candidates into the current top k. ``ids`` must be ascending, and ``scores`` is modified in place."""
    rows = np.arange(len(scores))
    k = best_scores.shape[1]
    all_ids, all_scores = [best_ids], [best_scores]
    for _ in range(min(k, len(ids))):
        top = scores.argmax(axis=1)
        all_ids.append(ids[top])
        all_scores.append(scores[rows, top])
        scores[rows, top] = NO_SCORE
    merged = np.column_stack(all_ids), np.column_stack(all_scores)
    order = np.lexsort([merged[0], -merged[1]])[:, :k]
    return [np.take_along_axis(values, order, axis=1) for values in merged]
