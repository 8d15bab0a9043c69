"""Approximate nearest-neighbour search for catalogs too large to search exactly.

The n postings are clustered into about sqrt(n) cells, and each CV probes only the nearest cells.
The number of probes depends on the data, so it is calibrated against an exact search on a sample
of CVs to reach the target recall. Similarity scores are exact.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, percentile, xxhash64

from vitaweave.learning.clusters import to_feature_vectors
from vitaweave.learning.common import SEED
from vitaweave.operators import kernels
from vitaweave.operators.matching import SHORTLIST_LENGTH, nearest_postings
from vitaweave.session import materialize

TARGET_RECALL = 0.95
CALIBRATION_CVS = 1_000


def approximate_nearest_postings(
    cvs: DataFrame,
    postings: DataFrame,
    vocabulary_size: int,
    k: int = SHORTLIST_LENGTH,
    recall: float = TARGET_RECALL,
    calibration_cvs: int = CALIBRATION_CVS,
) -> DataFrame:
    """Approximate :func:`nearest_postings`, returning about ``recall`` of the true matches.

    Recall is calibrated against an exact search for ``calibration_cvs`` CVs, sampled by a hash of their id.
    """
    posting_count, centroids = postings.count(), np.zeros((1, vocabulary_size))
    if posting_count:
        kmeans = KMeans(k=math.isqrt(posting_count) + 1, seed=SEED, maxIter=8)
        centroids = np.array(
            kmeans.fit(to_feature_vectors(postings, vocabulary_size)).clusterCenters()
        )
    indexed_postings = materialize(
        postings.withColumn("cell", _nearest_cells(centroids, 1)[0])
    )

    # Probe enough cells that even the smallest ones hold k postings in total, so every shortlist is full.
    cell_sizes = dict(indexed_postings.groupBy("cell").count().collect())
    cumulative_sizes = accumulate(
        sorted(cell_sizes.get(cell, 0) for cell in range(len(centroids)))
    )
    min_probes = 1 + sum(total < k for total in cumulative_sizes)
    sample = materialize(cvs.orderBy(xxhash64("cv_id")).limit(calibration_cvs))
    num_probes = max(
        min_probes, _probes_for_recall(sample, indexed_postings, centroids, k, recall)
    )

    return nearest_postings(
        materialize(cvs.withColumn("cells", _nearest_cells(centroids, num_probes))),
        indexed_postings,
        k,
    )


def _nearest_cells(centroids: np.ndarray, count: int) -> Column:
    """Return the ids of the ``count`` cells whose centroids have the highest cosine similarity to a packed vector."""
    unit_centroids = centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )

    @arrow_udf("array<int>")
    def rank_cells(terms: pa.Array, weights: pa.Array) -> pa.Array:
        points = kernels.dense_rows(terms, weights, unit_centroids.shape[1])
        rankings = (
            np.argsort(-points[rows] @ unit_centroids.T, axis=1, kind="stable")
            for rows in kernels.iter_stripes(points)
        )
        return kernels.as_lists(
            np.vstack([ranking[:, :count].astype(np.int32) for ranking in rankings])
        )

    return rank_cells("terms", "weights")


def _probes_for_recall(
    sample: DataFrame,
    indexed_postings: DataFrame,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Return the number of cells to probe to reach ``recall`` on the sampled CVs."""
    exact_matches = nearest_postings(sample, indexed_postings.drop("cell"), k).join(
        indexed_postings.select("row_pos", "cell"), "row_pos"
    )
    probe_orders = sample.select(
        "cv_id", _nearest_cells(centroids, len(centroids)).alias("route")
    )
    required_probes = percentile(array_position("route", col("cell")), recall)
    return math.ceil(
        exact_matches.join(probe_orders, "cv_id").agg(required_probes).first()[0] or 1
    )
