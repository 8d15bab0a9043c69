"""Cluster similar postings with k-means on their packed unit vectors."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from vitaweave.learning.common import SEED
from vitaweave.operators.ranking import top_per_group
from vitaweave.session import materialize

DEFAULT_CLUSTER_COUNT = 8
_ROWS_PER_TASK = 100_000


def to_feature_vectors(vectors: DataFrame, vocabulary_size: int) -> DataFrame:
    """Return ``row_pos, features`` for MLlib, partitioned deterministically so seeded runs reproduce on any cluster."""
    # Densify by inserting zeros between consecutive terms, then zero-padding to the vocabulary size.
    zero_padding = "array_repeat(0D, term - nvl(get(terms, at - 1), 0) - 1)"
    segments = f"transform(terms, (term, at) -> {zero_padding} || array(weights[at]))"
    dense = expr(
        f"flatten({segments}) || array_repeat(0D, {vocabulary_size} - nvl(array_max(terms), 0))"
    )
    row_count = vectors.count()
    num_partitions = max(
        math.ceil(row_count / _ROWS_PER_TASK), math.isqrt(row_count // 1_000), 1
    )
    partitioned = vectors.repartition(num_partitions, "row_pos").sortWithinPartitions(
        "row_pos"
    )
    return materialize(
        partitioned.select("row_pos", array_to_vector(dense).alias("features"))
    )


def cluster_postings(
    vectors: DataFrame,
    vocabulary_size: int,
    num_clusters: int = DEFAULT_CLUSTER_COUNT,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the assignments (``row_pos, cluster_id, distance``) and centroids (``cluster_id, postings, centre``).

    Each centroid is the mean of its cluster's final members, and ``distance`` is Euclidean.
    """
    points = to_feature_vectors(vectors, vocabulary_size)
    if points.isEmpty():
        assigned = points.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
        )
        assigned = kmeans.fit(points).transform(points)
    mean = vector_to_array(Summarizer.mean(col("features")))
    centroids = materialize(
        assigned.groupBy("cluster_id").agg(
            F.count("*").alias("postings"), mean.alias("centre")
        )
    )

    squared_diffs = zip_with(
        vector_to_array("features"), "centre", lambda x, y: (x - y) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    members = assigned.join(broadcast(centroids), "cluster_id")
    return (
        members.select("row_pos", "cluster_id", distance.alias("distance")),
        centroids,
    )


def describe_centres(
    centroids: DataFrame, vocabulary: DataFrame, count: int = 10
) -> DataFrame:
    """Add ``heaviest_terms``, the ``count`` highest-weighted terms of each centroid."""
    weights = centroids.select(
        "cluster_id", posexplode("centre").alias("position", "weight")
    ).filter("weight > 0")
    term_weights = weights.join(vocabulary, col("term_rank") == col("position") + 1)
    top_terms = top_per_group(
        term_weights, ["cluster_id"], [desc("weight"), "term"], count, "place"
    )
    ordered_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return centroids.join(
        top_terms.groupBy("cluster_id").agg(ordered_terms.alias("heaviest_terms")),
        "cluster_id",
    )
