"""Group postings for the same vacancy: matching job ids, or near-duplicate texts within a company.

Finds every match without an all-pairs comparison of each company's postings:

* identical vectors are deduplicated first;
* two vectors can reach the similarity threshold only if they share one of their rarest terms (prefix
  filtering; Bayardo, Ma and Srikant, 2007), so a large company is bucketed by the rarest term a pair
  may share, and oversized buckets are split again by the next term;
* buckets that remain too large are tiled, and each tile returns a spanning forest instead of all pairs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    col,
    count,
    element_at,
    get,
    lit,
    pmod,
    posexplode,
    reverse,
    size,
    when,
    xxhash64,
)

from vitaweave.functions.numbers import RANKING_DECIMALS
from vitaweave.operators import kernels
from vitaweave.operators.components import connected_components
from vitaweave.operators.skew import lookup_join
from vitaweave.operators.tfidf import filter_nonzero_vectors
from vitaweave.session import materialize

REPOST_SIMILARITY = 0.9
BLOCK_ROWS = 2_048

# Near-duplicates share all their terms and never separate, so splitting further would only multiply their buckets.
_MAX_BUCKET_TERMS = 3


def repost_groups(
    postings: DataFrame,
    vectors: DataFrame,
    threshold: float = REPOST_SIMILARITY,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``row_pos, group_row_pos, group_size, is_newest`` for every posting, given packed unit ``vectors``."""
    min_cosine = threshold - 0.5 * 10.0**-RANKING_DECIMALS
    texts = materialize(
        filter_nonzero_vectors(vectors).join(
            postings.select("row_pos", "company_name").dropna(), "row_pos"
        )
    )
    text_key = ["company_name", "terms", "weights"]
    distinct_texts = materialize(
        texts.groupBy(*text_key).agg(F.min("row_pos").alias("row_pos"))
    )
    first_per_job = postings.groupBy("job_id").agg(F.min("row_pos").alias("row_pos"))

    edges = (
        _links_to(first_per_job, postings, ["job_id"])
        .unionByName(_links_to(distinct_texts, texts, text_key))
        .unionByName(_similarity_links(distinct_texts, min_cosine, block_rows))
    )
    roots = connected_components(edges).selectExpr("node AS row_pos", "root")
    members = postings.join(roots, "row_pos", "left").selectExpr(
        "row_pos", "coalesce(root, row_pos) AS group_row_pos"
    )
    groups = members.groupBy("group_row_pos").agg(
        count("*").alias("group_size"), F.max("row_pos").alias("newest")
    )
    return lookup_join(members, groups, "group_row_pos").selectExpr(
        "row_pos", "group_row_pos", "group_size", "row_pos = newest AS is_newest"
    )


def _links_to(canonical: DataFrame, df: DataFrame, keys: list[str]) -> DataFrame:
    edges = lookup_join(
        df.selectExpr(*keys, "row_pos AS a"),
        canonical.withColumnRenamed("row_pos", "b"),
        keys,
    )
    return edges.select("a", "b")


def _with_next_term(entries: DataFrame) -> DataFrame:
    """Explode each entry into one sub-bucket per term that could be the next rarest shared with a similar vector.

    ``rest`` holds the remaining terms, rarest first. The squared weights of skipped terms must sum to
    at most ``slack``, or the rest of the vector can't reach the similarity threshold. An entry that
    can skip all its remaining terms also gets a sub-bucket with no next term.
    """

    def append_prefix_sum(acc: Column, term: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + term["weights"] ** 2)

    prefix_sums = F.filter(
        aggregate("rest", array(lit(0.0)), append_prefix_sum),
        lambda x: x <= col("slack"),
    )
    return entries.select("*", posexplode(prefix_sums).alias("at", "skipped")).select(
        "row_pos",
        xxhash64("bucket", get("rest.terms", "at")).alias("bucket"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        (col("slack") - col("skipped")).alias("slack"),
    )


def candidate_buckets(
    texts: DataFrame, min_cosine: float, bucket_rows: float
) -> DataFrame:
    """Assign texts to candidate buckets, returning ``row_pos, bucket, size``.

    Any two texts from the same company with a cosine similarity of at least ``min_cosine`` share a bucket.
    """
    entries = texts.select(
        "row_pos",
        xxhash64("company_name").alias("bucket"),
        reverse(arrays_zip("terms", "weights")).alias("rest"),
        lit(1 - min_cosine**2 + 1e-9).alias("slack"),
    )
    final_buckets = []
    for terms_used in range(_MAX_BUCKET_TERMS + 1):
        bucket_sizes = (
            entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        )
        with_size = materialize(lookup_join(entries, bucket_sizes, "bucket"))
        should_split = (col("size") > bucket_rows) & lit(terms_used < _MAX_BUCKET_TERMS)
        final_buckets.append(
            with_size.filter(~should_split).select("row_pos", "bucket", "size")
        )
        if with_size.filter(should_split).isEmpty():
            break
        entries = _with_next_term(with_size.filter(should_split))
    return reduce(DataFrame.union, final_buckets)


def _similarity_links(
    texts: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return enough edges to connect any two same-company texts with a cosine similarity of at least ``min_cosine``."""
    # Pack small buckets into shared bins, since the per-tile overhead would outweigh their few comparisons.
    bin_rows = block_rows / 4
    entries = candidate_buckets(texts, min_cosine, block_rows)
    n_bins = max(math.ceil(entries.count() / bin_rows), 1)
    bucket_hash = col("bucket")
    n_blocks = ceil(col("size") / block_rows)
    assignments = entries.select(
        "row_pos",
        when(col("size") <= bin_rows, pmod(bucket_hash, lit(n_bins)))
        .otherwise(bucket_hash)
        .alias("bin"),
        pmod(xxhash64("row_pos"), n_blocks).alias("block"),
        n_blocks.alias("blocks"),
    )
    binned = materialize(assignments.distinct().join(texts, "row_pos"))

    tile_key = ["bin", "low", "high"]
    columns = ["row_pos", "company_name", "terms", "weights"]
    left = binned.selectExpr(
        "bin", "block AS low", "explode(sequence(block, blocks - 1)) AS high", *columns
    )
    right = binned.selectExpr(
        "bin", "explode(sequence(0, block)) AS low", "block AS high", *columns
    )
    tiles = left.groupBy(*tile_key).cogroup(
        right.toDF(*right.columns).groupBy(*tile_key)
    )
    return tiles.applyInArrow(
        lambda left, right: _spanning_links(left, right, min_cosine),
        "a bigint, b bigint",
    )


def _spanning_links(left: pa.Table, right: pa.Table, min_cosine: float) -> pa.Table:
    """Return a tile's spanning forest, linking each row to the smallest ``row_pos`` in its connected component."""
    ids, nodes = np.unique(
        np.append(left["row_pos"].to_numpy(), right["row_pos"].to_numpy()),
        return_inverse=True,
    )
    roots = np.arange(len(ids))
    if len(left) and len(right):
        left_nodes, right_nodes = np.split(nodes, [len(left)])
        left_companies, right_companies = kernels.factorize_columns(
            left["company_name"], right["company_name"]
        )
        cosine = kernels.cosine(left, right)
        for stripe in kernels.iter_stripes(left):
            is_match = (cosine(stripe) >= min_cosine) & (
                left_companies[stripe, None] == right_companies
            )
            left_idx, right_idx = np.nonzero(
                is_match & (roots[left_nodes[stripe], None] != roots[right_nodes])
            )
            roots = _merge_components(
                roots, np.stack([left_nodes[stripe][left_idx], right_nodes[right_idx]])
            )
    is_non_root = roots != np.arange(len(ids))
    return pa.table({"a": ids[is_non_root], "b": ids[roots[is_non_root]]})


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Union the components joined by ``edges`` (a 2 x n array) and return each node's smallest connected node."""
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
