"""Group documents that are near duplicates of each other, directly or transitively.

1. Documents with identical shingle sets are deduplicated, keeping the first as their representative.
2. Representatives that share a MinHash band are candidates, and are checked against their odd sketches.
   This produces candidate clusters that contain every link, with a safety margin.
3. Full shingle sets are shuffled only for members of these clusters, and are used to verify each link.
   When a large cluster splits up, an exact prefix filter selects which members to compare.

There are no false positives. A link exactly at the threshold is missed about once in a million.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    octet_length,
)

from vitaweave.llm.arrays import (
    Batches,
    blocks,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.linking import LinkPredicate, spanning_links
from vitaweave.llm.minhash import MinHash, Similarity
from vitaweave.llm.prefix_filter import with_routes
from vitaweave.operators.components import connected_components
from vitaweave.operators.sieve import prefilter_by_keys
from vitaweave.operators.skew import lookup_join
from vitaweave.session import stage

# Number of documents compared with each other at a time. A long document counts once per _SHINGLES_PER_SLOT shingles.
TILE_DOCUMENTS = 512
_SHINGLES_PER_SLOT = 2000


def near_duplicate_groups(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: MinHash | None = None,
    tile: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the ``doc_id`` of the component's first document, which is the one marked ``kept``.
    Null, empty and blank texts are never linked. See :mod:`vitaweave.llm.corpus` for other edge cases.
    """
    corpus = Corpus(docs_df)
    component_ids_df = corpus.rows.select(
        col("key").alias("root"), col("doc_id").alias("component_id")
    )
    labeled_df = lookup_join(
        _find_components(corpus, similarity, minhash, tile), component_ids_df, "root"
    )
    return labeled_df.select(
        "doc_id",
        "n_shingles",
        "component_id",
        (col("key") == col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    minhash: MinHash | None = None,
    tile: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Keep only the first document of each group from :func:`near_duplicate_groups`, with all its columns."""
    corpus = Corpus(docs_df)
    return corpus.without(
        _find_components(corpus, similarity, minhash, tile).filter("key != root")
    )


def _find_components(
    corpus: Corpus, similarity: Similarity, minhash: MinHash | None, tile: int
) -> DataFrame:
    """Return ``key, doc_id, n_shingles, root`` for every document."""
    minhash = minhash or MinHash(similarity.percent / 100)
    sketches_df = stage(_compute_sketches(corpus.rows, similarity, minhash))
    sketch_aggs = (any_value(name).alias(name) for name in ("bands", "sketch"))
    deduped_df = stage(
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), *sketch_aggs)
    )

    candidates_df = stage(_find_candidates(deduped_df))
    bucketed_df = candidates_df.selectExpr(
        "explode(buckets) AS group", "key", "1 AS weight", "centrality", "sketch"
    )
    components_df = connected_components(
        spanning_links(
            bucketed_df, ["sketch"], partial(_make_sketch_predicate, minhash), tile
        )
    )

    clusters_df = (
        components_df.selectExpr("explode(array(node, root)) AS key", "root")
        .groupBy("key")
        .agg(F.min("root"))
    )
    members_df = stage(
        _with_shingle_sets(
            clusters_df.toDF("key", "group").join(candidates_df, "key"),
            corpus.rows,
            similarity,
        )
    )
    make_predicate = partial(_make_exact_predicate, minhash, similarity)
    add_routes = partial(with_routes, similarity.percent)
    verified_edges_df = spanning_links(
        members_df, ["sketch", "shingles"], make_predicate, tile, add_routes
    )

    roots_df = deduped_df.selectExpr("digest", "key AS node").join(
        connected_components(verified_edges_df), "node", "left"
    )
    joined_df = sketches_df.join(roots_df, "digest", "left")
    return joined_df.select(
        "key", "doc_id", "n_shingles", coalesce("root", "node", "key").alias("root")
    )


def _compute_sketches(
    rows: DataFrame, similarity: Similarity, minhash: MinHash
) -> DataFrame:
    def sketch_blocks(batches: Batches) -> Batches:
        for block in blocks(batches):
            shingle_sets = list(similarity.shingle_sets(block["text"]))
            bands, sketches = zip(
                *(
                    minhash.sketch(shingles) if len(shingles) else ([], b"")
                    for shingles in shingle_sets
                )
            )
            sketch_cols = {
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "bands": pa.array(bands, pa.list_(pa.int64())),
                "sketch": sketches,
            }
            yield pa.record_batch(
                {"key": block["key"], "doc_id": block["doc_id"], **sketch_cols}
            )

    schema = "key long, doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
    return rows.select("key", "doc_id", "text").mapInArrow(sketch_blocks, schema)


def _find_candidates(sketches_df: DataFrame) -> DataFrame:
    """Return documents that share an LSH band, with the shared ``buckets`` and their total size as ``centrality``."""
    bands_df = sketches_df.select("key", explode("bands").alias("bucket"))
    collisions_df = lookup_join(
        bands_df, bands_df.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    buckets_df = collisions_df.groupBy("key").agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    return buckets_df.join(sketches_df.select("key", "sketch"), "key")


def _with_shingle_sets(
    candidates_df: DataFrame, rows: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each candidate's full set of ``shingles`` and a ``weight`` based on its size.

    The scan is prefiltered by candidate key before the join, so very few other texts are shuffled.
    """

    def shingle_blocks(batches: Batches) -> Batches:
        for block in blocks(batches):
            shingle_sets = [
                shingles.tobytes()
                for shingles in similarity.shingle_sets(block["text"])
            ]
            yield block.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets)
            )

    candidate_cols = ["group", "key", "centrality", "sketch"]
    candidates_df = stage(candidates_df.select(*candidate_cols))
    texts_df = (
        prefilter_by_keys(rows, candidates_df, "key")
        .join(candidates_df, "key")
        .select(*candidate_cols, "text")
    )
    shingles_df = texts_df.mapInArrow(
        shingle_blocks,
        "group long, key long, centrality long, sketch binary, shingles binary",
    )
    return shingles_df.withColumn(
        "weight", ceil(octet_length("shingles") / 8 / _SHINGLES_PER_SLOT)
    )


def _make_sketch_predicate(minhash: MinHash, rows: pa.RecordBatch) -> LinkPredicate:
    sketches = flatten_bytes(rows["sketch"])[0].view(np.uint64).reshape(len(rows), -1)
    return lambda row, candidates: minhash.may_reach_threshold(
        sketches[row], sketches[candidates]
    )


def _make_exact_predicate(
    minhash: MinHash, similarity: Similarity, rows: pa.RecordBatch
) -> LinkPredicate:
    """Build a predicate that compares full sets after the sketch filter and, if ``early`` is present, the prefix filter."""
    sketch_predicate, (data, offsets) = _make_sketch_predicate(
        minhash, rows
    ), flatten_bytes(rows["shingles"])
    shingle_sets = (data.view(np.uint64), offsets // 8)
    sizes = np.diff(offsets) // 8
    prefixes = flatten_lists(rows["early"]) if "early" in rows.column_names else None

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        mask = sketch_predicate(row, candidates)
        if prefixes and len(idx := np.flatnonzero(mask)):
            mask[idx] = _intersection_sizes(*prefixes, row, candidates[idx]) > 0
        if len(idx := np.flatnonzero(mask)):
            mask[idx] = similarity.holds(
                _intersection_sizes(*shingle_sets, row, candidates[idx]),
                sizes[candidates[idx]],
                sizes[row],
            )
        return mask

    return is_linked


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Count the values that each candidate's set shares with the set of ``row``, which must be sorted."""
    sizes = offsets[candidates + 1] - offsets[candidates]
    row_values = values[offsets[row] : offsets[row + 1]]
    candidate_values = values[concat_ranges(offsets[candidates], sizes)]
    return segment_sums(
        row_values.take(np.searchsorted(row_values, candidate_values), mode="clip")
        == candidate_values,
        lengths_to_offsets(sizes),
    )
