"""Mine hard negatives for contrastive training: rows with other labels that score slightly below a true positive.

A negative that scores almost as high as the positive is often a mislabeled positive, and one that
scores far lower provides no training signal. Each anchor-positive pair therefore has its own score range.

Candidates are hash-partitioned by id into shards of bounded size, and each shard is indexed once in a cover tree.
Blocks of anchors then query the trees twice, for positives and for negatives. Each task emits only the top k
rows per tree, and Spark selects the global top k from those. Results are exact. Clustered embeddings let the
search prune most nodes; uniformly distributed high-dimensional ones force it to check every leaf.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from vitaweave.llm.arrays import flatten_lists, concat_ranges
from vitaweave.llm.cover_tree import NO_SCORE, CoverTree, RangeQueries
from vitaweave.operators.kernels import parent_indices, factorize_columns
from vitaweave.operators.ranking import top_per_group
from vitaweave.session import stage

_NODES_SCHEMA = "shard long, node long, point long, angle double, children long, id long, label string, vector array<long>"
_HITS_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, id long, score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score. Scores are
    integer inner products, with each component ``x`` quantized to ``floor(scale * x)``. Each task holds about
    ``block_rows`` candidates and as many anchors; this setting does not affect the results.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_rows: int = 16_384

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale, self.block_rows) < 1:
            raise ValueError("Counts, scale and block size must be positive.")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchor rows.

    ``embeddings`` must have an integer ``vec_id``, an ``embedding`` and a ``label``; other columns are used
    only by ``is_anchor``. An anchor's positives are the top-scoring other rows with the same label. Ranking is
    by descending score, with ties broken by the smaller id. Pairs with no negative in range produce no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by id, keeping the minimum by label and
    vector. Empty input produces an empty result. Raises ``ValueError`` if a vector's norm is so large
    that its scores could overflow 64 bits.
    """
    rows = stage(_prepare_embeddings(embeddings, is_anchor, config.scale))
    stats = rows.selectExpr(
        "count(*)",
        "count_if(is_anchor)",
        "nvl(max(size(vector)), 0)",
        "count_if(vector IS NULL)",
    )
    size, anchor_count, width, overflow_count = stats.first()
    if overflow_count:
        raise ValueError(
            f"{overflow_count} vector(s) are too long for 64-bit scores at a scale of {config.scale}."
        )
    index = _ShardedCoverTree(rows, size, anchor_count, width, config.block_rows)
    anchors = rows.filter("is_anchor").select("id", "label", "vector")

    null_long = lit(None).cast("long")
    full_range = _score_range_struct(
        null_long, null_long, lit(NO_SCORE + 1), lit(-NO_SCORE)
    )
    positives = index.best(
        anchors.withColumn("windows", array(full_range)),
        config.positives,
        same_label=True,
    )

    one_percent = col("score").cast("decimal(20, 0)") / 100
    low = ceil(one_percent * config.least_percent)
    high = floor(one_percent * config.most_percent)
    score_ranges = positives.groupBy(col("anchor_id").alias("anchor")).agg(
        collect_list(_score_range_struct(col("id"), col("score"), low, high)).alias(
            "windows"
        )
    )
    negative_queries = anchors.join(
        stage(score_ranges), col("id") == col("anchor")
    ).drop("anchor")
    return index.best(negative_queries, config.negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _score_range_struct(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    columns = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "low": low,
        "high": high,
    }
    return struct(*(value.cast("long").alias(name) for name, value in columns.items()))


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return ``id, label, vector, is_anchor``, deduplicated by id. The vector is null if its squared norm overflows."""
    typed_df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("string"),
        col("embedding").cast("array<double>"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid_df = typed_df.dropna().filter(
        forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + (F.abs(x) * scale + 1) ** 2
    )
    vector = when(
        squared_norm < 2.0**62, transform("embedding", lambda x: floor(x * scale))
    ).alias("vector")
    return (
        valid_df.groupBy("id")
        .agg(F.min(struct("label", vector, "is_anchor")).alias("row"))
        .select("id", "row.*")
    )


class _ShardedCoverTree:
    """One materialized cover tree per candidate shard, stored as one row per node with candidates on the leaves."""

    def __init__(
        self, rows: DataFrame, size: int, anchor_count: int, width: int, block_rows: int
    ):
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._shards = max(
            math.ceil(size / block_rows), min(parallelism, 16 * size // block_rows), 1
        )
        self._blocks = max(math.ceil(anchor_count / block_rows), 1)
        self._width = width
        sharded_df = rows.select(
            pmod(xxhash64("id"), lit(self._shards)).cast("int").alias("shard"), "*"
        )
        shards = (
            sharded_df.drop("is_anchor")
            .repartitionById(self._shards, "shard")
            .groupBy("shard")
        )
        self._nodes = stage(
            shards.applyInArrow(
                lambda shard: _build_shard_tree(shard, width), _NODES_SCHEMA
            )
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` candidates and their ``rank`` for each score range in the anchors' ``windows``."""
        blocked_anchors = anchors.withColumn(
            "block", pmod(xxhash64("id"), lit(self._blocks))
        )
        sides = (
            blocked_anchors.withColumn(
                "shard", explode(sequence(lit(0), lit(self._shards - 1)))
            ),
            self._nodes.withColumn(
                "block", explode(sequence(lit(0), lit(self._blocks - 1)))
            ),
        )
        # Each task sequentially processes the tiles on one diagonal of the shard-by-block grid.
        num_tasks = max(self._shards, self._blocks)
        group_keys = {
            "task": ((col("shard") + col("block")) % num_tasks).cast("int"),
            "tile": col("shard").cast("long") * self._blocks + col("block"),
        }
        queries, trees = (
            df.withColumns(group_keys)
            .repartitionById(num_tasks, "task")
            .groupBy(*group_keys)
            for df in sides
        )
        width = self._width
        hits = queries.cogroup(trees).applyInArrow(
            lambda left, right: _search_shard(left, right, width, k, same_label),
            _HITS_SCHEMA,
        )
        return top_per_group(
            hits, ["anchor_id", "positive_id"], [desc("score"), "id"], k, "rank"
        )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[parent_indices(vectors), concat_ranges(0, np.diff(offsets))] = values
    return matrix


def _build_shard_tree(shard: pa.Table, width: int) -> pa.Table:
    shard = shard.sort_by("id")
    tree = CoverTree.build(_to_matrix(shard["vector"], width))
    leaves = shard.take(pa.array(tree.point, mask=tree.children > 0))
    nodes = {
        "shard": np.full(len(leaves), shard["shard"][0].as_py()),
        "node": np.arange(len(leaves)),
        **asdict(tree),
    }
    return pa.table(nodes | {name: leaves[name] for name in ("id", "label", "vector")})


def _search_shard(
    anchors: pa.Table, nodes: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    column_names = [column.split()[0] for column in _HITS_SCHEMA.split(", ")]
    if not len(anchors) or not len(nodes):
        return pa.table(dict.fromkeys(column_names, np.zeros(0, np.int64)))
    nodes = nodes.sort_by("node")
    tree = CoverTree(*(nodes[field.name].to_numpy() for field in fields(CoverTree)))
    points = nodes.filter(tree.children == 0).sort_by("point")

    anchor_idx = parent_indices(anchors["windows"])
    score_ranges = anchors["windows"].combine_chunks().flatten()
    anchor_labels, point_labels = factorize_columns(anchors["label"], points["label"])
    anchor_arrays = (
        _to_matrix(anchors["vector"], width),
        anchors["id"].to_numpy(),
        anchor_labels,
    )
    queries = RangeQueries(
        *(values[anchor_idx] for values in anchor_arrays),
        *(score_ranges.field(bound).to_numpy() for bound in ("low", "high")),
    )
    hits = tree.search(
        _to_matrix(points["vector"], width),
        points["id"].to_numpy(),
        point_labels,
        queries,
        k,
        same_label,
    )
    query_idx, hit_idx = np.nonzero(hits.scores > NO_SCORE)
    positives = (score_ranges.field(name).take(query_idx) for name in column_names[1:3])
    return pa.table(
        [
            queries.ids[query_idx],
            *positives,
            hits.ids[query_idx, hit_idx],
            hits.scores[query_idx, hit_idx],
        ],
        column_names,
    )
