"""Connect group members under a pairwise predicate, without emitting all pairs or loading a whole group.

Each group is split into partitions that fit in a task, and its most central member is replicated to
all of them. Members that connect to this centre within their own partition are transitively connected
to each other, so a huge group of near duplicates takes linear work. Only the remaining members are
then replicated to other partitions as "visitors": to all partitions if those members fit in a single
one, and otherwise only to the partitions selected by a routing filter.

A tile is the set of rows compared together, keyed by group, partition (``part``) and visitor batch (``party``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from vitaweave.llm.arrays import Batches, run_bounds
from vitaweave.operators.skew import lookup_join
from vitaweave.session import stage

# Takes a row index and an array of candidate indices, and returns a mask of the candidates linked to that row.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEYS = ("group", "part", "party")
_OUTSIDE_CENTRE = "label != centre"


def spanning_links(
    members_df: DataFrame,
    details: Sequence[str],
    test_for: Callable[[pa.RecordBatch], LinkPredicate],
    capacity: int,
    with_routes: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``a, b`` that connect exactly the keys that are transitively linked within groups.

    ``members_df`` is read twice. It must have ``group, key``, a ``weight`` that sums to about ``capacity``
    per partition, a ``centrality`` that only affects performance, and the ``details`` columns that the
    predicate reads.

    ``with_routes`` adds a ``routes`` column listing the other partitions in which a member may have a link.
    Without it, a group with many members outside the centre's component is connected without evaluating
    the predicate, which is only suitable for prefiltering.
    """

    def connect(assignments_df: DataFrame) -> DataFrame:
        tiles_df = assignments_df.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, col("key") != col("centre"), "key"
        )
        schema = (
            StructType(list(assignments_df.schema))
            .add("a", "long")
            .add("b", "long")
            .toNullable()
        )
        return stage(
            tiles_df.mapInArrow(partial(_connect_tiles, test_for, details), schema)
        )

    num_splits = least(ceil(F.sum("weight") / capacity), count("*"))
    groups_df = members_df.groupBy("group").agg(
        num_splits.alias("parts"), max_by("key", "centrality").alias("centre")
    )
    assigned_parts = when(col("key") == col("centre"), _all_buckets("parts")).otherwise(
        array(_hash_bucket("parts"))
    )
    initial_cols = {
        "party": lit(0),
        "visitor": lit(True),
        "label": col("key"),
        "goes_on": col("parts") > 1,
    }
    partitioned_df = lookup_join(members_df, groups_df, "group").withColumn(
        "part", explode(assigned_parts)
    )
    connected_df = connect(partitioned_df.withColumns(initial_cols))

    edges_df = connected_df.select("a", "b")
    split_df = connected_df.filter("goes_on").drop("party", "visitor", "a", "b")
    unresolved_df = (
        split_df.filter(_OUTSIDE_CENTRE)
        .groupBy("group")
        .agg(num_splits.alias("parties"))
    )
    num_single_batch, num_multi_batch = unresolved_df.selectExpr(
        "count_if(parties = 1)", "count_if(parties > 1)"
    ).first()
    if num_single_batch:
        visitor_tiles_df = _visitor_tiles(
            lookup_join(
                split_df, unresolved_df.filter("parties = 1"), "group", "left_semi"
            )
        )
        edges_df = edges_df.union(connect(visitor_tiles_df).select("a", "b"))
    if num_multi_batch:
        multi_batch_df = lookup_join(
            split_df, unresolved_df.filter("parties > 1"), "group", "left_semi"
        )
        if with_routes:
            edges_df = edges_df.union(
                connect(
                    _routed_visitor_tiles(
                        with_routes(stage(multi_batch_df)), num_splits
                    )
                ).select("a", "b")
            )
        else:
            edges_df = edges_df.union(multi_batch_df.select("label", "centre"))
    return edges_df.filter("a != b")


def _visitor_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles that replicate members not connected to the centre, as one batch, to every partition of their group."""

    def make_assignment(part: Column, is_visitor: bool) -> Column:
        return struct(
            part.alias("part"), lit(0).alias("party"), lit(is_visitor).alias("visitor")
        )

    local = array(make_assignment(col("part"), False))
    replicas = transform(
        _all_buckets("parts"), lambda part: make_assignment(part, True)
    )
    assignments = inline(
        when(expr(_OUTSIDE_CENTRE), concat(local, replicas)).otherwise(local)
    )
    return members_df.select(*members_df.drop("part").columns, assignments).withColumn(
        "goes_on", lit(False)
    )


def _routed_visitor_tiles(members_df: DataFrame, num_splits: Column) -> DataFrame:
    """Build tiles that pair each partition with the members whose ``routes`` include it, in task-sized batches."""
    join_keys = ["group", "part"]
    routed_df = members_df.filter(_OUTSIDE_CENTRE).withColumn("part", explode("routes"))
    batch_counts_df = stage(
        routed_df.groupBy(*join_keys).agg(num_splits.alias("parties"))
    )
    local_df = lookup_join(members_df, batch_counts_df, join_keys).withColumn(
        "party", explode(_all_buckets("parties"))
    )
    visitors_df = lookup_join(routed_df, batch_counts_df, join_keys).withColumn(
        "party", _hash_bucket("parties")
    )
    assignments_df = local_df.withColumn("visitor", lit(False)).unionByName(
        visitors_df.withColumn("visitor", lit(True))
    )
    return assignments_df.drop("routes").withColumn("goes_on", lit(False))


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("key"), col(num_buckets_col))


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)


def _connect_tiles(
    test_for: Callable[[pa.RecordBatch], LinkPredicate],
    details: Sequence[str],
    batches: Batches,
) -> Batches:
    """Find the connected components within each tile and emit their edges.

    Each row takes the ``label`` of the first row in its component, and gets an edge from its old label
    ``a`` to the component's minimum label ``b``. Unless ``goes_on`` marks a row for further tiles, its
    ``details`` columns are set to null, and it is dropped if it adds no edge.
    """
    for batch in _rebatch_by_tile(batches):
        predicate = test_for(batch)
        labels = batch["label"].to_numpy()
        is_visitor = batch["visitor"].to_numpy(zero_copy_only=False)
        first_labels = labels.copy()
        min_labels = labels.copy()
        for start, end in pairwise(_tile_bounds(batch)):
            remaining = np.arange(start, end)
            while len(remaining) > 1:
                component, remaining = _first_component(
                    remaining, labels, is_visitor, predicate
                )
                first_labels[component], min_labels[component] = (
                    labels[component[0]],
                    labels[component].min(),
                )
        needs_next_pass = batch["goes_on"].to_numpy(zero_copy_only=False)
        masked_details = {
            name: batch[name].take(
                pa.array(np.arange(len(batch)), mask=~needs_next_pass)
            )
            for name in details
        }
        columns = (
            dict(zip(batch.column_names, batch.columns))
            | masked_details
            | {"label": first_labels, "a": labels, "b": min_labels}
        )
        yield pa.record_batch(columns).filter(needs_next_pass | (labels != min_labels))


def _first_component(
    indices: np.ndarray,
    labels: np.ndarray,
    is_visitor: np.ndarray,
    predicate: LinkPredicate,
) -> tuple[list[int], np.ndarray]:
    """Return the indices of the rows connected to the first row, and the remaining indices.

    The breadth-first search compares a row only with rows not yet reached. Rows that share a label are
    already known to be connected, and pairs of non-visitors were handled in the previous pass.
    """
    same_label = labels[indices] == labels[indices[0]]
    component = indices[same_label].tolist()
    remaining = indices[~same_label]
    for row in component:
        if not len(remaining):
            break
        candidates = remaining if is_visitor[row] else remaining[is_visitor[remaining]]
        if len(candidates) and (is_linked := predicate(row, candidates)).any():
            is_reached = (labels[remaining, None] == labels[candidates[is_linked]]).any(
                axis=1
            )
            component += remaining[is_reached].tolist()
            remaining = remaining[~is_reached]
    return component, remaining


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    return run_bounds(*(batch[name].to_numpy() for name in _TILE_KEYS))


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_bounds(combined)[-2]
        pending = [combined.slice(last_tile_start)]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    yield from pending
