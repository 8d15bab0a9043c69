"""Partition similar items into cells, each summarized by its maximum weight per term.

A query's dot product with those maxima is an upper bound on its scores in the cell, as in block-max
indexes (Ding and Suel, 2011). An exact search can therefore prune every cell whose bound is too low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    get,
    lit,
    log1p,
    sort_array,
    struct,
    zeroifnull,
)

from vitaweave.operators import kernels
from vitaweave.operators.ranking import number_rows
from vitaweave.operators.skew import lookup_join, semi_join_batch
from vitaweave.session import materialize


@dataclass(frozen=True)
class CellBound:
    """Configuration for computing an upper bound on the scores in a cell.

    ``weights`` is a SQL expression for an item's weights, parallel to its ``terms``. ``scorer`` takes
    queries and cell summaries, which hold the maximum absolute weights. ``handicaps`` are non-negative
    penalty columns of the items: increasing one never increases a score, and null counts as 0. Items
    are partitioned by these columns first, and a summary holds the minimum of each.
    """

    weights: str = "weights"
    scorer: kernels.Scorer = kernels.cosine_ceiling
    handicaps: tuple[str, ...] = ()


def partition_into_cells(
    items: DataFrame, key: str, queries: DataFrame, bound: CellBound, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the items with their ``cell``, and cell summaries of ``number, terms, weights`` and the penalties.

    Only terms that occur in ``queries`` are used, which keeps summaries small regardless of the number
    of rare terms. Items are clustered by their most distinctive term. Those terms are in turn clustered
    by their items' most frequent term, which tends to group the vocabulary of a language or profession.
    """
    exploded = items.selectExpr(
        key, f"inline(arrays_zip(terms, {bound.weights})) AS (term, weight)"
    )
    entries = materialize(
        semi_join_batch(
            exploded, queries.select(explode("terms").alias("term")), "term"
        )
    )
    with_counts = lookup_join(entries, entries.groupBy("term").count(), "term")
    ranked_terms = sort_array(
        collect_list(struct(F.abs("weight") / log1p("count"), "term")), asc=False
    )["term"]
    top_terms = with_counts.groupBy(key).agg(
        F.max(struct("count", "term")).alias("commonest"),
        get(ranked_terms, 0).alias("first"),
        get(ranked_terms, 1).alias("second"),
    )
    clusters = lookup_join(
        top_terms,
        top_terms.groupBy("first").agg(F.max("commonest").alias("family")),
        "first",
    )

    penalties = {name: zeroifnull(name) for name in bound.handicaps}
    sort_keys = (
        items.select(key, *penalties, lit(0).alias("all"))
        .withColumns(penalties)
        .join(clusters, key, "left")
    )
    numbered = number_rows(
        sort_keys, ["all"], [*penalties, "family", "first", "second", key], "place"
    )
    item_cells = materialize(
        numbered.selectExpr(
            key, *penalties, f"CAST((place - 1) div {cell_size} AS INT) AS cell"
        )
    )

    maxima = (
        entries.join(item_cells, key)
        .groupBy("cell", "term")
        .agg(F.max(F.abs("weight")).alias("weight"))
    )
    cell_maxima = maxima.groupBy("cell").agg(
        collect_list(struct("term", "weight")).alias("maxima")
    )
    cells = item_cells.groupBy("cell").agg(
        count("*"), *(F.min(name).alias(name) for name in penalties)
    )
    summaries = cells.join(cell_maxima, "cell", "left").selectExpr(
        "cell AS number", "maxima.term AS terms", "maxima.weight AS weights", *penalties
    )
    return materialize(
        items.drop("cell").join(item_cells.select(key, "cell"), key)
    ), materialize(summaries)
