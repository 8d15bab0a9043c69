"""Exact top-k search between two large tables of sparse vectors.

With a vocabulary of a few hundred terms most pairs share several, so a join on terms would emit
more rows than there are pairs. Instead both sides are split into blocks, each query block and item
block form a *tile*, and a matrix product per tile keeps ``k`` items per query. No other pair is
materialized as a row, neither side is broadcast, and tiles are equal in size regardless of term
skew. A task holds the items of one tile in memory and streams the queries one batch at a time.

A large search deduplicates both sides and clusters similar items into *cells*. A query first
searches the cell with the highest score upper bound, then only those whose bound could still beat
its ``k``-th score. Pruning is most effective when languages or occupations have distinct terms, and
saves little when all items share one small vocabulary.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    struct,
    try_element_at,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from vitaweave.functions.numbers import RANKING_DECIMALS, round_for_ranking
from vitaweave.operators import kernels
from vitaweave.operators.cells import CellBound, partition_into_cells
from vitaweave.operators.ranking import top_per_group
from vitaweave.operators.screening import Screen
from vitaweave.operators.skew import lookup_join
from vitaweave.session import materialize, materialize_all

# Min and max rows per block: enough to amortize per-tile overhead, few enough for the packed vectors to fit in memory.
BLOCK_ROWS = (1_024, 32_768)
# Maximum number of a tile's queries and items to unpack into matrices at a time.
PATCH_ROWS = (4_096, 8_192)
# At or above this many pairs, deduplication and cell pruning are cheap relative to the search.
PAIRS_WORTH_COLLAPSING = 2_000_000_000
_PAIRS_PER_TASK = 1 << 29
_MAX_TASKS = 100_000

_log = logging.getLogger(__name__)


def validate_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is negative."""
    if k < 0:
        raise ValueError(f"k must not be negative, but is {k}")


@dataclass(frozen=True)
class TopKSearch:
    """A search for the top ``k`` items per query.

    Items are ordered by score rounded to nine decimals and then by the ``item_order`` columns, all
    descending; the last of these is the item key. Results have ``score``, ``rank`` and the scalar
    columns of both sides. Both sides are read more than once, so they should be stored or materialized.
    An optional ``screen`` prefilters pairs, which speeds up large tiles without changing the results.
    """

    scorer: kernels.Scorer
    k: int
    query_key: str
    item_order: Sequence[str]
    rank: str
    screen: Screen | None = None

    def __post_init__(self):
        validate_k(self.k)

    def contenders(
        self, queries: DataFrame, items: DataFrame, layout: _TileLayout | None = None
    ) -> DataFrame:
        """Return each tile's unranked top-k candidates among the items whose ``cell`` is in the query's ``cells``."""
        layout = layout or _TileLayout.of(queries, items)
        _log.info("Scoring %d pairs in %d tiles", layout.pairs, layout.tile_count)
        queries_by_cell = queries.withColumn("cell", explode("cells")).drop("cells")
        query_tiles = layout.tiles(queries_by_cell, self.query_key, "query", "item")
        item_tiles = layout.tiles(items, self.item_order[-1], "item", "query")
        fields = _scalar_fields(queries), _scalar_fields(items.drop("cell"))
        return _top_k_per_tile(layout.dealt(query_tiles, item_tiles), *fields, self)

    def ranked(self, candidates: DataFrame) -> DataFrame:
        """Rank the candidates, which must be distinct, and keep the top ``k`` per query."""
        order = [round_for_ranking("score").desc(), *map(desc, self.item_order)]
        return top_per_group(candidates, [self.query_key], order, self.k, self.rank)


def top_partners(
    queries: DataFrame,
    items: DataFrame,
    scorer: kernels.Scorer,
    k: int,
    *,
    query_key: str,
    item_order: Sequence[str],
    rank: str,
    ceiling: CellBound = CellBound(),
    screen: Screen | None = None,
) -> DataFrame:
    """Run a :class:`TopKSearch`. ``ceiling`` must be an upper bound on the scores; the default is for cosine similarity.

    To restrict the search, add a ``cell`` number to the items and a ``cells`` array to the queries.
    """
    search = TopKSearch(scorer, k, query_key, item_order, rank, screen)
    item_key = item_order[-1]
    if unrestricted := "cells" not in queries.columns:
        queries, items = _assign_single_cell(queries, items)
    layout = _TileLayout.of(queries, items)
    if layout.pairs < PAIRS_WORTH_COLLAPSING:
        return search.ranked(search.contenders(queries, items, layout))

    # Duplicate queries share one result, and only the first k of any duplicate items can be selected.
    query_content_cols = queries.drop(query_key).columns
    item_content_cols = items.drop(item_key).columns
    unique_queries, capped_items = materialize_all(
        queries.groupBy(*query_content_cols).agg(F.min(query_key).alias(query_key)),
        top_per_group(items, item_content_cols, [desc(item_key)], k, "_copy").drop(
            "_copy"
        ),
    )
    candidates = (
        _search_with_cell_pruning(search, unique_queries, capped_items, ceiling)
        if unrestricted
        else search.contenders(unique_queries, capped_items)
    )
    results = search.ranked(candidates)
    content = struct(*query_content_cols).alias("_content")
    canonical_keys = unique_queries.select(col(query_key).alias("_asker"), content)
    key_mapping = queries.select(query_key, content).join(canonical_keys, "_content")
    return lookup_join(
        key_mapping, results.withColumnRenamed(query_key, "_asker"), "_asker"
    ).select(*results.columns)


def _assign_single_cell(
    queries: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return queries.withColumn("cells", array(lit(0))), items.withColumn("cell", lit(0))


def _search_with_cell_pruning(
    search: TopKSearch, queries: DataFrame, items: DataFrame, ceiling: CellBound
) -> DataFrame:
    """Return candidates from only the cells that could contain one of a query's top-k items.

    The upper bounds are computed by a separate search that treats the cells as its items.
    """
    key = search.query_key
    items, cells = partition_into_cells(
        items, search.item_order[-1], queries, ceiling, BLOCK_ROWS[1]
    )

    def build_bound_scorer(
        query_table: pa.Table, cell_summaries: pa.Table
    ) -> kernels.StripeScorer:
        # Scores that are equal at nine decimals tie, so keep bounds that are just below the threshold.
        score_bounds = ceiling.scorer(query_table, cell_summaries)
        thresholds = query_table["floor"].to_numpy()[:, None] - 1e-8
        return lambda rows: kernels.mask_scores(
            bounds := score_bounds(rows), bounds < thresholds[rows]
        )

    def select_top_cells(query_df: DataFrame, max_cells: int) -> DataFrame:
        cell_search = TopKSearch(
            build_bound_scorer, max_cells, key, ["number"], "place"
        )
        return cell_search.ranked(
            cell_search.contenders(*_assign_single_cell(query_df, cells))
        ).select(key, "number")

    def search_cells(probes: DataFrame) -> DataFrame:
        cells_per_query = probes.groupBy(key).agg(collect_list("number").alias("cells"))
        return search.contenders(
            materialize(queries.drop("cells").join(cells_per_query, key)), items
        )

    initial_probes = materialize(
        select_top_cells(queries.withColumn("floor", lit(0.0)), 1)
    )
    initial_results = materialize(search.ranked(search_cells(initial_probes)))
    kth_scores = initial_results.filter(col(search.rank) == search.k).select(
        key, col("score").alias("floor")
    )
    probes = select_top_cells(
        queries.join(kth_scores, key, "left").fillna(0.0, "floor"), cells.count()
    )
    return initial_results.drop(search.rank).unionByName(
        search_cells(probes.join(initial_probes, [key, "number"], "left_anti"))
    )


@dataclass(frozen=True)
class _TileLayout:
    """The number of query and item blocks in each cell, and the numbering of the tiles."""

    grids: dict[int, dict[str, int]]
    tile_count: int
    pairs: int
    tasks: int

    @classmethod
    def of(cls, queries: DataFrame, items: DataFrame) -> _TileLayout:
        """Plan about one tile per core, within the block size limits. Collects one row per cell to the driver."""
        sides = queries.selectExpr("explode(cells) AS cell", "true AS asks").union(
            items.selectExpr("cell", "false")
        )
        cell_sizes = (
            sides.groupBy("cell")
            .agg(count_if("asks"), count_if(~col("asks")))
            .collect()
        )
        pairs = sum(
            query_count * item_count for _, query_count, item_count in cell_sizes
        )
        min_rows, max_rows = BLOCK_ROWS
        cores = queries.sparkSession.sparkContext.defaultParallelism
        pairs_per_tile = min(max(math.ceil(pairs / cores), min_rows**2), max_rows**2)

        grids, tile_count = {}, 0
        for cell, query_count, item_count in sorted(cell_sizes):
            if target_tiles := math.ceil(query_count * item_count / pairs_per_tile):
                item_blocks = max(
                    math.ceil(item_count / max_rows),
                    min(item_count // math.isqrt(pairs_per_tile), target_tiles),
                )
                query_blocks = max(
                    math.ceil(query_count / max_rows), target_tiles // item_blocks
                )
                grids[cell] = {
                    "first_tile": tile_count,
                    "query_blocks": query_blocks,
                    "item_blocks": item_blocks,
                }
                tile_count += query_blocks * item_blocks
        tasks = min(tile_count, max(pairs // _PAIRS_PER_TASK, cores), _MAX_TASKS)
        return cls(grids, tile_count, pairs, max(tasks, 1))

    def tiles(
        self, rows: DataFrame, key: str, this_side: str, other_side: str
    ) -> DataFrame:
        """Replicate one side's rows to every tile of their block, prefixing their columns with the side's name."""
        grid_type = (
            "map<string,struct<first_tile:int,query_blocks:int,item_blocks:int>>"
        )
        grid = try_element_at(
            from_json(lit(json.dumps(self.grids)), grid_type),
            col("cell").cast("string"),
        )
        with_blocks = rows.withColumn("grid", grid).selectExpr(
            "*",
            f"pmod(xxhash64({key}), grid.{this_side}_blocks) AS {this_side}_block",
            f"explode(sequence(0, grid.{other_side}_blocks - 1)) AS {other_side}_block",
        )
        return with_blocks.selectExpr(
            "CAST(grid.first_tile + query_block * grid.item_blocks + item_block AS INT) AS tile",
            f"'{this_side}' = 'query' AS asks",
            *(f"{name} AS {this_side}_{name}" for name in rows.columns),
        )

    def dealt(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Union both sides' :meth:`tiles` and partition by tile, items first. A large tile gets its own task."""
        combined = items.unionByName(queries, allowMissingColumns=True)
        return fill_null_arrays(
            combined.repartitionById(self.tasks, "tile").sortWithinPartitions(
                "tile", "asks"
            )
        )


def fill_null_arrays(rows: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones, as Spark is very slow to convert long runs of null arrays to Arrow."""
    array_fields = (
        field for field in rows.schema if isinstance(field.dataType, ArrayType)
    )
    return rows.withColumns(
        {
            field.name: coalesce(field.name, array().cast(field.dataType))
            for field in array_fields
        }
    )


def _scalar_fields(side: DataFrame) -> StructType:
    return StructType(
        [field for field in side.schema if not isinstance(field.dataType, ArrayType)]
    ).toNullable()


def _top_k_per_tile(
    tiles: DataFrame,
    query_fields: StructType,
    item_fields: StructType,
    search: TopKSearch,
) -> DataFrame:
    schema = StructType([*query_fields, *item_fields]).add("score", DoubleType())

    def search_batch(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, columns, scores = top_k_in_tile(
            left, right, search.scorer, search.k, search.screen
        )
        matched_queries = left.select(query_fields.names).take(rows)
        matched_items = right.select(item_fields.names).take(columns)
        return pa.table(
            [*matched_queries.columns, *matched_items.columns, scores],
            names=schema.names,
        )

    def search_tile(tile_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = None
        for is_query, side_batches in groupby(
            tile_batches, lambda batch: batch["asks"][0].as_py()
        ):
            if not is_query:
                right = _extract_side_table("item", *side_batches).sort_by(
                    [(name, "ascending") for name in search.item_order]
                )
            elif right is not None:
                for batch in side_batches:
                    # Otherwise Arrow's pool retains the previous batch's memory while NumPy allocates for this one.
                    pa.default_memory_pool().release_unused()
                    yield from search_batch(
                        _extract_side_table("query", batch), right
                    ).to_batches()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in groupby(
            _pieces(batches), lambda batch: batch["tile"][0].as_py()
        ):
            yield from search_tile(tile_batches)
        pa.default_memory_pool().release_unused()

    return tiles.mapInArrow(search_partition, schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever the tile or the side changes."""
    for batch in batches:
        changes = np.diff(batch["tile"].to_numpy()) | np.diff(
            batch["asks"].to_numpy(zero_copy_only=False)
        )
        for start, end in pairwise([0, *np.flatnonzero(changes) + 1, len(batch)]):
            if start < end:
                yield batch.slice(start, end - start)


def _extract_side_table(side: str, *batches: pa.RecordBatch) -> pa.Table:
    """Select one side's columns and strip their prefix."""
    side_columns = [
        name for name in batches[0].schema.names if name.startswith(f"{side}_")
    ]
    return (
        pa.Table.from_batches(batches)
        .select(side_columns)
        .rename_columns([name.removeprefix(f"{side}_") for name in side_columns])
    )


def top_k_in_tile(
    left: pa.Table,
    right: pa.Table,
    scorer: kernels.Scorer,
    k: int,
    screen: Screen | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the same pairs as :func:`kernels.top_k_pairs`, using ``scorer`` only for queries the ``screen`` can't resolve.

    For the other queries, only one stripe's candidate items are unpacked at a time, regardless of tile size.
    """
    if not (screen and screen.helps(right, k) and len(left)):
        return _top_k_chunked(left, right, scorer, k)
    # Combine chunks up front, as each take() on a multi-chunk table would copy the whole table.
    (query_chunk_size, item_chunk_size), right = PATCH_ROWS, right.combine_chunks()

    def search_query_chunk(query_offset: int) -> tuple[np.ndarray, ...]:
        query_chunk = left.slice(query_offset, query_chunk_size)
        rows, columns = screen.close_pairs(query_chunk, right, k, item_chunk_size)
        scores = np.empty(len(rows))
        for stripe in kernels.iter_stripes(query_chunk):
            pair_slice = slice(*np.searchsorted(rows, [stripe.start, stripe.stop]))
            item_indices, inverse = np.unique(columns[pair_slice], return_inverse=True)
            if len(item_indices):
                scores[pair_slice] = screen.pair_scorer(right.take(item_indices))(
                    query_chunk[stripe]
                )(rows[pair_slice] - stripe.start, inverse)
        return _top_k_per_row(rows + query_offset, columns, scores, k)

    screened_results = [
        search_query_chunk(query_offset)
        for query_offset in range(0, len(left), query_chunk_size)
    ]
    unresolved_rows = np.setdiff1d(
        np.arange(len(left)), np.concatenate([rows for rows, _, _ in screened_results])
    )
    rows, columns, scores = _top_k_chunked(left.take(unresolved_rows), right, scorer, k)
    return tuple(
        map(
            np.concatenate,
            zip(*screened_results, (unresolved_rows[rows], columns, scores)),
        )
    )


def _top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Keep the top ``k`` pairs per row, breaking ties by highest column index. Pairs must be distinct."""
    order = np.lexsort([-columns, -scores.round(RANKING_DECIMALS), rows])
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return rows[top_indices], columns[top_indices], scores[top_indices]


def _top_k_chunked(
    left: pa.Table, right: pa.Table, scorer: kernels.Scorer, k: int
) -> tuple[np.ndarray, ...]:
    """Run :func:`kernels.top_k_pairs` in chunks, so that working memory doesn't grow with the tile size."""
    query_chunk_size, item_chunk_size = PATCH_ROWS

    def search_chunk_pair(query_offset: int, side: int) -> tuple[np.ndarray, ...]:
        rows, columns, scores = kernels.top_k_pairs(
            left.slice(query_offset, query_chunk_size),
            right.slice(side, item_chunk_size),
            scorer,
            k,
        )
        return rows + query_offset, columns + side, scores

    def search_query_chunk(query_offset: int) -> tuple[np.ndarray, ...]:
        partial_results = (
            search_chunk_pair(query_offset, item_offset)
            for item_offset in range(0, max(len(right), 1), item_chunk_size)
        )
        return _top_k_per_row(*map(np.concatenate, zip(*partial_results)), k)

    return tuple(
        map(
            np.concatenate,
            zip(
                *map(search_query_chunk, range(0, max(len(left), 1), query_chunk_size))
            ),
        )
    )
