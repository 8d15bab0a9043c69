"""Ranking and running aggregates that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from vitaweave.session import materialize

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, k: int, rank: str) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order_by`` order, numbered from 1 in ``rank``.

    Each task emits at most ``k`` rows.
    """
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    top_k = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_k.select(posexplode("entries.row").alias("at", "row")).select(
        "row.*", (col("at") + 1).alias(rank)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank``.

    Spark limits every group to ``k`` rows before the shuffle, so large groups don't cause skew.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= k)


def latest_per_key(df: DataFrame, key: str, recency_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each ``key``, ordered by ``recency_cols`` with nulls treated as oldest."""
    latest = max_by(struct(*df.columns), struct(*recency_cols))
    return df.groupBy(key).agg(latest.alias("latest")).select("latest.*")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``sums`` and ``maxima`` over the preceding rows in each group, and ``totals`` over the whole group.

    A plain window would sort an entire group in one task. Instead, the data is range-partitioned,
    each partition runs its own window, and the result is combined with the aggregates of the
    preceding partitions. ``keys`` must not be null. For a group's first row, sums are 0 and maxima
    are null. The last stage of ``df`` runs twice, because range boundaries are chosen by sampling.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*keys, "_range"]

    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_aggs = partitioned.groupBy(*range_key).agg(
        *(
            F.sum(F.sum(value)).over(preceding_ranges).alias(name)
            for name, value in sums.items()
        ),
        *(
            F.max(F.max(value)).over(preceding_ranges).alias(name)
            for name, value in maxima.items()
        ),
        *(
            F.sum(F.sum(value)).over(all_ranges).alias(name)
            for name, value in totals.items()
        ),
    )

    preceding_rows = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    combined = {
        **{
            name: zeroifnull(name) + zeroifnull(F.sum(value).over(preceding_rows))
            for name, value in sums.items()
        },
        **{
            name: greatest(name, F.max(value).over(preceding_rows))
            for name, value in maxima.items()
        },
    }
    # Force a sort-merge join: the inherited size estimate may be far too low, making Spark broadcast the whole input.
    return (
        partitioned.join(range_aggs.hint("merge"), range_key)
        .withColumns(combined)
        .drop("_range")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    rank: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group in ``rank`` and, optionally, the group's row count in ``size``."""
    one = lit(1)
    counted = with_running_aggregates(
        df, keys, order_by, sums={rank: one}, totals={size: one} if size else None
    )
    return counted.withColumn(rank, col(rank) + 1)


def mean_and_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``keys, count, mean, median`` for a non-null ``column``.

    The median is exact and is computed without holding a group in memory.
    """
    histogram = df.groupBy(*keys, column).agg(count("*").alias("copies"))
    freq = col("copies")
    cumulative = with_running_aggregates(
        histogram, keys, [column], sums={"below": freq}, totals={"size": freq}
    )

    def value_at(position: str) -> Column:
        return F.max(when(col("below") <= expr(position), col(column)))

    return cumulative.groupBy(*keys).agg(
        F.sum(freq).alias("count"),
        (F.sum(col(column) * freq) / F.sum(freq)).alias("mean"),
        ((value_at("(size - 1) div 2") + value_at("size div 2")) / 2).alias("median"),
    )
