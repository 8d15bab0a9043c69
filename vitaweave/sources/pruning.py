"""Key-range predicates for data skipping when looking up a small batch of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

MAX_RANGES = 128
# Keys are bucketed by this many high-order bits, which bounds the number of rows collected to the driver.
_BUCKET_BITS = 12


def build_key_range_filter(
    batch_df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate that covers every non-null integer ``key`` in a batch and can be pushed down to Parquet.

    Sequential IDs produce a single range. Hashed IDs are scattered and get one range per bucket; the
    closest ranges are merged if there are more than ``max_ranges``. In files sorted by the key, the
    scan skips the row groups and pages between the ranges.
    """
    buckets = batch_df.dropna(subset=key).groupBy(
        shiftright(col(key).cast("long"), 64 - _BUCKET_BITS)
    )
    ranges = sorted(
        (low, high) for _, low, high in buckets.agg(F.min(key), F.max(key)).collect()
    )
    if not ranges:
        return lit(False)
    widest_gaps = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = sorted(widest_gaps[: max_ranges - 1])
    bounds = zip([0, *split_indices], [*split_indices, len(ranges)])
    return _any_of(
        [
            col(key).between(ranges[start][0], ranges[end - 1][1])
            for start, end in bounds
        ]
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, as a balanced tree to limit the planner's recursion depth."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
