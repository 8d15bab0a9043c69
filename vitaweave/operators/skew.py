"""Many-to-one joins on skewed keys.

Adaptive query execution (AQE) splits join partitions that are large in bytes, which suits plain
lookups. It misses narrow rows that become wide and expensive after the join, so those joins are salted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
)

ROWS_PER_SALT = 10_000
# Only the most frequent keys are salted. Any other key has under 1/256 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 256


def lookup_join(
    many: DataFrame, one: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split hot keys, even when ``one`` is aggregated by the join key.

    Spark only splits joins that read both sides directly from a shuffle. An aggregate is already
    partitioned by its key and would be joined in place, with all of a hot key's rows in one task.
    Rebalancing it prevents that, at the cost of shuffling the small side.
    """
    return many.join(
        one.hint("rebalance"), key if isinstance(key, str) else list(key), how
    )


def semi_join_batch(rows: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``batch``. The key may be skewed on either side."""
    return lookup_join(rows, batch.select(*key).distinct(), key, "left_semi").select(
        *rows.columns
    )


def anti_join_history(batch: DataFrame, history: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``history``.

    A plain anti join would shuffle the entire history for every small batch. Filtering the history
    to the batch's keys first requires only a scan.
    """
    return batch.join(
        semi_join_batch(history.select(*key), batch, *key), list(key), "left_anti"
    ).select(*batch.columns)


def hot_keys(
    rows: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> dict[int, int]:
    """Map each ``key`` value that has too many rows for one task to the number of salts it needs."""
    key_counts = (
        rows.groupBy(key)
        .count()
        .filter(isnotnull(key) & (col("count") > rows_per_salt))
    )
    return {
        value: math.ceil(row_count / rows_per_salt)
        for value, row_count in key_counts.orderBy(desc("count")).take(MAX_SALTED_KEYS)
    }


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str,
    salt_counts: Mapping[int, int],
    spread_by: str,
) -> DataFrame:
    """Inner join on ``key``, salting the hot keys in ``salt_counts`` by a hash of ``spread_by``."""
    if not salt_counts:
        return many.join(one, key)
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)).cast("array<bigint>"), lit(list(salt_counts.values()))
    )
    num_salts = coalesce(try_element_at(salt_count_map, col(key)), lit(1))
    salted = many.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = one.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
