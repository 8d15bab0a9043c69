"""Bloom filter prefiltering that drops non-matching rows before a join shuffles them.

Once a join has too many keys to broadcast, Spark shuffles the entire other side, however few rows
match. A blocked Bloom filter (Putze, Sanders and Singler, 2007) of the keys has a bounded size, so
it can always be broadcast. It has no false negatives; only its false positive rate rises as it fills.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in the Bloom filter. Each key sets three bits in one word.
SIEVE_WORDS = 1 << 20


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``keys_df``, plus some false positives, without shuffling them."""
    # Align the key types, as equal numbers of different widths hash differently.
    keys_df = keys_df.select(
        *(col(name).try_cast(rows.schema[name].dataType).alias(name) for name in key)
    )
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    # shiftleft uses only the lowest six bits of the shift amount, so no masking is needed.
    bit_positions = (
        shiftrightunsigned(key_hash, offset).cast("int") for offset in (46, 52, 58)
    )
    bit_mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_set")
    )
    might_contain = (col("_at") == col("_word")) & (
        col("_bits").bitwiseAND(col("_set")) == col("_bits")
    )
    return (
        rows.withColumns({"_at": word_index, "_bits": bit_mask})
        .join(broadcast(bloom_filter), might_contain, "semi")
        .drop("_at", "_bits")
    )
