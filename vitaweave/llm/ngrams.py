"""Count the word n-grams of a corpus, one n-gram length at a time.

A text has one position for its start marker, each word and its end marker; all but the first are tokens.
One n-gram of each length ends at every position, left-padded with start markers as needed. An n-gram's
key is a 64-bit hash of its ``prefix`` and ``suffix``, the two (n-1)-grams it contains. The most frequent
of those are dictionary-encoded for the shuffle, which shrinks a record to a third of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vitaweave.llm.arrays import (
    Batches,
    blocks,
    combine_hashes,
    fast_divmod,
    lengths_to_offsets,
    concat_in_batches,
    run_bounds,
    sort_hashes,
)
from vitaweave.llm.copied_passages import (
    hash_words_with_boundaries,
    original_token_mask,
)
from vitaweave.llm.counts import MIN_FREQUENT_COUNT
from vitaweave.llm.exchange import PACKETS_SCHEMA, Exchange, Records, unpack_records

# Maximum number of common n-grams per length. Only common n-grams are ever broadcast.
MOST_COMMON_GRAMS = 1 << 17

# Number of passes for n-grams longer than one word. Only one pass's shuffle data is on disk at a time.
_SHUFFLE_PASSES = 2
_START = 1
# Sentinel key for summary rows that hold the number of omitted singleton n-grams.
_SINGLES = 0
_COLUMNS = ("key", "prefix", "suffix", "seen", "count", "followed")


@dataclass(frozen=True)
class NgramTable:
    """The repeated n-grams of one length, as ``rows`` of ``key, prefix, suffix, seen, count, followed``.

    ``seen`` is an n-gram's total number of occurrences. Of these, ``count`` end at a token outside copied
    passages, and ``followed`` precede such a token. Unigrams have no prefix or suffix. ``singles`` is
    the number of n-grams with a count of one that are omitted from ``rows``.
    """

    rows: DataFrame
    singles: int
    is_common: Column


def gram_keys(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all n-grams of up to ``order`` words, by position, and the number of keys per text."""
    words, token_counts = hash_words_with_boundaries(texts)
    keys = _keys_by_length(words, token_counts, order)[1:]
    return np.column_stack(keys).ravel(), order * (token_counts + 1)


def count_ngrams(
    texts: DataFrame, order: int, shards: int, keep: Callable[[DataFrame], DataFrame]
) -> list[NgramTable]:
    """Count the n-grams of one to ``order`` words, materializing each table with ``keep``.

    ``texts`` must have their copied passages marked. If an n-gram is included, so are its prefix and
    suffix. Highest-order n-grams are included only if they repeat outside copied passages or are frequent.
    """
    tables = []
    common_keys = np.zeros(0, np.uint64)
    key = col("key")
    for length in range(1, order + 1):
        min_seen = 2 if length < order else MIN_FREQUENT_COUNT
        counts_df = reduce(
            DataFrame.union,
            map(keep, _count_in_passes(texts, length, common_keys, min_seen, shards)),
        )
        rows = counts_df.filter(key != _SINGLES)
        num_singletons = (
            counts_df.filter(key == _SINGLES).agg(F.sum("count")).first()[0]
        )
        tables.append(
            NgramTable(
                rows,
                num_singletons or 0,
                _is_common(rows) if length < order else lit(False),
            )
        )
        common_keys = np.sort(
            rows.filter(tables[-1].is_common).select("key").toArrow()["key"].to_numpy()
        ).view(np.uint64)
    return tables


def _keys_by_length(
    words: np.ndarray, token_counts: np.ndarray, max_length: int
) -> list[np.ndarray]:
    """Return the word hash at each position, followed by the keys of the n-grams of each length ending there."""
    keys = [np.insert(words[1:], lengths_to_offsets(token_counts)[:-1], _START)]
    for length in range(1, max_length + 1):
        keys.append(combine_hashes(_prefixes(keys[-1], token_counts, length), keys[-1]))
    return keys


def _prefixes(
    suffixes: np.ndarray, token_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return each n-gram's prefix, which is the previous n-gram's suffix, or zero for unigrams."""
    if length == 1:
        return np.zeros_like(suffixes)
    prefixes = np.roll(suffixes, 1)
    starts = lengths_to_offsets(token_counts + 1)[:-1]
    prefixes[starts] = suffixes[starts]
    return prefixes


def _count_in_passes(
    texts: DataFrame, length: int, common_keys: np.ndarray, min_seen: int, shards: int
) -> Iterator[DataFrame]:
    """Yield n-gram counts per pass, shuffling each prefix and suffix as its ``common_keys`` index, or else its hash."""
    common_index = texts.sparkSession.sparkContext.broadcast(pd.Index(common_keys))
    # Unigrams need fewer passes and shards: a block has far fewer distinct words than longer n-grams.
    num_passes, exchange = (
        (1, Exchange(shards // 3 + 1))
        if length == 1
        else (_SHUFFLE_PASSES, Exchange(shards))
    )

    def extract_ngrams(pass_id: int, block: pa.RecordBatch) -> Records:
        words, token_counts = hash_words_with_boundaries(block["text"])
        suffixes = _keys_by_length(words, token_counts, length - 1)[-1]
        prefixes = _prefixes(suffixes, token_counts, length)
        is_original = np.insert(
            original_token_mask(block["copied"], token_counts),
            lengths_to_offsets(token_counts)[:-1],
            0,
        )
        columns = [
            prefixes,
            suffixes,
            np.ones_like(is_original),
            is_original,
            np.roll(is_original, -1),
        ]
        if length == 1:
            return columns
        indices = np.flatnonzero(
            fast_divmod(prefixes ^ suffixes, num_passes)[1] == pass_id
        )
        return [
            *(encode_keys(keys.take(indices)) for keys in columns[:2]),
            *(counts.take(indices) for counts in columns[2:]),
        ]

    def encode_keys(keys: np.ndarray) -> np.ndarray:
        codes = common_index.value.get_indexer(keys)
        return np.where(codes < 0, keys, codes.view(np.uint64))

    def count_blocks(pass_id: int, batches: Batches) -> Batches:
        for records in map(
            _sum_by_ngram,
            concat_in_batches(
                (extract_ngrams(pass_id, block) for block in blocks(batches)),
                _SHUFFLE_PASSES,
            ),
        ):
            sort_indices = np.argsort(records[0 if length > 1 else 1])
            records = [column.take(sort_indices) for column in records]
            yield exchange.send(
                fast_divmod(_ngram_keys(*records[:2]), exchange.shards)[1], *records
            )

    def combine_counts(records: Records) -> Records:
        records = _sum_by_ngram(records[1:])
        return [
            fast_divmod(_ngram_keys(*records[:2]), exchange.shards)[1].view(np.int64),
            *records,
        ]

    def merge_counts(packets: pa.Table) -> pa.Table:
        records = _sum_by_ngram(unpack_records(packets)[1:])
        repeated_indices = np.flatnonzero((records[2] >= min_seen) | (records[3] > 1))
        prefixes, suffixes, *counts = (column[repeated_indices] for column in records)
        for keys in (prefixes.view(np.uint64), suffixes.view(np.uint64)):
            is_encoded = keys < len(common_index.value)
            keys[is_encoded] = common_index.value.to_numpy()[keys[is_encoded]]
        repeated_ngrams = pa.table(
            [
                _ngram_keys(prefixes, suffixes).view(np.int64),
                prefixes,
                suffixes,
                *counts,
            ],
            _COLUMNS,
        )
        singletons_row = dict.fromkeys(_COLUMNS, 0) | {
            "key": _SINGLES,
            "count": records[3].sum() - counts[1].sum(),
        }
        return pa.concat_tables(
            [repeated_ngrams, pa.Table.from_pylist([singletons_row])]
        )

    for pass_id in range(num_passes):
        grouped_packets = exchange.deliver(
            texts.mapInArrow(partial(count_blocks, pass_id), PACKETS_SCHEMA),
            combine_counts,
        )
        counts_df = grouped_packets.applyInArrow(
            merge_counts, ", ".join(f"{name} long" for name in _COLUMNS)
        )
        yield counts_df if length > 1 else counts_df.drop("prefix", "suffix")


def _ngram_keys(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return combine_hashes(prefixes.view(np.uint64), suffixes.view(np.uint64))


def _sum_by_ngram(records: Records) -> Records:
    """Group records by prefix and suffix, and sum their count columns."""
    keys, sort_indices = sort_hashes(_ngram_keys(*records[:2]))
    group_bounds = run_bounds(keys)
    first_indices = sort_indices.take(group_bounds[:-1])
    sums = (
        np.diff(lengths_to_offsets(column.take(sort_indices)).take(group_bounds))
        for column in records[2:]
    )
    return [records[0].take(first_indices), records[1].take(first_indices), *sums]


def _is_common(rows: DataFrame) -> Column:
    """Build a filter on ``seen`` with the lowest power-of-two threshold that passes at most ``MOST_COMMON_GRAMS`` rows."""
    histogram = dict(rows.groupBy(F.length(F.bin("seen")) - 1).count().collect())
    valid_exponents = (
        exponent
        for exponent in range(63)
        if sum(n for bucket, n in histogram.items() if bucket >= exponent)
        <= MOST_COMMON_GRAMS
    )
    return col("seen") >= 2 ** next(valid_exponents)
