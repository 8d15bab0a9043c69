"""Word-level suffix tree of a corpus, partitioned by prefix into subtrees that fit in a task.

The tree is truncated at ``depth`` words, so each suffix is shuffled with that many words. A prefix is
extended while too many suffixes start with it, following the vertical partitioning of Mansour et al.
(2011). The subtrees under these prefixes are then hash-partitioned into groups of similar size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit

from vitaweave.llm.arrays import (
    Batches,
    TokenizedBlock,
    to_binary_array,
    blocks,
    find_consecutive_runs,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from vitaweave.llm.exchange import VECTOR_SLICES_SCHEMA, sum_vectors, vector_slices

# Target word count across all leaves of a group. Building its subtrees takes about 50 bytes per word.
GROUP_WORDS = 1 << 20

# Number of hash counters per prefix length. A collision can only make a prefix longer than necessary.
_COUNTERS = 1 << 15
# Prefixes are assigned to groups by hash, so each is limited to a small fraction of a group to avoid skew.
_PREFIXES_PER_GROUP = 8


class Subtrees:
    """Partial suffix tree over a set of suffixes, given as rows of word ids.

    As is usual at this scale, the tree is stored as arrays instead of node objects: ``leaves`` lists
    the suffixes in sorted order, and ``branch_depths`` holds the longest common prefix (LCP) length of
    each adjacent pair.
    """

    def __init__(self, suffixes: np.ndarray):
        num_suffixes, depth = suffixes.shape
        self.leaves = pc.sort_indices(
            to_binary_array(suffixes.ravel(), np.arange(num_suffixes + 1) * depth)
        ).to_numpy()
        sorted_suffixes = suffixes[self.leaves]
        mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
        self.branch_depths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )

    def internal_nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end in ``leaves`` of each topmost internal node that is at least ``depth`` deep."""
        boundaries = np.flatnonzero(
            np.diff(self.branch_depths >= depth, prepend=False, append=False)
        )
        return boundaries[::2], boundaries[1::2] + 1

    def repeating(self, depth: int) -> np.ndarray:
        """Return a mask of the suffixes that share their first ``depth`` words with an earlier row."""
        starts, ends = self.internal_nodes(depth)
        node_leaves = self.leaves[concat_ranges(starts, ends - starts)]
        is_repeat = np.zeros(len(self.leaves), bool)
        is_repeat[node_leaves] = True
        is_repeat[
            np.minimum.reduceat(node_leaves, lengths_to_offsets(ends - starts)[:-1])
        ] = False
        return is_repeat


@dataclass(frozen=True)
class FrequentPrefixes:
    """Tracks, for each of the prefix ``lengths``, which prefixes are too ``frequent`` to be a subtree root."""

    lengths: tuple[int, ...]
    frequent: np.ndarray
    groups: int

    @classmethod
    def count(
        cls, segments_df: DataFrame, depth: int, group_words: int
    ) -> FrequentPrefixes:
        """Count prefixes of 1, 2, 4, ..., ``depth`` words over all suffixes with at least ``depth`` words."""
        lengths = (*(1 << power for power in range((depth - 1).bit_length())), depth)

        def count_partition(batches: Batches) -> Batches:
            counts = np.zeros((len(lengths), _COUNTERS), np.int64)
            for words in (TokenizedBlock(block["text"]) for block in blocks(batches)):
                hashes, (_, window_starts) = words.hashes(), words.windows(depth)
                for counters, length in zip(counts, lengths):
                    counters += np.bincount(
                        _counter_index(window_hashes(hashes, length)[window_starts]),
                        minlength=_COUNTERS,
                    )
            yield vector_slices(counts.ravel())

        partial_counts_df = segments_df.select("text").mapInArrow(
            count_partition, VECTOR_SLICES_SCHEMA
        )
        counts = sum_vectors(partial_counts_df, len(lengths) * _COUNTERS).reshape(
            -1, _COUNTERS
        )
        group_size = max(group_words // depth, 1)
        return cls(
            lengths,
            counts > group_size / _PREFIXES_PER_GROUP,
            max(math.ceil(counts[0].sum() / group_size), 1),
        )

    def group_of(self, hashes: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        """Assign each suffix in ``window_starts`` to a group by hashing its shortest infrequent prefix."""
        prefix_hashes = np.zeros(len(window_starts), np.uint64)
        pending_rows = np.arange(len(window_starts))
        for length, is_frequent in zip(self.lengths, self.frequent):
            prefix_hashes[pending_rows] = window_hashes(hashes, length)[
                window_starts[pending_rows]
            ]
            pending_rows = pending_rows[
                is_frequent[_counter_index(prefix_hashes[pending_rows])]
            ]
            if not len(pending_rows):
                break
        return (splitmix64(prefix_hashes) % self.groups).view(np.int64)


def repeated_suffixes(
    segments_df: DataFrame, depth: int, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``key, start, end`` spans covering every ``depth``-word window that duplicates an earlier one.

    ``segments_df`` holds document segments: the document ``key``, the ``start`` word offset and the
    ``text``. A prefix cannot be extended beyond ``depth``, so each task first deduplicates locally: it
    builds the tree for its own block and shuffles only the earliest leaf under each node of that depth.
    The segments are sorted beforehand to colocate duplicates in the same block.
    """
    prefixes = FrequentPrefixes.count(segments_df, depth, group_words)

    def emit_leaves(batches: Batches) -> Batches:
        for block in blocks(batches, size=max(16 * group_words // depth, 1)):
            yield from _build_leaves(
                block.sort_by([("key", "ascending"), ("start", "ascending")]),
                depth,
                prefixes,
            )

    def find_repeats(rows: pa.Table) -> pa.Table:
        is_known_repeat = rows["path"].is_null()
        leaves = rows.filter(pc.invert(is_known_repeat)).sort_by(
            [("key", "ascending"), ("start", "ascending")]
        )
        suffixes = _word_ids(
            TokenizedBlock(leaves["path"].combine_chunks()).spelled()
        ).reshape(-1, depth)
        repeats = pa.concat_tables(
            [
                rows.filter(is_known_repeat),
                leaves.filter(Subtrees(suffixes).repeating(depth)),
            ]
        )
        return repeats.select(["key", "start", "end"])

    sorted_df = segments_df.orderBy(left("text", lit(64)), "key")
    leaves_df = sorted_df.mapInArrow(
        emit_leaves, "group long, key long, start long, end long, path binary"
    )
    return leaves_df.groupBy("group").applyInArrow(
        find_repeats, "key long, start long, end long"
    )


def _build_leaves(
    block: pa.RecordBatch, depth: int, prefixes: FrequentPrefixes
) -> Batches:
    """Yield a leaf for each suffix's first occurrence in the block, and null-path spans for its duplicates."""
    words = TokenizedBlock(block["text"])
    (row_indices, window_starts), word_bytes = words.windows(depth), words.spelled()
    keys = block["key"].to_numpy()[row_indices]
    starts = (
        block["start"].to_numpy()[row_indices]
        + window_starts
        - words.bounds[row_indices]
    )
    is_repeat = Subtrees(
        sliding_window_view(_word_ids(word_bytes), depth)[window_starts]
    ).repeating(depth)

    def build_batch(
        group: np.ndarray, indices: np.ndarray, length: np.ndarray | int, path: pa.Array
    ) -> pa.RecordBatch:
        spans = {
            "key": keys[indices],
            "start": starts[indices],
            "end": starts[indices] + length,
        }
        return pa.record_batch({"group": group, **spans, "path": path})

    duplicates = np.flatnonzero(is_repeat)
    distinct = np.flatnonzero(~is_repeat)
    run_starts, lengths = find_consecutive_runs(keys[duplicates], starts[duplicates])
    groups_by_key = (splitmix64(keys[duplicates[run_starts]]) % prefixes.groups).view(
        np.int64
    )
    yield build_batch(
        groups_by_key,
        duplicates[run_starts],
        lengths + depth - 1,
        pa.nulls(len(run_starts), pa.binary()),
    )
    yield build_batch(
        prefixes.group_of(words.hashes(), window_starts[distinct]),
        distinct,
        depth,
        _build_paths(word_bytes, window_starts[distinct], depth),
    )


def _build_paths(
    word_bytes: pa.Array, window_starts: np.ndarray, depth: int
) -> pa.Array:
    """Concatenate ``depth`` words from each window start, with a single space after every word."""
    data, offsets = flatten_bytes(pc.binary_join_element_wise(word_bytes, b"", b" "))
    joined_bytes = data.tobytes()
    slices = map(
        slice, offsets[window_starts].tolist(), offsets[window_starts + depth].tolist()
    )
    return pa.array(list(map(joined_bytes.__getitem__, slices)), pa.binary())


def _word_ids(word_bytes: pa.Array) -> np.ndarray:
    return pc.dictionary_encode(word_bytes).indices.to_numpy()


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes % _COUNTERS).view(np.int64)
