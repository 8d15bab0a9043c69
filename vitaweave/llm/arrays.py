"""Vectorized NumPy helpers for processing blocks of texts without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A block's intermediate arrays use roughly 30 times as much memory as its texts.
BLOCK_BYTES = 3 << 20
# Small enough for a batch of hashes to stay in the CPU cache through all mixing steps.
_HASH_BATCH_SIZE = 1 << 14
# Number of unused bits in a 64-bit word, indexed by the bytes remaining in the span (0 to 8).
_SURPLUS_BITS = np.arange(64, -1, -8).astype(np.uint64)

Batches = Iterator[pa.RecordBatch]


def blocks(batches: Batches, column: str = "text", size: int = BLOCK_BYTES) -> Batches:
    """Split batches on row boundaries into blocks of about ``size`` bytes of ``column``.

    A block exceeds ``size`` by at most one value. ``column`` must not contain nulls.
    """
    for batch in batches:
        row_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_bounds(row_offsets // size)):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, so Arrow would otherwise retain the peak memory allocated by any stage.
        pa.default_memory_pool().release_unused()


def concat_in_batches(
    parts: Iterable[Sequence[np.ndarray]], batch_size: int
) -> Iterator[list[np.ndarray]]:
    """Group ``parts`` into batches of ``batch_size`` and concatenate the corresponding arrays in each batch."""
    return (
        [np.concatenate(arrays) for arrays in zip(*batch)]
        for batch in batched(parts, batch_size)
    )


def fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders. Faster than ``np.divmod`` because NumPy vectorizes only the division."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 64-bit hashes and return the sorted values and their original indices.

    Sorting values is much faster than an argsort, so the indices are packed into the low bits.
    A second sort handles the rare case of hashes that differ only in those bits.
    """
    index_mask = hashes.dtype.type((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=hashes.dtype)
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order := order.view(np.int64))
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        sorted_hashes = hashes.take(
            order := order[np.argsort(sorted_hashes, kind="stable")]
        )
    return sorted_hashes, order


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0, and ``offsets`` must cover the whole array."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_consecutive_runs(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows with the same key and consecutive positions."""
    bounds = run_bounds(keys, positions - np.arange(len(positions)))
    return bounds[:-1], np.diff(bounds)


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every 64-bit value that occurs more than once."""
    sorted_hashes, order = sort_hashes(splitmix64(values))
    match_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[match_indices]] = is_duplicate[order[match_indices + 1]] = True
    return is_duplicate


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``values``. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and the offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the segments of ``values``. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing step."""
    return _splitmix64_in_place(values.view(np.uint64).copy())


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return _splitmix64_in_place(first * 0xD1342543DE82EF95 + second)


def _splitmix64_in_place(values: np.ndarray) -> np.ndarray:
    for start in range(0, len(values), _HASH_BATCH_SIZE):
        batch = values[start : start + _HASH_BATCH_SIZE]
        batch += 0x9E3779B97F4A7C15
        batch ^= batch >> 30
        batch *= 0xBF58476D1CE4E5B9
        batch ^= batch >> 27
        batch *= 0x94D049BB133111EB
        batch ^= batch >> 31
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(
        chunk_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return _splitmix64_in_place(
            uint64_view[chunk_starts]
            << _SURPLUS_BITS.take(remaining_bytes, mode="clip")
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = concat_ranges(1, extra_chunk_counts) << 3
    extra_hashes = combine_hashes(
        hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        ),
        chunk_offsets.view(np.uint64),
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each full sliding window of ``width`` consecutive hashes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


class TokenizedBlock:
    """A block of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]`` to
    ``bounds[t + 1]``. If ``fold_case`` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        self.data, self.offsets = flatten_bytes(
            pc.ascii_lower(texts) if fold_case else texts
        )
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = self._in_word = (self.data != 0x20) & (
            self.data - 0x09 > 0x0D - 0x09
        )
        is_boundary = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & is_word_byte[1:])
        self.ends = np.flatnonzero(is_boundary & is_word_byte[:-1])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window that fits within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def spelled(
        self, first: np.ndarray | slice = np.s_[:], last: np.ndarray | slice = np.s_[:]
    ) -> pa.Array:
        """Return the bytes of each word, or of each span from word ``first`` to word ``last``. Spans must not overlap."""
        span_and_gap_offsets = np.append(
            np.column_stack([self.starts[first], self.ends[last]]).ravel(),
            len(self.data),
        )
        return to_binary_array(self.data, span_and_gap_offsets).take(
            np.arange(0, len(span_and_gap_offsets) - 1, 2)
        )

    def spaced(self) -> pa.Array:
        """Return each text with whitespace normalized to a single space before each word."""
        texts = np.insert(np.where(self._in_word, self.data, 0x20), self.offsets, 0x20)
        is_word_byte = texts != 0x20
        normalized = texts[:-1][is_word_byte[:-1] | is_word_byte[1:]]
        return to_binary_array(
            normalized,
            lengths_to_offsets(
                segment_sums(self.ends - self.starts, self.bounds) + self.counts
            ),
        )
