"""A compressed set of offsets with rank and select, laid out like a Roaring bitmap (Lemire et al., 2016).

Offsets are partitioned into chunks of 65,536. Each non-empty chunk uses the smallest of three container
types: typically a sorted array for line ends, run-length encoding for character boundaries in Latin text,
and a bitmap for those in other scripts. Cumulative cardinalities locate the container for a query.
"""

from __future__ import annotations

import numpy as np

from vitaweave.llm.arrays import lengths_to_offsets

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    """Stores members as a sorted array of 16-bit integers."""

    def __init__(self, mask: np.ndarray):
        self._members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, offsets)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks]


class BitmapContainer:
    """Stores one bit per offset, packed into 64-bit words."""

    def __init__(self, mask: np.ndarray):
        self._words = np.packbits(
            np.pad(mask, (0, CHUNK_SIZE - len(mask))), bitorder="little"
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))[:-1].astype(
            np.uint16
        )

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        lower_bits = (np.uint64(1) << (offsets & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[offsets >> 6] + np.bitwise_count(
            self._words[offsets >> 6] & lower_bits
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._before, ranks, "right") - 1
        bits = np.unpackbits(
            self._words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * word_idx + (
            bits.cumsum(axis=1, dtype=np.uint8)
            <= (ranks - self._before[word_idx])[:, None]
        ).sum(axis=1)


class RunContainer:
    """Stores each run of consecutive members as its start offset and the number of preceding members."""

    def __init__(self, mask: np.ndarray):
        starts, ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        self._starts = starts.astype(np.uint16)
        self._before = lengths_to_offsets(ends - starts).astype(np.int32)

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        run_idx = np.maximum(np.searchsorted(self._starts, offsets, "right") - 1, 0)
        return np.clip(
            self._before[run_idx] + offsets - self._starts[run_idx],
            0,
            self._before[run_idx + 1],
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(self._before, ranks, "right") - 1
        return self._starts[run_idx] + ranks - self._before[run_idx]


Container = ArrayContainer | BitmapContainer | RunContainer


def smallest_container(mask: np.ndarray) -> Container:
    """Build the container that stores one chunk's mask in the fewest bytes."""
    num_runs = np.count_nonzero(mask[1:] > mask[:-1]) + int(mask[0])
    byte_sizes = {
        ArrayContainer: 2 * np.count_nonzero(mask),
        RunContainer: 6 * num_runs,
        BitmapContainer: 10 * CHUNK_SIZE // 64,
    }
    return min(byte_sizes, key=byte_sizes.get)(mask)


class BoundarySet:
    """A compressed set of the offsets at which ``mask`` is true."""

    def __init__(self, mask: np.ndarray):
        chunks = {
            start: mask[start : start + CHUNK_SIZE]
            for start in range(0, len(mask), CHUNK_SIZE)
        }
        cardinalities = {
            start: count
            for start, chunk in chunks.items()
            if (count := np.count_nonzero(chunk))
        }
        self.containers = [smallest_container(chunks[start]) for start in cardinalities]
        self._starts = np.fromiter(cardinalities, np.int64)
        self._before = lengths_to_offsets(np.fromiter(cardinalities.values(), np.int64))

    def __len__(self) -> int:
        return int(self._before[-1])

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members less than each offset."""
        container_indices = np.searchsorted(
            self._starts, offsets - offsets % CHUNK_SIZE
        )
        ranks = self._before[container_indices]
        for idx in np.unique(
            container_indices[container_indices < len(self.containers)]
        ):
            query_indices = np.flatnonzero(
                (container_indices == idx) & (offsets >= self._starts[idx])
            )
            ranks[query_indices] += self.containers[idx].rank(
                offsets[query_indices] - self._starts[idx]
            )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        if len(ranks) and not 0 <= ranks.min() <= ranks.max() < len(self):
            raise IndexError(f"The set has only {len(self)} members.")
        container_indices = np.searchsorted(self._before, ranks, "right") - 1
        offsets = self._starts[container_indices]
        for idx in np.unique(container_indices):
            query_indices = np.flatnonzero(container_indices == idx)
            offsets[query_indices] += self.containers[idx].select(
                ranks[query_indices] - self._before[idx]
            )
        return offsets
