"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexed token sequence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Each bit plane stores a cumulative popcount before every block of this many bits, a space overhead of 1/16.
BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)


@dataclass(frozen=True)
class WaveletMatrix:
    """``length`` tokens, each encoded as its index in the sorted ``alphabet``, with one bit plane per code bit.

    The first plane holds the most significant bit of every code. Each subsequent plane holds the next
    bit, after the tokens have been stably partitioned by their bit in the previous plane, zeros first.
    Rank maps a position to the next plane, and select maps it back to the previous one.
    """

    length: int
    alphabet: np.ndarray
    planes: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        """Build the matrix from a non-empty array of token IDs."""
        present = np.bincount(tokens) > 0
        alphabet = np.flatnonzero(present)
        codes = (
            (np.cumsum(present) - 1)
            .astype(np.min_scalar_type(len(alphabet)))
            .take(tokens)
        )
        levels = max((len(alphabet) - 1).bit_length(), 1)
        packed = np.zeros(
            (levels, (len(tokens) // BLOCK_BITS + 1) * BLOCK_BITS // 8), np.uint8
        )
        for level in range(levels):
            bits = (codes & (1 << (levels - 1 - level))) != 0
            packed[level, : (len(tokens) + 7) // 8] = np.packbits(
                bits, bitorder="little"
            )
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        planes = packed.view("<u8").reshape(levels, -1, len(_WORD_STARTS))
        popcounts = np.bitwise_count(planes).sum(axis=2)
        return cls(
            len(tokens),
            alphabet,
            planes,
            (np.cumsum(popcounts, axis=1) - popcounts).astype("<u4"),
        )

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: bytes, planes: bytes, ones_before: bytes
    ) -> WaveletMatrix:
        """Deserialize the output of :meth:`to_bytes`."""
        num_blocks = length // BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, num_blocks, len(_WORD_STARTS))
        return cls(
            length,
            np.frombuffer(alphabet, "<u4"),
            words,
            np.frombuffer(ones_before, "<u4").reshape(-1, num_blocks),
        )

    def to_bytes(self) -> dict[str, int | bytes]:
        """Serialize to a dict of the length and the three arrays as little-endian bytes, keyed by field name."""
        arrays = {
            "alphabet": self.alphabet.astype("<u4"),
            "planes": self.planes,
            "ones_before": self.ones_before,
        }
        return {
            "length": self.length,
            **{name: array.tobytes() for name, array in arrays.items()},
        }

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        indices = np.asarray(positions, np.int64)
        codes = 0
        if ((indices < 0) | (indices >= self.length)).any():
            raise IndexError(f"Positions run from 0 to {self.length - 1}.")
        for level, plane in enumerate(self.planes):
            bits = (
                plane.ravel()[indices >> 6] >> (indices & 63).view(np.uint64) & 1
            ).view(np.int64)
            indices = self._down(level, indices, bits)
            codes = codes << 1 | bits
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, end)``."""
        low, high = self._last_range(token, start, self.length if end is None else end)
        return max(high - low, 0)

    def occurrences(self, token: int, subset: slice = np.s_[:]) -> np.ndarray:
        """Return a token's positions in ascending order. If ``subset`` is given, only that slice is computed."""
        matches = range(*self._last_range(token, 0, self.length))[subset]
        positions = np.arange(matches.start, matches.stop, matches.step)
        code = int(np.searchsorted(self.alphabet, token))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = code >> shift & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def to_array(self) -> np.ndarray:
        """Decode all tokens. Inverting each plane's partition is much faster than accessing every position."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            zero_positions = np.flatnonzero(~bits)
            lower_codes = codes
            codes = np.empty_like(codes)
            codes[zero_positions] = lower_codes[: len(zero_positions)]
            codes[np.flatnonzero(bits)] = lower_codes[len(zero_positions) :] | (
                1 << shift
            )
        return self.alphabet.astype(np.int32).take(codes)

    def _last_range(self, token: int, start: int, end: int) -> list[int]:
        """Return the contiguous range that the token's occurrences in ``[start, end)`` map to after the last plane."""
        code = int(np.searchsorted(self.alphabet, token))
        bounds = np.clip([start, end], 0, self.length)
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return [0, 0]
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            bounds = self._down(level, bounds, code >> shift & 1)
        return bounds.tolist()

    def _down(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in a plane."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        excess_bits = np.clip(_WORD_STARTS + 64 - offset[:, None], 0, 64).view(
            np.uint64
        )
        block_rank = np.bitwise_count(self.planes[level, block] << excess_bits).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[level, block] + block_rank

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position in a plane of the occurrence of ``bit`` at each of the zero-based ``ranks``."""
        ones = self.ones_before[level].astype(np.int64)
        block_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        rows = np.arange(len(ranks))
        words = self.planes[level, block] if bit else ~self.planes[level, block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[block])[:, None] - (
            np.cumsum(popcounts, axis=1) - popcounts
        )
        word = (remaining >= 0).sum(axis=1) - 1
        bits = np.unpackbits(
            words[rows, word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        bit_offset = (
            np.cumsum(bits, axis=1, dtype=np.uint8) <= remaining[rows, word, None]
        ).sum(axis=1)
        return block * BLOCK_BITS + word * 64 + bit_offset
