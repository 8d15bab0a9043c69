"""Shingle sets, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a small bitmap for each MinHash sample. Shared samples cancel out in the
XOR of two sketches, so the remaining set bits estimate how many samples differ. For similar sets this
is nearly as accurate as comparing full signatures, at a sixteenth of the size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from vitaweave.llm.arrays import TokenizedBlock, splitmix64, run_bounds, window_hashes

# Probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
MISS_RATE = 1e-6
# Sketches reject a pair only if its estimated similarity is this many standard deviations below the threshold.
SAFETY_MARGIN = 5

_SHINGLE_BATCH_SIZE = 128


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: the Jaccard similarity of two texts' shingle sets is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles, ignoring ASCII case.

        A text with fewer than ``shingle_words`` words is a single shingle, and a text without words has none.
        """
        words = TokenizedBlock(texts, fold_case=True)
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        for start, end in pairwise(words.bounds):
            if end - start < self.shingle_words:
                yield window_hashes(hashes[start:end], end - start)
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                yield doc_shingles[run_bounds(doc_shingles)[:-1]]

    def holds(
        self, intersection_sizes: np.ndarray, sizes: np.ndarray, other_size: int
    ) -> np.ndarray:
        """Return whether each set meets the Jaccard threshold against a set of ``other_size`` shingles."""
        return 100 * intersection_sizes >= self.percent * (
            sizes + other_size - intersection_sizes
        )


class MinHash:
    """Sketches sets for similarity search at a Jaccard ``threshold``, which determines the number of LSH bands."""

    def __init__(
        self,
        threshold: float,
        samples: int = 512,
        sketch_bits: int = 1024,
        band_rows: int = 5,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.bands = math.ceil(
            math.log(MISS_RATE) / math.log(max(1 - threshold**band_rows, MISS_RATE))
        )
        if self.bands * band_rows > samples:
            raise ValueError(
                f"A threshold of {threshold} takes {self.bands * band_rows} samples, or shorter bands."
            )
        self.samples = samples
        self.sketch_bits = sketch_bits
        self.band_rows = band_rows
        self._seeds = splitmix64(np.arange(samples))
        self._multipliers = self._seeds.astype(np.uint32) | 1

        load = 8 * samples * (1 - threshold) / sketch_bits
        variance = (
            threshold * (1 - threshold) / samples
            + sketch_bits * (math.expm1(load) - load) / (4 * samples) ** 2
        )
        estimates = self.estimate(np.arange(sketch_bits + 1))
        self.most_odd_bits = np.flatnonzero(
            estimates >= threshold - SAFETY_MARGIN * math.sqrt(variance)
        )[-1]

    def sketch(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the LSH band keys and the odd sketch of a non-empty shingle set."""
        hashes32 = shingles.astype(np.uint32)[:, None]
        chunks = (
            hashes32[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
        )
        signature = splitmix64(
            reduce(
                np.minimum,
                ((chunk * self._multipliers).min(axis=0) for chunk in chunks),
            )
            + self._seeds
        )
        band_keys = (
            signature[: self.bands * self.band_rows].reshape(self.bands, -1).sum(axis=1)
        )
        flip_counts = np.bincount(
            (signature % self.sketch_bits).view(np.int64), minlength=self.sketch_bits
        )
        return band_keys.view(np.int64), np.packbits(flip_counts & 1).tobytes()

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of two sets from the Hamming distance between their sketches."""
        agreement = np.maximum(
            1 - 2 * hamming_distance / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(agreement), 0
        )

    def may_reach_threshold(
        self, sketch: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate may be a near duplicate of ``sketch``. Sketches are rows of 64-bit words."""
        return np.bitwise_count(candidates ^ sketch).sum(axis=1) <= self.most_odd_bits
