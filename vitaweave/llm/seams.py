"""Find positions where a known word may have been split by inserted spaces.

A *boundary 4-gram* is the two symbols before a gap and the two after it, counting a word's start and end
markers as symbols. "id iot" has the boundary 4-gram "idio", which occurs in "idiot". Few gaps in ordinary
text match a known 4-gram, so scoring all windows across them costs little more than scoring the words alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitaweave.llm.string_kernel import END, START


@dataclass(frozen=True)
class WordBoundaries:
    """The ``known`` boundary 4-grams, packed as 32-bit integers. A window stops growing at ``longest`` letters."""

    known: tuple[int, ...] = ()
    longest: int = 0

    @classmethod
    def of(cls, words: Iterable[bytes], max_letters: int) -> WordBoundaries:
        """Collect the boundary 4-grams for every possible split of the given words."""
        padded_words = (bytes([START, *word, END]) for word in words)
        known_ngrams = {
            int.from_bytes(word[i : i + 4])
            for word in padded_words
            for i in range(len(word) - 3)
        }
        return cls(tuple(sorted(known_ngrams)), max_letters)

    def windows(
        self, letters: np.ndarray, bounds: np.ndarray, joinable_gaps: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the start and end indices of windows of two or more fragments whose gaps are all joinable and known.

        Fragment ``i`` is ``letters[bounds[i]:bounds[i + 1]]``, and gap ``i`` follows it.
        """
        if not self.known:
            return
        joins_next = np.append(joinable_gaps & self._at_gaps(letters, bounds), False)
        starts = np.flatnonzero(joins_next)
        window_size = 2
        while len(starts):
            yield np.array([starts, starts + window_size])
            starts = starts[
                joins_next[starts + window_size - 1]
                & (bounds[starts + window_size] - bounds[starts] < self.longest)
            ]
            window_size += 1

    def _at_gaps(self, letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        def is_known(ngrams: np.ndarray) -> np.ndarray:
            return pc.is_in(ngrams, pa.array(self.known, pa.int32())).to_numpy(
                zero_copy_only=False
            )

        padded = np.pad(letters, 2)
        gaps = bounds[1:-1]
        is_single_letter = np.diff(bounds) == 1
        outer_left, inner_left, inner_right, outer_right = (
            padded[i:].take(gaps).astype(np.int32) << 8 * (3 - i) for i in range(4)
        )
        inner = inner_left | inner_right
        is_match = is_known(outer_left | inner | outer_right)
        # A single-letter fragment may be the word's first or last letter, so also try the start and end markers.
        start_gaps = np.flatnonzero(is_single_letter[:-1])
        end_gaps = np.flatnonzero(is_single_letter[1:])
        is_match[start_gaps] |= is_known(
            START << 24 | inner[start_gaps] | outer_right[start_gaps]
        )
        is_match[end_gaps] |= is_known(outer_left[end_gaps] | inner[end_gaps] | END)
        return is_match
