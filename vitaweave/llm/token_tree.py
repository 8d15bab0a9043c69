"""Lower levels of a hierarchical softmax (Morin and Bengio, 2005), which predict a token within its class.

Each class has a Huffman tree over its tokens, so frequent tokens need few binary decisions. Every
internal node (fork) has a learned vector whose dot product with the hidden state is added to the prior
log-odds of its branches, taken from corpus counts. The token probabilities within a class therefore
sum to 1 for any weights.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from vitaweave.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class TokenTree:
    """Flattened Huffman paths. The path to token ``t`` is the steps from ``offsets[t]`` to ``offsets[t + 1]``.

    For each step, ``forks`` holds the internal node, ``signs`` the branch taken, and ``priors`` the
    count-based log-odds of that branch.
    """

    offsets: np.ndarray
    forks: np.ndarray
    signs: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(cls, token_class: np.ndarray, counts: np.ndarray) -> TokenTree:
        """Build one Huffman tree per class. ``counts`` must be positive. A single-token class has no internal node."""
        vocab_size, paths, merges = len(counts), {}, []
        for class_tokens in (
            np.flatnonzero(token_class == class_id)
            for class_id in np.unique(token_class)
        ):
            heap = sorted(zip(counts[class_tokens].tolist(), class_tokens.tolist()))
            while len(heap) > 1:
                (left_count, left), (right_count, right) = heapq.heappop(
                    heap
                ), heapq.heappop(heap)
                heapq.heappush(
                    heap, (left_count + right_count, vocab_size + len(merges))
                )
                merges.append((left, right, math.log(right_count / left_count)))
            paths[heap[0][1]] = ()
        for fork, (left, right, _) in reversed(list(enumerate(merges))):
            parent_path = paths.pop(vocab_size + fork)
            paths[left], paths[right] = (*parent_path, 2 * fork), (
                *parent_path,
                2 * fork + 1,
            )
        branches = np.array(
            [branch for token in range(vocab_size) for branch in paths[token]], np.int32
        )
        forks = branches >> 1
        signs = (2 * (branches & 1) - 1).astype(np.int8)
        priors = (
            np.array([log_odds for *_, log_odds in merges], np.float32)[forks] * signs
        )
        return cls(
            lengths_to_offsets(
                np.array([len(paths[token]) for token in range(vocab_size)])
            ),
            forks,
            signs,
            priors,
        )

    @property
    def fork_count(self) -> int:
        return int(self.forks.max(initial=-1)) + 1

    def restricted(self, used_tokens: np.ndarray) -> tuple[TokenTree, np.ndarray]:
        """Return a reindexed tree with only the paths of ``used_tokens``, and the original ids of its forks."""
        depths = np.diff(self.offsets)[used_tokens]
        steps = concat_ranges(self.offsets[:-1][used_tokens], depths)
        original_fork_ids, forks = np.unique(self.forks[steps], return_inverse=True)
        return (
            TokenTree(
                lengths_to_offsets(depths), forks, self.signs[steps], self.priors[steps]
            ),
            original_fork_ids,
        )


class TreePaths:
    """Forward and backward pass over the paths of a batch of target tokens, with one column of ``states`` each.

    Predictions are sorted by descending path depth, and steps are laid out level by level. Each level
    then covers a prefix of the predictions, so states and their gradients can be accessed by slicing,
    which is much faster than fancy indexing.
    """

    def __init__(
        self,
        tree: TokenTree,
        tokens: np.ndarray,
        states: np.ndarray,
        fork_vectors: np.ndarray,
    ):
        starts = _gather(tree.offsets, tokens)
        depths = (_gather(tree.offsets[1:], tokens) - starts).astype(np.uint8)
        self._order = np.argsort(~depths, kind="stable")
        self._places = np.empty_like(self._order)
        self._places[self._order] = np.arange(len(tokens))
        self._widths = (len(tokens) - np.bincount(depths).cumsum()).tolist()

        starts = _gather(starts, self._order)
        steps = np.concatenate(
            [starts[:width] + level for level, width in enumerate(self._widths)]
        )
        self._forks = _gather(tree.forks, steps).astype(np.intp, copy=False)
        self._signs = _gather(tree.signs, steps)
        self._vectors, self._states = _gather(
            fork_vectors, self._forks, axis=0
        ).T.copy(), self._per_step(states)
        self._log_odds = np.einsum(
            "fs,fs->s", self._vectors, self._states
        ) * self._signs + _gather(tree.priors, steps)

    def log10_probabilities(self) -> np.ndarray:
        """Return the log10 probability of each target token within its class."""
        losses = np.log1p(np.exp(-np.abs(self._log_odds))) - np.minimum(
            self._log_odds, 0
        )
        return self._per_prediction(losses) / -math.log(10)

    def gradients(
        self, sample_weights: np.ndarray, fork_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the weighted cross-entropy with respect to the fork vectors and the states."""
        d_logits = (
            (np.tanh(self._log_odds / 2) - 1)
            * self._signs
            * self._per_step(sample_weights / 2)
        )
        d_vectors = np.zeros((len(self._states), fork_count), d_logits.dtype)
        for d_feature, state in zip(d_vectors, self._states):
            np.add.at(d_feature, self._forks, d_logits * state)
        return d_vectors.T.copy(), self._per_prediction(self._vectors * d_logits)

    def _per_step(self, values: np.ndarray) -> np.ndarray:
        ordered = _gather(values, self._order)
        return np.concatenate([ordered[..., :width] for width in self._widths], axis=-1)

    def _per_prediction(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros((*values.shape[:-1], len(self._order)), values.dtype)
        for width, end in zip(self._widths, accumulate(self._widths)):
            sums[..., :width] += values[..., end - width : end]
        return _gather(sums, self._places)


def _gather(values: np.ndarray, indices: np.ndarray, axis: int = -1) -> np.ndarray:
    """Gather values at indices known to be in range. Clipping takes half the time of bounds checking."""
    return values.take(indices, axis, mode="clip")
