"""A causal self-attention language model in NumPy: forward pass, backpropagation and single-shard training.

Token and position embeddings feed one attention head with a residual connection. With a single head, the
key and output projections are absorbed into the ``query`` and ``value`` matrices. The output layer is a
hierarchical softmax (Goodman, 2001): the network predicts the next token's class, then the token itself
through a decision at each internal node of that class's tree. The token probabilities therefore sum to 1.

Arrays are laid out as (feature, position, window), which keeps NumPy's inner loops long. Attention is
computed for a whole batch of windows at once, and only for the entries that the causal mask allows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from vitaweave.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from vitaweave.llm.token_tree import TreePaths, TokenTree

BATCH_WINDOWS = 1024

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class AttentionConfig:
    """Model dimensions. The defaults are small enough to train on every token of a corpus on CPUs.

    A sliding ``window`` of tokens advances by ``stride`` and scores only its last ``stride`` predictions,
    so each token is scored once, with more than ``window - stride`` tokens of context.
    """

    width: int = 8
    window: int = 12
    stride: int = 8
    classes: int = 16

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must be from 1 to the window's length.")

    def unmasked_keys(self) -> list[tuple[int, slice]]:
        """Return the causal mask by row: each query position and the key positions it attends to."""
        return [
            (query, np.s_[: self.window - self.stride + query + 1])
            for query in range(self.stride)
        ]

    def unmasked_queries(self) -> list[tuple[int, slice]]:
        """Return the causal mask by column: each key position and the query positions that attend to it."""
        return [
            (key, np.s_[max(key - self.window + self.stride, 0) :])
            for key in range(self.window)
        ]


class TokenWindows:
    """Sliding windows over the token ids of a set of texts. ``end_id`` terminates each text and pads both ends."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, end_id: int, config: AttentionConfig
    ):
        lengths = np.diff(offsets)
        left_padding = config.window - config.stride + 1
        windows_per_text = lengths // config.stride + 1
        padded_offsets = lengths_to_offsets(
            left_padding + windows_per_text * config.stride
        )
        self._sizes = config
        self._stream = np.full(padded_offsets[-1], end_id, ids.dtype)
        self._stream[concat_ranges(padded_offsets[:-1] + left_padding, lengths)] = ids
        window_offsets = concat_ranges(0, windows_per_text) * config.stride
        self._starts = np.repeat(padded_offsets[:-1], windows_per_text) + window_offsets
        self._tokens_left = np.repeat(lengths + 1, windows_per_text) - window_offsets
        self.bounds = lengths_to_offsets(windows_per_text)
        self.count = len(window_offsets)

    def batch(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected window's tokens plus the next token, and a mask of the non-padding targets."""
        tokens = self._stream.take(
            self._starts[indices] + np.arange(self._sizes.window + 1)[:, None]
        )
        return (
            tokens.astype(np.intp),
            np.arange(self._sizes.stride)[:, None] < self._tokens_left[indices],
        )


@dataclass(frozen=True)
class AttentionModel:
    """The model weights, the token-to-class mapping and the per-class hierarchical softmax trees."""

    sizes: AttentionConfig
    weights: Weights
    token_class: np.ndarray
    tree: TokenTree
    end_id: int

    @classmethod
    def untrained(
        cls,
        config: AttentionConfig,
        vocabulary: list[bytes],
        counts: np.ndarray,
        end_id: int,
    ) -> AttentionModel:
        """Initialize a model whose predictions approximate the unigram token frequencies.

        Classes are lexicographic ranges of equal frequency, since context best predicts a token's prefix.
        """
        order = sorted(range(len(vocabulary)), key=vocabulary.__getitem__)
        smoothed_counts = counts + 0.01
        token_class = np.empty(len(vocabulary), np.intp)
        token_class[order] = (
            (np.cumsum(smoothed_counts[order]) - smoothed_counts[order] / 2)
            / smoothed_counts.sum()
            * config.classes
        )
        token_class = np.unique(token_class, return_inverse=True)[1]
        class_counts = np.bincount(token_class, smoothed_counts)
        rng = np.random.default_rng(0)
        tree = TokenTree.of(token_class, smoothed_counts)
        weights = {
            "embedding": rng.normal(0, 0.1, (len(vocabulary), config.width)),
            "position": rng.normal(0, 0.3, (config.width, config.window, 1)),
            "query": rng.normal(0, 1 / config.width, (config.width, config.width)),
            "value": rng.normal(
                0, 1 / math.sqrt(config.width), (config.width, config.width)
            ),
            "output": rng.normal(0, 0.1, (len(class_counts), config.width)),
            "bias": np.log(class_counts / class_counts.sum())[:, None],
            "forks": rng.normal(0, 0.1, (tree.fork_count, config.width)),
        }
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        return cls(config, weights, token_class, tree, end_id)

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        windows = TokenWindows(ids, offsets, self.end_id, self.sizes)
        window_log_probs = np.empty(windows.count)
        for batch_slice in (
            np.s_[start : start + BATCH_WINDOWS]
            for start in range(0, windows.count, BATCH_WINDOWS)
        ):
            tokens, target_mask = windows.batch(batch_slice)
            *_, hidden, class_probs = self._forward(tokens)
            class_log_probs = np.log10(
                np.maximum(class_probs.ravel()[self._target_cells(tokens)], 1e-38)
            )
            token_log_probs = (
                class_log_probs + self._decisions(tokens, hidden).log10_probabilities()
            )
            window_log_probs[batch_slice] = (
                token_log_probs.reshape(target_mask.shape) * target_mask
            ).sum(axis=0)
        return segment_sums(window_log_probs, windows.bounds)

    def learn(
        self, ids: np.ndarray, offsets: np.ndarray, rate: float, seed: int
    ) -> np.ndarray:
        """Train a copy of the model for one epoch with Adam and return the weight deltas as a flat vector.

        Only the tokens and tree nodes used by the texts are trained. The learning rate decays linearly to 0.
        """
        used_tokens = np.bincount(ids, minlength=len(self.token_class)) > 0
        used_tokens[self.end_id] = True
        local_id_map = (np.cumsum(used_tokens) - 1).astype(ids.dtype)
        tree, used_nodes = self.tree.restricted(used_tokens)
        active_rows = dict.fromkeys(self.weights, np.s_[:]) | {
            "embedding": used_tokens,
            "forks": used_nodes,
        }
        weights = {
            name: values[active_rows[name]].copy()
            for name, values in self.weights.items()
        }
        local_model = replace(
            self, weights=weights, token_class=self.token_class[used_tokens], tree=tree
        )
        windows = TokenWindows(
            local_id_map.take(ids), offsets, local_id_map[self.end_id], self.sizes
        )

        num_steps = math.ceil(windows.count / BATCH_WINDOWS)
        first_moment = dict.fromkeys(weights, 0)
        second_moment = dict.fromkeys(weights, 0)
        for step, batch_indices in enumerate(
            np.array_split(
                np.random.default_rng(seed).permutation(windows.count), num_steps
            )
        ):
            step_size = (
                rate
                * (1 - step / num_steps)
                * math.sqrt(1 - 0.99 ** (step + 1))
                / (1 - 0.8 ** (step + 1))
            )
            for name, gradient in local_model.gradients(
                *windows.batch(batch_indices)
            ).items():
                first_moment[name] = 0.8 * first_moment[name] + 0.2 * gradient
                second_moment[name] = (
                    0.99 * second_moment[name] + 0.01 * gradient * gradient
                )
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-6)
                )

        deltas = {name: np.zeros_like(values) for name, values in self.weights.items()}
        for name, delta in deltas.items():
            delta[active_rows[name]] = (
                weights[name] - self.weights[name][active_rows[name]]
            )
        return np.concatenate([delta.ravel() for delta in deltas.values()])

    def changed_by(self, flat_deltas: np.ndarray) -> AttentionModel:
        """Return a new model with the weight deltas applied, given in the format that :meth:`learn` returns."""
        deltas = np.split(
            flat_deltas.astype(np.float32),
            np.cumsum([values.size for values in self.weights.values()]),
        )
        updated_weights = {
            name: values + delta.reshape(values.shape)
            for (name, values), delta in zip(self.weights.items(), deltas)
        }
        return replace(self, weights=updated_weights)

    def gradients(self, tokens: np.ndarray, target_mask: np.ndarray) -> Weights:
        """Compute the gradients of a batch's mean cross-entropy loss. ``d_x`` is the derivative with respect to ``x``."""
        inputs, queries, attention, context, hidden, d_logits = self._forward(tokens)
        query_positions = np.s_[:, -self.sizes.stride :]
        d_logits.ravel()[self._target_cells(tokens)] -= 1
        loss_weights = target_mask.ravel().astype(d_logits.dtype) / int(
            target_mask.sum()
        )
        d_logits *= loss_weights
        d_forks, d_hidden_from_tree = self._decisions(tokens, hidden).gradients(
            loss_weights, len(self.weights["forks"])
        )
        d_hidden = (self.weights["output"].T @ d_logits + d_hidden_from_tree).reshape(
            hidden.shape
        )
        d_context = _project(self.weights["value"].T, d_hidden)
        d_scores = np.empty_like(attention)
        d_queries = np.empty_like(queries)
        d_inputs = np.empty_like(inputs)
        for query, keys in self.sizes.unmasked_keys():
            d_attention = np.einsum("fw,fkw->kw", d_context[:, query], inputs[:, keys])
            d_attention -= np.einsum("fw,fw->w", d_context[:, query], context[:, query])
            np.multiply(d_attention, attention[query, keys], out=d_scores[query, keys])
            d_queries[:, query] = np.einsum(
                "kw,fkw->fw", d_scores[query, keys], inputs[:, keys]
            )
        for key, query_slice in self.sizes.unmasked_queries():
            d_value = np.einsum(
                "qw,fqw->fw", attention[query_slice, key], d_context[:, query_slice]
            )
            np.add(
                d_value,
                np.einsum(
                    "qw,fqw->fw", d_scores[query_slice, key], queries[:, query_slice]
                ),
                out=d_inputs[:, key],
            )
        d_inputs[query_positions] += d_hidden + _project(
            self.weights["query"].T, d_queries
        )
        d_embedding = np.zeros_like(self.weights["embedding"])
        for d_embedding_col, d_feature in zip(d_embedding.T, d_inputs):
            np.add.at(d_embedding_col, tokens[:-1].ravel(), d_feature.ravel())
        return {
            "embedding": d_embedding,
            "position": d_inputs.sum(axis=2, keepdims=True),
            "query": _flatten_to_2d(d_queries)
            @ _flatten_to_2d(inputs[query_positions]).T,
            "value": _flatten_to_2d(d_hidden) @ _flatten_to_2d(context).T,
            "output": d_logits @ _flatten_to_2d(hidden).T,
            "bias": d_logits.sum(axis=1, keepdims=True),
            "forks": d_forks,
        }

    def _decisions(self, tokens: np.ndarray, hidden: np.ndarray) -> TreePaths:
        return TreePaths(
            self.tree,
            tokens[-self.sizes.stride :].ravel(),
            _flatten_to_2d(hidden),
            self.weights["forks"],
        )

    def _forward(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return all activations, ending with the class probabilities for each prediction."""
        window = self.sizes.window
        stride = self.sizes.stride
        inputs = np.moveaxis(
            self.weights["embedding"].take(tokens[:-1], axis=0, mode="clip"), 2, 0
        ).copy()
        inputs += self.weights["position"]
        queries = _project(self.weights["query"], inputs[:, -stride:])
        attention = np.empty((stride, window, tokens.shape[1]), inputs.dtype)
        context = np.empty_like(queries)
        for query, keys in self.sizes.unmasked_keys():
            _softmax(
                np.einsum("fw,fkw->kw", queries[:, query], inputs[:, keys]),
                out=attention[query, keys],
            )
            context[:, query] = np.einsum(
                "kw,fkw->fw", attention[query, keys], inputs[:, keys]
            )
        hidden = _project(self.weights["value"], context)
        hidden += inputs[:, -stride:]
        logits = self.weights["output"] @ _flatten_to_2d(hidden)
        logits += self.weights["bias"]
        return inputs, queries, attention, context, hidden, _softmax(logits, out=logits)

    def _target_cells(self, tokens: np.ndarray) -> np.ndarray:
        """Return the index of each prediction's target class in the flattened class probabilities."""
        target_classes = self.token_class[tokens[-self.sizes.stride :]].ravel()
        return target_classes * len(target_classes) + np.arange(len(target_classes))


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(len(values), -1)


def _project(matrix: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (matrix @ _flatten_to_2d(values)).reshape(values.shape)


def _softmax(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    values -= values.max(axis=0)
    np.exp(values, out=values)
    return np.multiply(values, 1 / values.sum(axis=0), out=out)
