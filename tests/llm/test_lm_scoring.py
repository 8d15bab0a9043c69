"""Tests for the attention model against a token-by-token reference, and for scoring held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    AMBIGUOUS_ID_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    words_of,
)
from tests.rows import collect_sorted_tuples
from vitaweave.llm.arrays import lengths_to_offsets
from vitaweave.llm.attention import AttentionConfig, AttentionModel, TokenWindows
from vitaweave.llm.lm_scoring import TrainingSchedule, score_documents
from vitaweave.llm.token_tree import TreePaths, TokenTree

END_TOKEN_ID = 9


def untrained(config: AttentionConfig) -> AttentionModel:
    return AttentionModel.untrained(
        config, [bytes([n]) for n in range(10)], np.arange(20, 30), END_TOKEN_ID
    )


@pytest.fixture(scope="module")
def model() -> AttentionModel:
    base_model = untrained(AttentionConfig(width=3, window=5, stride=3, classes=4))
    rng = np.random.default_rng(1)
    return replace(
        base_model,
        weights={
            name: rng.normal(size=values.shape)
            for name, values in base_model.weights.items()
        },
    )


def within_class_probabilities(
    model: AttentionModel, hidden: np.ndarray
) -> list[float]:
    tree = model.tree
    branch_probabilities = 1 / (
        1
        + np.exp(
            -tree.priors - tree.signs * (model.weights["forks"] @ hidden)[tree.forks]
        )
    )
    return [
        branch_probabilities[start:end].prod() for start, end in pairwise(tree.offsets)
    ]


def reference_text_score(model: AttentionModel, ids: list[int]) -> float:
    weights = model.weights
    padded_ids = [END_TOKEN_ID] * 3 + ids + [END_TOKEN_ID]
    total = 0
    for i, token in enumerate([*ids, END_TOKEN_ID]):
        context = padded_ids[i - i % 3 : i + 3]
        inputs = (
            weights["embedding"][context].T + weights["position"][:, : len(context), 0]
        )
        attention = np.exp(weights["query"] @ inputs[:, -1] @ inputs)
        hidden = inputs[:, -1] + weights["value"] @ inputs @ attention / attention.sum()
        class_scores = np.exp(weights["output"] @ hidden + weights["bias"][:, 0])
        probabilities = (
            class_scores[model.token_class]
            / class_scores.sum()
            * within_class_probabilities(model, hidden)
        )
        assert probabilities.sum() == pytest.approx(1)
        total += math.log10(probabilities[token])
    return total


def test_windows_score_each_token_once_using_only_preceding_tokens(model):
    sequences = [
        random.Random(n).choices(range(9), k=n) for n in (0, 1, 2, 3, 5, 6, 20, 4000)
    ]
    scores = model.score(
        np.array(sum(sequences, [])),
        lengths_to_offsets(np.array(list(map(len, sequences)))),
    )
    assert scores.tolist() == pytest.approx(
        [reference_text_score(model, ids) for ids in sequences]
    )


def test_gradients_match_finite_differences(model):
    ids = np.random.default_rng(2).integers(9, size=17)
    offsets = np.array([0, 4, 17])
    gradients = model.gradients(
        *TokenWindows(ids, offsets, END_TOKEN_ID, model.sizes).batch(np.s_[:])
    )
    flat_gradients = np.concatenate([gradients[name].ravel() for name in model.weights])

    def compute_loss(delta: np.ndarray) -> float:
        return -model.changed_by(delta).score(ids, offsets).sum() * math.log(10) / 19

    numerical_gradients = [
        (compute_loss(step) - compute_loss(-step)) / 2e-5
        for step in np.eye(len(flat_gradients)) * 1e-5
    ]
    assert flat_gradients.tolist() == pytest.approx(numerical_gradients, abs=1e-5)


def test_untrained_tree_matches_token_frequencies_and_gives_frequent_tokens_short_paths():
    tree = TokenTree.of(
        np.array([0, 0, 0, 0, 1, 2, 2]), np.array([1.0, 8, 2, 5, 7, 3, 3])
    )
    paths = TreePaths(
        tree, np.arange(7), np.ones((2, 7)), np.zeros((tree.fork_count, 2))
    )
    assert 10 ** paths.log10_probabilities() == pytest.approx(
        [1 / 16, 8 / 16, 2 / 16, 5 / 16, 1, 0.5, 0.5]
    )
    assert np.diff(tree.offsets).tolist() == [3, 1, 3, 2, 0, 1, 1]


# With a single class, only the tree predicts the token, so training takes longer to converge.
@pytest.mark.parametrize(
    ("classes", "passes", "rate"), [(40, 6, 0.03), (1, 18, TrainingSchedule.rate)]
)
def test_attention_learns_dependencies_beyond_previous_token(classes, passes, rate):
    def make_sequences(seed: int) -> tuple[np.ndarray, np.ndarray]:
        first_tokens = np.random.default_rng(seed).integers(8, size=40_000)
        return (
            np.column_stack(
                [first_tokens, 0 * first_tokens + 8, 0 * first_tokens + 8, first_tokens]
            ).ravel(),
            np.arange(40_001) * 4,
        )

    lm = untrained(AttentionConfig(width=16, window=8, stride=6, classes=classes))
    for seed in range(passes):
        lm = lm.changed_by(lm.learn(*make_sequences(seed), rate=rate, seed=seed))
    assert lm.score(*make_sequences(99)).mean() > -1.02 * math.log10(8)


def test_unigram_scores_of_edge_case_documents(documents):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *AMBIGUOUS_ID_DOCUMENTS,
        *((n, generate_text(n, n).title()) for n in range(2, 30)),
    ]
    held_out_flags = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    doc_tokens = [[*words_of(text, fold_case=True), None] for _, text in rows]
    train_counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out_flags)
        if not is_held_out
        for token in tokens
    )
    expected = Counter()
    for (doc_id, _), is_held_out, tokens in zip(rows, held_out_flags, doc_tokens):
        base_score = math.fsum(
            math.log10(
                (train_counts[token] + 0.5)
                / (train_counts.total() + (len(train_counts) + 1) / 2)
            )
            for token in tokens
        )
        expected[
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
            round(base_score, 3),
        ] += 1
    actual = collect_sorted_tuples(
        score_documents(
            documents(*rows), col("doc_id") % 3 == 0, schedule=TrainingSchedule(turns=1)
        )
    )
    assert Counter((*row[:5], round(row[5], 3)) for row in actual) == expected
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_held_out_texts_are_scored_by_word_order_and_excluded_from_training(documents):
    def make_counting_text(start: int, step: int) -> str:
        return " ".join(
            "one two three four five six seven".split()[(start + step * n) % 7]
            for n in range(400)
        )

    def score_held_out(*held_out_texts: str) -> list[float]:
        docs = documents(
            *((n, make_counting_text(n, 1)) for n in range(1500)),
            *enumerate(held_out_texts, -len(held_out_texts)),
        )
        scores_df = score_documents(
            docs, col("doc_id") < 0, schedule=TrainingSchedule(turns=2)
        )
        return collect_sorted_tuples(
            scores_df.filter("held_out"), "doc_id", "score", "base_score"
        )

    (_, backward_score, _), (_, forward_score, base_score) = score_held_out(
        make_counting_text(0, -1), make_counting_text(3, 1)
    )
    assert backward_score < base_score < forward_score / 0.2
    assert score_held_out(generate_text(0, 900), "", make_counting_text(3, 1))[-1][
        1
    ] == pytest.approx(forward_score, rel=1e-4)


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_empty_training_set(documents, rows):
    scores_df = score_documents(
        documents(*rows), lit(True), schedule=TrainingSchedule(turns=1)
    )
    expected = (
        1,
        True,
        3,
        0,
        0,
        pytest.approx(0, abs=1e-8),
        pytest.approx(-3 * math.log10(50_258), rel=0.05),
        3,
    )
    assert collect_sorted_tuples(scores_df) == [expected] * len(rows)
