"""Test the string kernel against a brute-force reference and the toxicity classifier on held-out texts."""

from __future__ import annotations

import math
import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    AMBIGUOUS_ID_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_clashing_columns,
)
from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.llm.arrays import lengths_to_offsets
from vitaweave.llm.seams import WordBoundaries
from vitaweave.llm.string_kernel import SubsequenceKernel
from vitaweave.llm.toxicity import Sentences, ToxicityModel, TrainingConfig

# These insults and the sentences around them are synthetic test data.
INSULTS = ["dunderhead", "nitwit", "numbskull", "халтурщик"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_word(seed: int, length: int, word: str) -> str:
    words = generate_text(seed, length).split()
    words.insert(random.Random(seed).randrange(length), word)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(documents, frame) -> ToxicityModel:
    sentences = [
        (n, generate_text_with_word(n, 12, INSULTS[n % 4] if n < 80 else ""))
        for n in range(400)
    ]
    labels_df = frame(
        LABELS_SCHEMA,
        *((n, int(n < 80)) for n in range(400)),
        (0, 0),
        (90, None),
        (None, 1),
        (999, 1),
    )
    return ToxicityModel.fit(
        documents(*sentences, (5, None), (None, "x")), with_clashing_columns(labels_df)
    )


def reference_kernel(left_word: str, right_word: str, decay: float) -> float:
    def compute_features(word: str) -> Counter:
        weights, padded = Counter(), f"«{word}»"
        for indices in combinations(range(len(padded)), 3):
            weights["".join(padded[i] for i in indices)] += decay ** (
                indices[2] - indices[0] + 1
            )
        return weights

    left = compute_features(left_word)
    right = compute_features(right_word)
    return (
        sum(left[feature] * right[feature] for feature in left)
        / math.hypot(*left.values())
        / math.hypot(*right.values())
    )


def test_kernel_matches_brute_force_subsequence_sum():
    words = ["a", "cat", "cart", "banana", "aaaaaaa", "abracadabracadab"]
    kernel = SubsequenceKernel(decay=0.6)
    expected = [[reference_kernel(a, b, 0.6) for b in words] for a in words]
    assert kernel.products(
        pa.array(words), kernel.embed(pa.array(words))
    ) == pytest.approx(np.array(expected), abs=1e-5)


def test_tokenization_emits_single_words_joined_letters_and_long_word_chunks():
    sentences = Sentences(
        pa.array(["Ça va? n-o x y", "", "z\nabcdefghijklmnopqrstuvwxyz"])
    )
    actual = sorted(
        zip(
            sentences.text.tolist(),
            sentences.sentence.tolist(),
            sentences.distinct.take(sentences.word).to_pylist(),
        )
    )
    assert actual == [
        *((0, 1, word) for word in (b"ca", b"va")),
        *((0, 2, word) for word in (b"n", b"noxy", b"o", b"x", b"y")),
        (2, 3, b"z"),
        *(
            (2, 4, word)
            for word in (b"abcdefghijklmnop", b"ijklmnopqrstuvwx", b"qrstuvwxyz")
        ),
    ]


def test_detects_obfuscated_insults_in_held_out_texts(model, documents):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nítwït",
        "nittwit",
        "dunderxhead",
        "numbsk*ll",
        "numb5kull",
    ]
    words = [*INSULTS, *obfuscated, "xxdunderheads", "халтуурщик", *[""] * 100]
    predictions_df = model.classify(
        documents(
            *(
                (n, generate_text_with_word(1000 + n, 300, word))
                for n, word in enumerate(words)
            )
        )
    )
    assert [
        (words[n], predicted)
        for n, _, predicted in collect_sorted_tuples(predictions_df)
    ] == [(word, int(word != "")) for word in words]


def test_windows_span_only_token_boundaries_with_known_ngrams():
    rng = random.Random(3)
    known_words = ["^abcab$", "^ccba$"]
    tokens = ["".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(3000)]
    text = "".join(tokens)
    offsets = lengths_to_offsets(np.array(list(map(len, tokens))))
    joinable_gaps = np.arange(len(tokens) - 1) % 50 > 0

    def can_merge(gap: int) -> bool:
        offset = offsets[gap + 1]
        left_bigrams = (text[offset - 2 : offset], f"^{tokens[gap]}"[-2:])
        right_bigrams = (text[offset : offset + 2], f"{tokens[gap + 1]}$"[:2])
        ngrams = [
            left + right
            for left in left_bigrams
            for right in right_bigrams
            if len(left + right) == 4
        ]
        return joinable_gaps[gap] and any(
            ngram in word for ngram in ngrams for word in known_words
        )

    expected = [
        (start, end)
        for start in range(len(tokens))
        for end in range(start + 2, min(start + 7, len(tokens) + 1))
        if offsets[end - 1] - offsets[start] < 5
        and all(map(can_merge, range(start, end - 1)))
    ]
    actual = WordBoundaries.of([b"abcab", b"ccba"], 5).windows(
        np.frombuffer(text.encode(), np.uint8), offsets, joinable_gaps
    )
    assert (
        sorted(map(tuple, np.hstack(list(actual)).T.tolist())) == expected
        and len(expected) > 100
    )


def test_detects_split_and_padded_insults_but_not_across_sentences(model, documents):
    def detection_rate(words: list[str]) -> float:
        predictions_df = model.classify(
            documents(
                *(
                    (n, generate_text_with_word(2000 + n, 30, word))
                    for n, word in enumerate(words)
                )
            )
        )
        return np.mean(collect_sorted_tuples(predictions_df, "predicted"))

    rng = random.Random(4)
    three_way_splits = [
        (word[:a], word[a:b], word[b:])
        for word in INSULTS
        for a, b in combinations(range(1, len(word)), 2)
    ]
    assert (
        detection_rate(
            [f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))]
        )
        == 1
    )
    assert detection_rate([" ".join(parts) for parts in three_way_splits]) == 1
    assert (
        detection_rate(
            [
                rng.choice(string.ascii_lowercase).join(parts)
                for parts in three_way_splits
            ]
        )
        >= 0.9
    )
    assert (
        b"nitwit"
        not in Sentences(
            pa.array(["nit. wit nit\nwit nit", "wit"]), model.seams
        ).distinct.to_pylist()
    )


def test_score_is_sigmoid_of_max_window_margin(model, documents):
    classifier = model.machine
    windows_by_text = {
        "so nit wit": ["so", "nit", "wit", "nitwit"],
        "Kind words": ["kind", "words"],
    }

    def compute_margin(word: str) -> float:
        kernel_values = [
            reference_kernel(word, landmark.decode(), classifier.kernel.decay)
            for landmark in classifier.landmarks.to_pylist()
        ]
        return classifier.coefficients @ kernel_values + classifier.bias

    expected = [
        1 / (1 + math.exp(-4 * max(map(compute_margin, words))))
        for words in windows_by_text.values()
    ]
    assert [
        row[1]
        for row in collect_sorted_tuples(
            model.classify(documents(*enumerate(windows_by_text)))
        )
    ] == pytest.approx(expected, rel=1e-3)


def test_edge_case_documents(model, documents, frame):
    non_toxic_rows = [*EDGE_CASE_DOCUMENTS, *AMBIGUOUS_ID_DOCUMENTS]
    docs_df = documents(*non_toxic_rows, (2, generate_text(7001, 40_000) + " nitwit"))
    scores = collect_sorted_tuples(model.classify(docs_df))
    assert len(scores) == len(non_toxic_rows) + 1 and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert [doc_id for doc_id, score, _ in scores if score == 0] == [
        None,
        10_000,
        10_007,
        10_014,
    ]
    assert collect_sorted_tuples(model.drop_toxic(docs_df)) == collect_sorted_tuples(
        documents(*non_toxic_rows)
    )
    empty_df = model.classify(frame("doc_id long, text string"))
    assert collect_sorted_tuples(empty_df) == [] and "Exchange" not in physical_plan(
        empty_df
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 1)]])
def test_predicts_non_toxic_when_training_data_has_no_toxic_words(
    documents, frame, labels
):
    docs_df = documents((1, generate_text(1, 50)), (2, None), (3, "nitwit"))
    model = ToxicityModel.fit(
        docs_df, frame(LABELS_SCHEMA, *labels), TrainingConfig(passes=1)
    )
    assert collect_sorted_tuples(model.classify(docs_df), "predicted") == [(0,)] * 3
