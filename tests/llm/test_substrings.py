"""Tests for suffix-tree substring deduplication, using a brute-force sliding-window scan as the reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    AMBIGUOUS_ID_DOCUMENTS,
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    words_of,
)
from tests.rows import collect_sorted_tuples
from vitaweave.llm.arrays import TokenizedBlock
from vitaweave.llm.substrings import cut_repeats, remove_repeats, repeated_spans
from vitaweave.llm.suffix_trees import FrequentPrefixes, Subtrees


def brute_force_substring_dedup(rows, width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in sorted(rows)):
        removed = set()
        for i in range(len(words) - width + 1):
            if (window := tuple(words[i : i + width])) in seen:
                removed.update(range(i, i + width))
            seen.add(window)
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return result


def test_small_suffix_tree_matches_hand_computed_values():
    tree = Subtrees(
        np.array([[2, 1, 1], [1, 2, 3], [1, 2, 4], [1, 2, 3], [1, 5, 5]], np.int32)
    )
    assert tree.leaves.tolist() == [1, 3, 2, 4, 0] and tree.branch_depths.tolist() == [
        3,
        2,
        1,
        0,
    ]
    assert [bounds.tolist() for bounds in tree.internal_nodes(2)] == [[0], [3]]
    assert tree.repeating(2).tolist() == [False, False, True, True, False]
    assert tree.repeating(3).tolist() == [False, False, False, True, False]


@pytest.mark.parametrize("width, group_words", [(20, 8000), (3, 4000), (1, 1 << 20)])
def test_dedup_matches_brute_force(documents, many_partitions, width, group_words):
    rng = random.Random(width)
    passages = [generate_text(500 + n, 17 + 3 * n).split() for n in range(8)]

    def make_text(n: int) -> str:
        words = [
            word
            for _ in range(n % 4)
            for word in [f"u{rng.random()}", *rng.choice(passages)[n % 3 :]]
        ]
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    rows = [
        *((n * 37 % 151, make_text(n)) for n in range(150)),
        *EDGE_CASE_DOCUMENTS,
        (200, "a b " * 40),
        (201, "b a " * 15),
    ]
    actual = collect_sorted_tuples(cut_repeats(documents(*rows), width, group_words))
    assert [
        (*row[:3], words_of(row[3])) for row in actual
    ] == brute_force_substring_dedup(rows, width)


def test_frequent_prefixes_are_extended_until_groups_are_balanced(frame):
    text = " ".join(f"of the w{n}" for n in range(10_000))
    prefixes = FrequentPrefixes.count(
        frame("text string", (text,)), depth=20, group_words=20 * 1000
    )
    block = TokenizedBlock(pa.array([text]))
    group_sizes = np.bincount(prefixes.group_of(block.hashes(), block.windows(20)[1]))
    assert prefixes.frequent.sum(axis=1).tolist() == [2, 1, 0, 0, 0, 0]
    assert len(group_sizes) == 30 and group_sizes.max() < 1200


def test_long_duplicate_text_yields_single_span(documents):
    docs_df = documents(
        (1, generate_text(1, 40_000)), (2, f"new {generate_text(1, 40_000)} end")
    )
    assert collect_sorted_tuples(repeated_spans(docs_df)) == [(2, 1, 40_001)]


def test_overlapping_and_adjacent_repeats_merge_into_maximal_spans(documents):
    docs_df = documents(
        (1, "a b c d e f"), (2, "x a b c d e y b c d a b c"), (3, "a b x")
    )
    assert collect_sorted_tuples(repeated_spans(docs_df, min_words=3)) == [
        (2, 1, 6),
        (2, 7, 13),
    ]


def test_preserves_other_text_and_columns_and_drops_fully_duplicated_documents(
    documents,
):
    docs_df = documents(
        (1, "a b c", "en"),
        (2, " é\n\na  b\tc \nz\n", "fr"),
        (3, "a\nb c "),
        (4, None),
        (5, ""),
    )
    expected = [
        (1, "a b c", "en"),
        (2, " é\n\nz\n", "fr"),
        (4, None, None),
        (5, "", None),
    ]
    assert collect_sorted_tuples(remove_repeats(docs_df, min_words=3)) == [
        (*row, *CLASHING_COLUMNS) for row in expected
    ]


def test_deduplicates_identical_rows_and_orders_null_ids_last(documents):
    actual = collect_sorted_tuples(
        cut_repeats(documents(*AMBIGUOUS_ID_DOCUMENTS)),
        "doc_id",
        "n_words",
        "n_removed",
    )
    assert actual == [(None, 0, 0), (None, 40, 40), (1, 40, 0), (1, 40, 40), (1, 50, 0)]


def test_empty_input_returns_no_rows(documents):
    assert collect_sorted_tuples(cut_repeats(documents())) == []
