"""Tests for spaced-seed decontamination, checked against a brute-force comparison of all window pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    AMBIGUOUS_ID_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_clashing_columns,
)
from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.llm import decontamination
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.decontamination import (
    SpacedSeeds,
    detect_contamination,
    decontaminate,
    find_overlaps,
    find_short_items,
)

QUESTION_PREFIX = "which of the following statements is true about"


@pytest.fixture(scope="module")
def benchmark_of(frame):
    return lambda *items: with_clashing_columns(
        frame("item_id long, text string", *items)
    )


def substitute_words(text: str, positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def brute_force_overlaps(rows, items) -> list[tuple]:
    overlaps = []
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows):
        for start in range(len(words) - 12):
            distance, item_id = min(
                (
                    sum(
                        a != b
                        for a, b in zip(
                            words[start : start + 13], item_words[item_start:]
                        )
                    ),
                    item_id,
                )
                for item_id, item_words in (
                    (item_id, text.split()) for item_id, text in items
                )
                for item_start in range(len(item_words) - 12)
            )
            overlaps += [(doc_id, start, start + 13, item_id, distance)] * (
                distance <= 2
            )
    return overlaps


def test_overlaps_match_brute_force(documents, benchmark_of, many_partitions):
    rng = random.Random(0)
    items = [(n, generate_text(900 + n, 13 + 6 * n)) for n in range(5)]
    passages = (
        substitute_words(items[n % 5][1], rng.sample(range(30), n % 9))
        for n in range(80)
    )
    rows = [
        (
            n,
            f"{generate_text(n, n % 4 * 7)} {passage} {generate_text(200 + n, n % 3 * 9)}",
        )
        for n, passage in enumerate(passages)
    ]
    expected = brute_force_overlaps(rows, items)
    assert (
        collect_sorted_tuples(find_overlaps(documents(*rows), benchmark_of(*items)))
        == expected
    )
    assert 40 < len({row[0] for row in expected}) < 80


def test_overlaps_and_item_ids_match_brute_force_with_skewed_seeds(
    documents, benchmark_of
):
    def make_question(seed: int) -> str:
        return " ".join([QUESTION_PREFIX, *random.Random(seed).choices("abcde", k=7)])

    items = [(n, make_question(n)) for n in range(40)]
    rows = [
        (
            n,
            f"{generate_text(n, n % 3)} {substitute_words(make_question(30 + n), range(n % 8, 15, 7)[: n % 3])}",
        )
        for n in range(90)
    ]
    expected = brute_force_overlaps(rows, items)
    assert (
        collect_sorted_tuples(find_overlaps(documents(*rows), benchmark_of(*items)))
        == expected
    )
    assert {row[-1] for row in expected} == {0, 1, 2} and len(
        {row[0] for row in expected}
    ) < 80


def test_shared_prefix_alone_produces_no_candidate_pairs(documents, benchmark_of):
    def make_question_row(word_prefix: str, row_id: int) -> tuple[int, str]:
        return row_id, " ".join(
            [QUESTION_PREFIX, *(f"{word_prefix}{row_id}w{i}" for i in range(12))]
        )

    docs = documents(
        *(make_question_row("d", n) for n in range(1, 1000)), make_question_row("i", 0)
    )
    benchmark = benchmark_of(*(make_question_row("i", n) for n in range(1000)))
    candidates = collect_sorted_tuples(
        decontamination.candidate_windows(Corpus(docs), benchmark, SpacedSeeds()),
        "key",
        "item_id",
    )
    assert set(candidates) == {(0, 0)} and len(candidates) < 1000


def test_short_items_are_reported_but_drop_documents_only_when_configured(
    documents, benchmark_of
):
    docs = documents(
        (1, f"The {generate_text(1, 20)}"),
        (2, f"the {generate_text(2, 20)}"),
        (3, generate_text(3, 20)),
    )
    benchmark = benchmark_of((1, "The."), (2, generate_text(2, 7)))
    assert collect_sorted_tuples(
        detect_contamination(docs, benchmark), "doc_id", "width"
    ) == [(1, 1), (2, 7), (3, None)]
    assert collect_sorted_tuples(decontaminate(docs, benchmark), "doc_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_tuples(
        decontaminate(docs, benchmark, least_words=1), "doc_id"
    ) == [(3,)]


def test_matches_with_two_substitutions_but_not_three(documents, benchmark_of):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, substitute_words(generate_text(0, 13), positions))
        for n, positions in enumerate(substitutions)
    ]
    result_df = detect_contamination(
        documents(*rows), benchmark_of((4, generate_text(0, 13)))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "contaminated") == [
        (n, len(positions) == 2) for n, positions in enumerate(substitutions)
    ]
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", physical_plan(result_df)
    )


def test_ignores_case_and_punctuation_and_compares_short_items_in_full(
    documents, benchmark_of
):
    nine_words = generate_text(1, 9)
    six_words = generate_text(2, 6)
    rows = [
        (1, "So: " + nine_words.upper().replace(" ", ",\n")),
        (2, substitute_words(nine_words, [8])),
        (3, six_words),
        (4, nine_words[:-3]),
    ]
    overlaps_df = find_overlaps(
        documents(*rows), benchmark_of((8, nine_words), (7, nine_words), (9, six_words))
    )
    assert collect_sorted_tuples(overlaps_df) == [
        (1, 1, 10, 7, 0),
        (2, 0, 9, 7, 1),
        (3, 0, 6, 9, 0),
    ]


def test_finds_items_of_every_length_and_lists_short_items(documents, benchmark_of):
    items = {
        width: " ".join(f"i{width}w{i}" for i in range(width)) for width in range(13)
    }
    cases = [
        (width, positions)
        for width in range(1, 13)
        for n in range(3)
        for positions in combinations(range(width), n)
    ]
    rows = [
        (n, f"{generate_text(n, 15)} {substitute_words(items[width], positions)}")
        for n, (width, positions) in enumerate(cases)
    ]
    expected = [
        (n, 15, 15 + width, width, len(positions))
        for n, (width, positions) in enumerate(cases)
        if len(positions) <= (width >= 7)
    ]
    benchmark = benchmark_of(*items.items())
    assert collect_sorted_tuples(find_overlaps(documents(*rows), benchmark)) == expected
    assert collect_sorted_tuples(find_short_items(benchmark)) == [
        (width, width) for width in range(7)
    ]


def test_edge_case_rows(documents, benchmark_of):
    last_words = " ".join(EDGE_CASE_DOCUMENTS[9][1].split()[-15:])
    benchmark = benchmark_of(
        (1, None),
        (2, ""),
        (None, generate_text(1, 20)),
        (3, last_words),
        (3, last_words),
    )
    docs = documents(*EDGE_CASE_DOCUMENTS, *AMBIGUOUS_ID_DOCUMENTS)
    result_df = detect_contamination(docs, benchmark)
    assert result_df.count() == docs.count()
    contaminated_rows = collect_sorted_tuples(
        result_df.filter("contaminated"), "doc_id", "item_id"
    )
    assert contaminated_rows == [(None, None), (1, None), (1, None), (10_063, 3)]
    clean_rows = [
        row
        for row in collect_sorted_tuples(docs)
        if row[1] not in (generate_text(1, 40), EDGE_CASE_DOCUMENTS[9][1])
    ]
    assert collect_sorted_tuples(decontaminate(docs, benchmark)) == clean_rows


def test_empty_tables(documents, benchmark_of):
    assert (
        collect_sorted_tuples(
            detect_contamination(documents(), benchmark_of((1, generate_text(1, 20))))
        )
        == []
    )
    result_df = detect_contamination(
        documents((1, generate_text(1, 20))), benchmark_of()
    )
    assert collect_sorted_tuples(result_df) == [
        (1, False, 0, None, None, None, None, None)
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("#######",))
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(short_masks=("####",))
    SpacedSeeds(substitutions=3, masks=("#####", "##-###", "###-##", "#-#--###"))
