"""Tests for near-duplicate grouping, using a brute-force pairwise comparison as the reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    AMBIGUOUS_ID_DOCUMENTS,
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    words_of,
)
from tests.rows import collect_sorted_tuples
from tests.work import measured
from vitaweave.llm.minhash import MinHash, Similarity
from vitaweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from vitaweave.session import session_settings


def brute_force_near_duplicates(rows, width: int) -> list[tuple]:
    words = {doc_id: words_of(text, fold_case=True) for doc_id, text in rows}
    shingles = {
        n: {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for n, w in words.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (overlap := len(shingles[a] & shingles[b])) and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in sorted(shingles)
    ]


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width, tile", [(2, 7), (5, 512)])
def test_groups_match_brute_force(spark, documents, many_partitions, width, tile):
    rng = random.Random(width)
    texts = [
        edited(generate_text(n % 3, 150), n % (24 // width), rng) for n in range(120)
    ]
    for base_text in (texts[11], generate_text(9, 150)):
        texts += [base_text := edited(base_text, 12 // width, rng) for _ in range(25)]
    texts += [
        *(generate_text(100 + n, 3 * n) for n in range(30)),
        "Ab",
        "aB",
        "É",
        "é",
        "a\tb",
        " A B",
        "a b a",
        "b a b",
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_DOCUMENTS]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        actual = collect_sorted_tuples(
            near_duplicate_groups(documents(*rows), Similarity(width), tile=tile)
        )
    assert actual == brute_force_near_duplicates(rows, width)


def make_templated_document(doc_id: int, num_extra_words: int) -> tuple[int, str]:
    return (
        doc_id,
        f"{' '.join(f't{i}' for i in range(200))} {generate_text(doc_id, num_extra_words)}",
    )


@pytest.mark.parametrize("width", [2, 5])
def test_finds_all_near_duplicates_among_templated_documents(documents, width):
    rows = [make_templated_document(n, 24 + n % 23) for n in range(150)]
    rows += [
        (200 + n, f"{make_templated_document(10 + 23 * n, 34)[1]} and more")
        for n in range(6)
    ]
    expected = brute_force_near_duplicates(rows, width)
    assert (
        collect_sorted_tuples(
            near_duplicate_groups(documents(*rows), Similarity(width), tile=16)
        )
        == expected
    )
    assert 100 < sum(is_kept for *_, is_kept in expected) < 140


def test_comparison_count_is_linear_for_templated_documents(spark, documents):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingSimilarity(Similarity):
        def holds(self, shared, sizes, other_size):
            comparisons.add(len(shared))
            return super().holds(shared, sizes, other_size)

    docs_df = documents(*(make_templated_document(n, 34) for n in range(2000)))
    tile_size = 16
    assert (
        near_duplicate_groups(docs_df, CountingSimilarity(), tile=tile_size)
        .filter("kept")
        .count()
        == 2000
    )
    assert 0 < comparisons.value < 2000 * 2 * tile_size


def test_threshold_is_inclusive_and_dedup_preserves_columns(documents):
    def make_numbered_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        (2, make_numbered_text("a", 104), "en"),
        (1, make_numbered_text("a", 84), "de"),
        (3, make_numbered_text("b", 104), None),
    ]
    rows.append((4, make_numbered_text("b", 83), None))
    assert collect_sorted_tuples(drop_near_duplicates(documents(*rows))) == [
        (*row, *CLASHING_COLUMNS) for row in rows[1:]
    ]


def test_deduplicates_identical_rows_and_orders_null_ids_last(documents):
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(*AMBIGUOUS_ID_DOCUMENTS))
    )
    assert actual == [
        (None, 0, None, True),
        (None, 36, 1, False),
        (1, 36, 1, False),
        (1, 36, 1, True),
        (1, 46, 1, True),
    ]


def test_empty_input_returns_no_rows(documents):
    assert collect_sorted_tuples(near_duplicate_groups(documents())) == []


@pytest.mark.parametrize(
    "union, shared, error", [(1000, 950, 0.012), (1000, 800, 0.024), (5, 4, 0.024)]
)
def test_odd_sketches_estimate_high_jaccard_similarity_accurately(union, shared, error):
    minhash = MinHash(0.8)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(300):
        shingles = rng.integers(2**64, size=union, dtype=np.uint64)
        (bands, sketch), (other_bands, other_sketch) = minhash.sketch(
            shingles
        ), minhash.sketch(shingles[:shared])
        hamming_distance = (
            int.from_bytes(sketch) ^ int.from_bytes(other_sketch)
        ).bit_count()
        assert (
            bands == other_bands
        ).any() and hamming_distance <= minhash.most_odd_bits
        estimates.append(minhash.estimate(np.array(hamming_distance)))
    assert (
        np.mean(estimates) == pytest.approx(shared / union, abs=0.005)
        and np.std(estimates) < error
    )


def test_rejects_threshold_too_low_for_sample_count():
    with pytest.raises(ValueError, match="samples"):
        MinHash(0.4)


def test_unique_texts_are_not_shuffled_when_broadcast_joins_are_disabled(
    spark, frame, many_partitions
):
    rng = random.Random(9)
    # Use synthetic texts of long random words so that compression cannot hide the shuffle size.
    texts = [" ".join(rng.randbytes(200).hex() for _ in range(100)) for _ in range(100)]
    docs_df = frame(
        "doc_id long, text string", *enumerate([*texts, f"{texts[0]} more"])
    )
    with measured(spark) as metrics:
        assert collect_sorted_tuples(
            near_duplicate_groups(docs_df).filter("NOT kept"), "doc_id", "component_id"
        ) == [(100, 0)]
    assert 0 < metrics.shuffled_bytes < sum(map(len, texts)) / 4
