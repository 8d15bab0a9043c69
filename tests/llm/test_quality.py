"""Tests for quality signals and the Kneser-Ney model against plain Python, and for perplexity bands on synthetic data."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    AMBIGUOUS_ID_DOCUMENTS,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    words_of,
)
from tests.rows import collect_sorted_tuples
from vitaweave.llm import copied_passages, ngrams
from vitaweave.llm.bands import PerplexityBands, with_bands
from vitaweave.llm.copied_passages import BOUNDARY_HASH
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.kneser_ney import estimate_discounts, log_perplexities
from vitaweave.llm.quality import filter_quality, evaluate_quality


def reference_quality_signals(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    num_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
    )
    return (
        *counts,
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 10 or 100 * num_repeated > 20 * len(words),
    )


def probability(
    ngram_counts: Counter, ngram: tuple, discounts: list, vocab_size: int
) -> float:
    """Compute the Kneser-Ney probability by the textbook recursion, using continuation counts for lower orders."""
    if not ngram:
        return 1 / vocab_size
    backoff_prob = probability(
        Counter(other[1:] for other in ngram_counts),
        ngram[1:],
        discounts[1:],
        vocab_size,
    )
    discount = discounts[0]
    counts = {
        other: count
        for other, count in ngram_counts.items()
        if other[:-1] == ngram[:-1]
    }
    backoff_mass = sum(discount[min(count, 3)] for count in counts.values())
    count = counts.get(ngram, 0)
    return (
        (count - discount[min(count, 3)] + backoff_mass * backoff_prob)
        / sum(counts.values())
        if counts
        else backoff_prob
    )


def extract_ngrams(text: str, order: int) -> list[tuple]:
    words = [*[BOUNDARY_HASH] * (order - 1), *text.split(), BOUNDARY_HASH]
    return [tuple(words[i : i + order]) for i in range(len(words) - order + 1)]


def count_deduplicated_ngrams(texts: list[str], order: int) -> Counter:
    seen_passages, ngram_counts = set(), Counter()
    for text in texts:
        duplicate_positions, bigrams = set(), extract_ngrams(text, 2)
        for i in range(len(bigrams) - 3):
            if (passage := tuple(bigrams[i : i + 4])) in seen_passages:
                duplicate_positions.update(range(i and i + order - 2, i + 4))
            seen_passages.add(passage)
        ngram_counts.update(
            ngram
            for i, ngram in enumerate(extract_ngrams(text, order))
            if i not in duplicate_positions
        )
    return ngram_counts


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]).tolist() == pytest.approx(
        [0, 0.5, 2 - 1.5 * 0.4, 3 - 2 * 0.5]
    )
    assert (
        estimate_discounts([3, 0, 0, 0]).tolist()
        == estimate_discounts([100, 1, 50, 1]).tolist()
        == [0, 0.5, 1, 1.5]
    )


@pytest.mark.parametrize("order, as_if_large", [(2, False), (3, True), (4, False)])
def test_perplexities_match_leave_one_out_reference(
    documents, monkeypatch, order, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(ngrams, "MOST_COMMON_GRAMS", 20)
        monkeypatch.setattr(copied_passages, "_BROADCAST_BYTES", 0)
    rows = [(n, generate_text(n % 28, 2 * n)) for n in range(32)] + [
        (32, f"{generate_text(40, 9)} " * 20),
        (33, generate_text(20, 40)),
    ]
    rows += [
        (34 + n, " ".join(random.Random(n).choices("abcde", k=40))) for n in range(6)
    ]
    ngram_counts = order_counts = count_deduplicated_ngrams(
        [text for _, text in rows], order
    )
    discounts = []
    vocabulary = {ngram[-1] for ngram in ngram_counts}
    for _ in range(order):
        discounts.append(
            estimate_discounts(
                [list(order_counts.values()).count(n) for n in (1, 2, 3, 4)]
            )
        )
        order_counts = Counter(ngram[1:] for ngram in order_counts)
    model = (discounts, len(vocabulary))
    context = extract_ngrams(rows[5][1], order)[3][:-1]
    assert sum(
        probability(ngram_counts, (*context, word), *model) for word in vocabulary
    ) == pytest.approx(1)
    surprisal = {
        ngram: -math.log10(probability(ngram_counts - Counter([ngram]), ngram, *model))
        for ngram in ngram_counts
    }
    actual_df = log_perplexities(Corpus(documents(*rows)), order, shard_bytes=1000)
    expected = [
        sum(map(surprisal.get, doc_ngrams)) / len(doc_ngrams)
        for doc_ngrams in (extract_ngrams(text, order) for _, text in rows)
    ]
    assert [value for _, value in collect_sorted_tuples(actual_df)] == pytest.approx(
        expected, abs=2e-4
    )


def test_no_collisions_with_over_a_million_distinct_words(documents):
    # Synthetic data: every word is unique, so all texts have the same perplexity.
    rows = [(n, " ".join(f"w{n}x{i}" for i in range(1000))) for n in range(1100)]
    distinct_scores = {
        value
        for _, value in collect_sorted_tuples(
            log_perplexities(Corpus(documents(*rows)))
        )
    }
    assert len(distinct_scores) == 1 and distinct_scores.pop() > math.log10(1_100_000)


def test_quality_signals_match_reference_on_edge_cases(documents):
    multiline_row = (
        3,
        "a b\n\n \na b\na b \n#1 <b> 50% & $ | *\na b\r\n\n"
        + "c d e f g " * 2
        + generate_text(3, 40),
    )
    rows = [*EDGE_CASE_DOCUMENTS, *AMBIGUOUS_ID_DOCUMENTS, multiline_row]
    actual = collect_sorted_tuples(evaluate_quality(documents(*rows)))
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *reference_quality_signals(text)) for doc_id, text in rows
    )
    assert all(row[7] is False for row in actual if row[6]) and all(
        row[7] is not None for row in actual
    )


def test_perplexity_bands_are_computed_per_language(documents):
    def make_random_text(seed: int, prefix: str, vocab_size: int) -> str:
        return " ".join(
            f"{prefix}{n}"
            for n in random.Random(seed).choices(range(vocab_size), k=250)
        )

    large_vocab_rows = [(n, make_random_text(n, "r", 600), "rich") for n in range(100)]
    small_vocab_rows = [
        (100 + n, make_random_text(n, "p", 30), None) for n in range(100)
    ]
    outliers = [
        (200, make_random_text(200, "n", 10**9), "rich"),
        (201, make_random_text(201, "p", 30), "rich"),
        (202, make_random_text(202, "r", 600)),
    ]
    docs_df = documents(
        *large_vocab_rows,
        *small_vocab_rows,
        *outliers,
        (203, "too short", "rare"),
        (204, make_random_text(204, "q", 50), "alone"),
    )
    assert collect_sorted_tuples(filter_quality(docs_df)) == collect_sorted_tuples(
        docs_df.filter("doc_id NOT BETWEEN 200 AND 203")
    )


def test_rejects_keyword_stuffing_and_keeps_duplicates(documents):
    # Synthetic data: keyword stuffing, plus exact and near duplicates of ordinary texts.
    keywords = [f"cheap{n}" for n in range(12)]
    ordinary_rows = [(n, generate_text(n, 250), "en") for n in range(300)]
    exact_duplicates = [(300 + n, generate_text(0, 250), "en") for n in range(20)]
    near_duplicates = [
        (320 + n, generate_text(1 + n, 240) + f" edited{n}", "en") for n in range(20)
    ]
    stuffed_rows = [
        (400 + n, " ".join(random.Random(n).choices(keywords, k=250)), "en")
        for n in range(30)
    ]
    rows = ordinary_rows + exact_duplicates + near_duplicates + stuffed_rows
    assert collect_sorted_tuples(
        evaluate_quality(documents(*rows)), "doc_id", "base_failed", "kept"
    ) == [(doc_id, False, doc_id < 400) for doc_id, _, _ in rows]


def test_rejects_only_gibberish_when_it_is_the_minority(documents):
    def make_gibberish(seed: int) -> str:
        # Synthetic data: words made of random letters.
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(250)
        )

    cases = [
        (100 * i + n, n < gibberish_pct, str(gibberish_pct))
        for i, gibberish_pct in enumerate((10, 30, 45))
        for n in range(100)
    ]
    rows = [
        (
            doc_id,
            make_gibberish(doc_id) if is_gibberish else generate_text(doc_id, 250),
            lang,
        )
        for doc_id, is_gibberish, lang in cases
    ]
    assert collect_sorted_tuples(
        evaluate_quality(documents(*rows)), "doc_id", "kept"
    ) == [(n, not is_gibberish) for n, is_gibberish, _ in cases]


def test_bands_match_reference_unless_overridden(frame):
    def reference_band(values: list[float], n_words: int) -> tuple[float, float]:
        buckets = sorted(math.floor(1000 * value) for value in values)
        _, low, high = min(
            (high - low, low, high)
            for low, high in zip(buckets, buckets[len(buckets) // 2 :])
        )
        inliers = [
            bucket / 1000
            for bucket in buckets
            if abs(bucket - (low + high) / 2) <= 2 * (high - low)
        ]
        median, upper_quartile = (
            inliers[math.ceil(len(inliers) * quantile) - 1] for quantile in (0.5, 0.75)
        )
        margin = (
            5
            * max(upper_quartile - median, 0.06)
            * math.sqrt(max(200 / (n_words + 1), 1))
        )
        return median - margin, median + margin

    rng = random.Random(0)
    sizes = {"=a": 1, "=b": 2, "=c": 41, "=d": 900, "": 7}
    values = {
        lang: [rng.gauss(6 if n % 3 == 2 else 3, 0.2) for n in range(size)]
        for lang, size in sizes.items()
    }
    rows = sorted(
        (lang, rng.randrange(10, 400), value)
        for lang in values
        for value in values[lang]
    )
    scores_df = frame("language string, n_words long, log_perplexity double", *rows)
    actual_df = with_bands(
        scores_df, lit(True), PerplexityBands(given={None: (0, 100)})
    )
    assert [
        row[3:]
        for row in collect_sorted_tuples(
            actual_df, *scores_df.columns, "lowest", "highest"
        )
    ] == [
        pytest.approx(reference_band(values[lang], n_words) if lang else (-math.inf, 2))
        for lang, n_words, _ in rows
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(documents, rows):
    assert collect_sorted_tuples(
        evaluate_quality(documents(*rows)), "doc_id", "kept"
    ) == [(1, False)] * len(rows)
