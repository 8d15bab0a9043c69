"""Test filtering out rows with no matching join key before a shuffle."""

from __future__ import annotations

import random

from tests.rows import collect_sorted_tuples
from tests.work import measured
from vitaweave.learning import grammar
from vitaweave.operators import sieve


def test_prefilter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 50).selectExpr("int(id) AS id")
    matches = set(collect_sorted_tuples(keys_df))
    filtered_rows = collect_sorted_tuples(
        sieve.prefilter_by_keys(df, keys_df.union(keys_df), "id")
    )
    assert matches <= set(filtered_rows) and len(filtered_rows) < 410
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 4)
    assert matches <= set(
        collect_sorted_tuples(sieve.prefilter_by_keys(df, keys_df, "id"))
    )
    assert (
        collect_sorted_tuples(sieve.prefilter_by_keys(df, keys_df.limit(0), "id")) == []
    )


def test_rule_induction_shuffles_texts_but_not_windows(spark, frame, many_partitions):
    rng = random.Random(1)
    # Synthetic texts: one repeated word followed by random words.
    texts = [
        "so so " + " ".join(f"w{rng.getrandbits(24):x}" for _ in range(2_000))
        for _ in range(10)
    ]
    windows = grammar.extract_window_patterns(
        frame("cv_id long, clean_text string", *enumerate(texts))
    )
    base_schema = (
        "cv_id long, issue_no int, rule_id string, issue_type string, message string"
    )
    issues = (
        (cv_id, 0, "TWICE", "duplication", "Doubled.", 0, 5) for cv_id in range(10)
    )
    with measured(spark) as metrics:
        rules = grammar.induce_rules(
            windows,
            frame(f"{base_schema}, error_offset int, error_length int", *issues),
        )
        assert collect_sorted_tuples(rules, "rule_id", "pattern", "right_cvs") == [
            ("TWICE", "so so", 10)
        ]
    assert 0 < metrics.shuffled_bytes < 4 * sum(map(len, texts))
