"""Tests for table-driven phrase rules, compared with brute-force regex matching, and for the grammar checker."""

from __future__ import annotations

import random
import re

from tests.odd_rows import write_tables_with_edge_cases
from tests.oracle import Oracle
from tests.rows import physical_plan, collect_sorted_tuples, make_cv_file_row
from vitaweave.jobs.quality import check_grammar, proofread_cvs
from vitaweave.operators.phrase_rules import phrase_issues
from vitaweave.queries.language import grammar_check
from vitaweave.sources.schemas import PHRASE_RULES_DDL, validate_table_schema


def test_phrase_issues_match_per_rule_regex(frame, many_partitions):
    rng = random.Random(0)
    words = ["a", "A", "bé", "Bé", "l'a", "cc"]
    langs = ["en", "fr", None]
    separators = [" ", " ", " ", " ", "  ", "\n", ", ", " 🚀 "]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n)).strip()
        for n in range(60)
    ]
    rules = [
        (
            rng.choice(langs),
            f"R{n}",
            None,
            None,
            " ".join(rng.choices(words, k=1 + n % 3)),
            None,
            lookahead,
        )
        for n, lookahead in enumerate(rng.choices([None, "b|c"], k=50))
    ]
    expected = [
        (cv_id, rule_id, match.start(), match[1])
        for cv_id, text in enumerate(texts)
        for lang, rule_id, _, _, phrase, _, lookahead in rules
        for suffix_pattern in [f" (?:{lookahead})" if lookahead else r"(?![\w'])"]
        for match in re.finditer(rf"(?i)(?<![\w'])(?=({phrase}){suffix_pattern})", text)
        if lang in (None, langs[cv_id % 3])
    ]
    clean_cvs = frame("cv_id long, clean_text string", *enumerate(texts), (60, None))
    languages = frame(
        "cv_id long, lang string", *((cv_id, langs[cv_id % 3]) for cv_id in range(61))
    )
    result = phrase_issues(
        clean_cvs,
        languages,
        frame(PHRASE_RULES_DDL, *rules, rules[0], (), {"phrase": " "}),
    )
    assert (
        collect_sorted_tuples(result, "cv_id", "rule_id", "error_offset", "snippet")
        == sorted(expected)
        and len(expected) > 1000
    )
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", physical_plan(result))


def test_rule_replacements_appear_in_grammar_check_and_proofreading(
    tables, frame, store
):
    lexicon = [("lexicon_en", word) for word in "responsible of the team idea".split()]
    rules = frame(
        PHRASE_RULES_DDL,
        ("en", "OWN", "grammar", "Reword.", "Responsible  of", ["leading", "running"]),
    )
    inputs = tables(
        cv_files=[
            make_cv_file_row(1, "Responsible of the taem, a idea"),
            make_cv_file_row(2, None),
        ],
        word_lists=lexicon,
    )
    assert collect_sorted_tuples(
        check_grammar(inputs, store),
        "issue_no",
        "rule_id",
        "error_offset",
        "replacements",
    ) == [
        (0, "PREPOSITION", 0, ["Responsible for"]),
        (1, "SPELLING", 19, ["team", "the"]),
        (2, "ARTICLE_FORM", 25, ["an"]),
    ]
    assert collect_sorted_tuples(store.read("unchecked_spelling")) == [
        (2, "unreadable")
    ]
    report = proofread_cvs(inputs.with_tables(phrase_rules=rules), store)
    assert (
        dict(collect_sorted_tuples(report, "rule_id", "suggestions"))["OWN"]
        == "Leading, Running"
    )


def test_grammar_check_covers_all_spelling_and_rule_issues(spark, data_root, tmp_path):
    folder = write_tables_with_edge_cases(data_root / "sf0.001", tmp_path)
    issues = grammar_check(spark, folder)
    oracle = Oracle(folder)
    validate_table_schema(issues, "cv_issues")
    oracle_issues = oracle.rows("spelling_issues") + oracle.rows("rule_issues")
    expected = {(row["cv_id"], row["error_offset"]) for row in oracle_issues}
    assert (
        set(collect_sorted_tuples(issues, "cv_id", "error_offset")) >= expected != set()
    )
