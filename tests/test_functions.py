"""Test column functions against hand-computed values and Python references. All contact details are synthetic."""

from __future__ import annotations

import csv
import io
import re
import time
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import timestamp_at_day
from vitaweave.functions import numbers, presentation, requirements, skills, text

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def random_concatenations(rng, fragments, count=400, fragment_limit=14):
    """Generate random concatenations of ``fragments``, batched because each Spark job is slow."""
    return [
        fragments[0][:0].join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(count)
    ]


CASES = {
    text.normalize: {
        "C++ / Node.js, Société": "c node js soci t",
        None: "",
        " İK ": "i k",
    },
    text.terms: {"A bc D3 é-mail": ["bc", "d3", "mail"]},
    text.repair_unicode: {"ﬁx \uf002y a\u00adb\u200bc e\u0301²": "fix fly abc é2"},
    text.unwrap_hyphens: {
        "well-\nknown": "well-known",
        "a-\nb-\nc": "a-b-\nc",
        "é- \n\n2": "é-2",
    },
    text.strip_contacts: {
        "at a@b.c, ok": "at   ok",
        "in 2019 - 2021.": "in  .",
        "1234567": "1234567",
        "@a": "@a",
    },
    text.keep_prose_lines: {
        "SKILLS\n\nSpark\n2020\né": "Spark",
        " a \u2028b\x1cC": " a \nb",
    },
    text.word_count: {"l'école e-mail a_b": 5, "": 0},
    skills.parse_skills: {
        " A; b,,A ": ["a", "b", "a"],
        "['A', '']": ["a", ""],
        '[ "x, y" , 7, ]': ["x, y", "7"],
        r"['it\'s', 'a\\', 'b\n']": ["it's", "a\\", r"b\n"],
        "[a, b]": ["[a", "b]"],
        "[,]": ["[", "]"],
        "[]": [],
        None: [],
    },
    skills.skill_set: {"[A, b, a]": ["a", "b"], "['x', \"": ["x"]},
    skills.skill_tokens: {
        "C++, C#; .NET and Node.js. ... CI/CD": [
            "c++",
            "c#",
            ".net",
            "and",
            "node.js",
            "ci",
            "cd",
        ]
    },
    requirements.experience_range: {
        "2-5 years": {"min_years": 2, "max_years": 5},
        " 6 + YRS": {"min_years": 6, "max_years": None},
        "1year": {"min_years": 1, "max_years": 1},
        "5-2 years": None,
        "about 2 years": None,
    },
    requirements.pay: {
        "45k-55K": 50_000.0,
        "1 - 2": 1.5,
        "0-0": None,
        "9-8": None,
        "negotiable": None,
    },
    presentation.bullet_score: {"- a\n• b": 3, "- a\n • b": 5, "- a\r• b": 5, "": 5},
    presentation.date_score: {
        "2019–2020": 5,
        "2019 – 2020, 2020-2021": 3,
        "2020-2021": 1,
        "": 1,
        "٢٠١٨–\n٢٠٢٠": 5,
    },
    presentation.ats_score: {
        "<img": 0,
        "see:http://x/a.png?s": 0,
        "http://x/a.PNG": 5,
        "http://x/a.jpeg": 5,
        "http://.png": 5,
        "http://x a.png": 5,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values(evaluate, function):
    assert evaluate(function, list(CASES[function])) == list(CASES[function].values())


def test_white_space_bonus_boundaries(evaluate):
    assert evaluate(
        presentation.white_space_bonus, [None, 0.49, 0.5, 0.7, 0.71], "double"
    ) == [0, 0, 1, 1, 2]


def test_dates_are_utc_regardless_of_session_time_zone(evaluate):
    timestamps = [timestamp_at_day(25.999), timestamp_at_day(-30_000.5)]
    assert evaluate(numbers.utc_date, timestamps, "timestamp") == [
        date(2025, 1, 31),
        timestamps[1].date(),
    ]
    assert evaluate(numbers.utc_month, timestamps[:1], "timestamp") == ["2025-01"]


def test_round_tenth_matches_python_round(evaluate):
    values = [n / 100 for n in range(5, 10_000, 10)] + [
        1234.35,
        0.0,
        0.04999,
        37.25,
        37.75,
    ]
    assert evaluate(numbers.round_tenth, values, "double") == [
        round(value, 1) for value in values
    ]


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_decode_plain_text_drops_only_invalid_bytes(evaluate, rng):
    fragments = [
        bytes([byte])
        for byte in b"a\r\n\x80\xa0\xbd\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4\x90\xff"
    ]
    contents = random_concatenations(
        rng, fragments + ["\ufffd".encode(), "🚀".encode(), "\ufeff".encode()]
    )
    expected = [
        io.TextIOWrapper(io.BytesIO(content), "utf-8", errors="ignore").read()
        for content in contents
    ]
    assert evaluate(text.decode_plain_text, contents, "binary") == expected


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_repair_unicode_matches_nfkc(evaluate, rng):
    texts = random_concatenations(
        rng, list("ae\u0301\u0323\u00a0ﬃ²½Ａ𝐀㎏한\u1112\u1161\u00c5…")
    )
    assert evaluate(text.repair_unicode, texts) == [
        unicodedata.normalize("NFKC", item) for item in texts
    ]


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_strip_contacts_removes_tokens_with_interior_at_sign(evaluate, rng):
    texts = random_concatenations(rng, list("ab@@ \n\x1f\u00a0🚀"))
    expected = [
        "".join(
            " " if "@" in token[1:-1] else token for token in re.split(r"(\s)", item)
        )
        for item in texts
    ]
    assert evaluate(text.strip_contacts, texts) == expected


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_normalize_is_idempotent(evaluate, rng):
    normalized = evaluate(
        text.normalize, random_concatenations(rng, list("aZ9 \t+.éİﬁ"))
    )
    assert evaluate(text.normalize, normalized) == normalized
