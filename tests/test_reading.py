"""Tests for the CV parsing models: components against brute force, and full models on held-out CVs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from tests.rows import collect_sorted_tuples, make_cv_file_row
from vitaweave.learning import aliases, corrections
from vitaweave.operators.skills import build_skill_vocabulary
from vitaweave.plans.texts import with_texts
from vitaweave.sources.tables import Tables


@pytest.fixture(scope="module")
def samples(spark, data_root) -> Tables:
    return with_texts(Tables(spark, str(data_root / "sf0.01")))


@pytest.fixture
def new_cv(samples, tables):
    """Return a factory for input tables containing one synthetic CV and the sample word lists."""
    return lambda text: tables(cv_files=[make_cv_file_row(1, text)]).with_tables(
        word_lists=samples["word_lists"]
    )


def test_classifies_edits_by_intended_and_typed_characters(frame):
    expected = {
        "teeam": ("", "e", "doubled"),
        "texam": ("", "x", "added"),
        "tam": ("e", "", "dropped"),
    }
    expected |= {
        "téam": ("e", "é", "replaced"),
        "taem": ("ea", "ae", "swapped"),
        "xeax": ("team", "xeax", "two slips"),
    }
    pairs = frame(
        "word string, suggestion string", *((word, "team") for word in expected)
    )
    assert {
        row[0]: row[2:] for row in collect_sorted_tuples(corrections.with_edit(pairs))
    } == expected


def test_aliases_match_as_acronyms_prefixes_or_contractions(frame):
    skills = "Machine Learning; PostgreSQL; JavaScript; Project Management; Health and Safety; A/B Testing"
    expected = {
        "ml": "machine learning",
        "postgres": "postgresql",
        "js": "javascript",
        "abt": "a/b testing",
    }
    expected |= {
        "projmgmt": "project management",
        "hs": "health and safety",
        "has": "health and safety",
    }
    non_aliases = ["lm", "machine", "postgresq", "jai", "pro", "hand"]
    vocabulary = build_skill_vocabulary(
        frame("job_postings", {"row_pos": 0, "required_skills": skills})
    )
    tokens = frame("alias string", *((token,) for token in (*expected, *non_aliases)))
    pairs = aliases.align_aliases_to_skills(
        tokens, vocabulary, frame("entry string", ("and",))
    )
    assert collect_sorted_tuples(pairs, "alias", "skill") == sorted(expected.items())
