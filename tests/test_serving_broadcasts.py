"""Test that serving uploads from an index never collects the full dictionary or per-posting rows on the driver."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.operators import personal
from vitaweave.operators.matching import best_postings_for_experience
from vitaweave.operators.personal import PostingIndex
from vitaweave.session import materialize, stage

POSTINGS = {"row_pos": 0, "title": "zz " * 10, "experience": "3 years"}, {
    "row_pos": 1,
    "title": "aa " * 4,
}


@pytest.fixture
def index(frame, monkeypatch) -> PostingIndex:
    """Build an index with a staged dictionary in which ``zz`` is common and ``aa`` is rare."""
    monkeypatch.setattr(personal, "BROADCAST_TERMS", 1)
    base_index = PostingIndex.build(
        frame("job_postings", *POSTINGS), frame("entry string"), size=1
    )
    return replace(
        base_index,
        dictionary=replace(
            base_index.dictionary, entries=stage(base_index.dictionary.entries)
        ),
    )


def test_long_cvs_use_sort_merge_join_with_dictionary(frame, index):
    models = index.fit(frame("cv_id long, text string", (1, "aa " * 6), (2, "zz")))
    assert "SortMergeJoin [term#" in physical_plan(models)
    assert collect_sorted_tuples(
        index.vocabularies(models), "cv_id", "term", "cv_count"
    ) == [(1, "aa", 6), (2, "zz", 1)]


def test_rare_term_lookup_does_not_broadcast_dictionary(frame, index):
    packed = index.dictionary.pack(
        frame("key long, term string, term_count long", (1, "aa", 2), (1, "zz", 3)),
        "key",
    )
    assert "BroadcastExchange" not in physical_plan(packed)
    assert collect_sorted_tuples(packed) == [(1, [1, 2], [3, 2])]


def test_exact_search_does_not_broadcast_required_years(frame, index):
    models = materialize(index.fit(frame("cv_id long, text string", (1, "zz"))))
    cv_years = frame("cv_id long, years double", (1, 1.0))
    required_years = frame("row_pos long, min_years int", (0, 3), (1, None))
    result = best_postings_for_experience(
        models, index.vectors, cv_years, required_years, 1
    )
    assert "BroadcastHashJoin [row_pos#" not in physical_plan(result)
    assert collect_sorted_tuples(result, "row_pos", "score") == [
        (0, pytest.approx(0.5))
    ]
