"""Tests for collaborative filtering, seniority weighting, alerts, and reuse of stored shortlists."""

from __future__ import annotations

import numpy as np
import pytest

from tests.rows import collect_sorted_tuples, make_cv_file_row
from vitaweave.jobs.applications import suggest_jobs
from vitaweave.jobs.matching import match_cvs, report_matches
from vitaweave.learning import coapplication
from vitaweave.learning.coapplication import POPULARITY_WEIGHT, CoapplicationModel
from vitaweave.plans.matching import MatchPlan
from vitaweave.sources.tables import Tables

PAIRS_SCHEMA = "cv_id long, job_id long"


def test_affinities_match_three_step_random_walk(frame):
    applied = (
        np.random.default_rng(1).random((30, 12)) < np.linspace(0.05, 0.9, 30)[:, None]
    )
    applied[:, 0] = True
    cv_to_job = applied / applied.sum(axis=1, keepdims=True)
    job_to_cv = (applied / applied.sum(axis=0)).T
    affinity = (
        cv_to_job @ job_to_cv @ cv_to_job
        + POPULARITY_WEIGHT * applied.sum(axis=0) / applied.sum()
    )
    pairs = frame(PAIRS_SCHEMA, *np.argwhere(applied).tolist())
    suggestions = collect_sorted_tuples(CoapplicationModel.fit(pairs).suggest(pairs, 5))
    for cv_id, _, job_id, score in suggestions:
        assert not applied[cv_id, job_id] and score == pytest.approx(
            affinity[cv_id, job_id], abs=1e-7
        )
    expected_scores = [
        score
        for cv_id in range(30)
        for score in sorted(affinity[cv_id, ~applied[cv_id]], reverse=True)[:5]
    ]
    assert [row[3] for row in suggestions] == pytest.approx(expected_scores, abs=1e-7)


def test_cv_with_many_applications_avoids_quadratic_pair_explosion(frame, monkeypatch):
    monkeypatch.setattr(coapplication, "APPLICATIONS_PER_WALKER", 10)
    related_jobs = CoapplicationModel.fit(
        frame(PAIRS_SCHEMA, *((1, job_id) for job_id in range(1_000))), related=1_000
    ).related_jobs
    assert 5_000 < related_jobs.count() < 15_000


def test_suggestions_beat_popularity_baseline_on_held_out_applications(
    spark, data_root, store
):
    suggestions = suggest_jobs(
        Tables(spark, str(data_root / "sf0.1")), store, hold_out=True
    )
    ((hits, popularity_hits),) = collect_sorted_tuples(store.read("suggestion_hits"))
    assert hits > 1.5 * popularity_hits
    assert collect_sorted_tuples(
        suggestions.groupBy("cv_id").count().select("count").distinct()
    ) == [(5,)]


def test_senior_posting_without_years_penalizes_junior_cv_only_when_enabled(
    tables, store
):
    postings = [
        {
            "row_pos": 0,
            "title": "other",
            "experience": "7+ years",
            "profile_level": "Senior",
        },
        {"row_pos": 1, "title": "python sql docker"},
        {"row_pos": 2, "title": "python sql", "profile_level": " SENIOR"},
    ]
    inputs = tables(
        job_postings=postings, cv_files=[make_cv_file_row(1, "python sql, 1 year")]
    )
    assert collect_sorted_tuples(report_matches(inputs, store, k=1), "row_pos") == [
        (2,)
    ]
    weighted_matches = report_matches(inputs, store, k=2, by_seniority=True)
    assert collect_sorted_tuples(
        weighted_matches, "match_rank", "row_pos", "factor"
    ) == [(1, 1, 1.0), (2, 2, 0.25)]


def test_stored_shortlists_are_backfilled_or_rejected_when_stale(tables, store):
    postings = [
        {"row_pos": row_pos, "title": title}
        for row_pos, title in enumerate(["python sql", "java", "sql"])
    ]
    match_cvs(
        tables(
            job_postings=postings,
            cv_files=[make_cv_file_row(1, "sql"), make_cv_file_row(9, "gone")],
        ),
        store,
        k=1,
    )
    current_inputs = tables(
        job_postings=postings,
        cv_files=[make_cv_file_row(1, "sql"), make_cv_file_row(2, "java")],
    ).with_folder(store.folder)
    plan = MatchPlan(current_inputs)
    for k in (1, 2):
        assert collect_sorted_tuples(plan.known_shortlists(k)) == collect_sorted_tuples(
            plan.shortlists(k)
        )
    with pytest.raises(ValueError, match="other postings"):
        MatchPlan(
            current_inputs.with_tables(
                job_postings=current_inputs["job_postings"].limit(2)
            )
        ).known_shortlists()
