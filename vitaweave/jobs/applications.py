"""Jobs that score and rank applications, recommend jobs to applicants and aggregate applicant reach per skill."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from vitaweave.learning.coapplication import CoapplicationModel, application_pairs
from vitaweave.learning.common import is_held_out
from vitaweave.operators import applications, market, seniority
from vitaweave.operators.matching import SHORTLIST_LENGTH
from vitaweave.plans.applications import compute_scores_and_quality
from vitaweave.plans.matching import MatchPlan
from vitaweave.plans.texts import with_texts
from vitaweave.session import run_concurrently, materialize, create_single_row_df
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def score_applications(tables: Tables, store: Store) -> DataFrame:
    """Score each CV against the jobs it applied to. Writes ``application_scores`` and ``applications_set_aside``."""
    plan = MatchPlan(with_texts(tables))
    return store.write_all(
        application_scores=plan.application_scores(),
        applications_set_aside=applications.unscorable_applications(
            plan.resolved_applications
        ),
    )["application_scores"]


def rank_applicants(tables: Tables, store: Store) -> DataFrame:
    """Rank the applicants for each job. Writes ``applicant_rankings``."""
    scores, quality = compute_scores_and_quality(
        tables, MatchPlan.application_similarities
    )
    return store.write(
        "applicant_rankings", applications.rank_applicants(scores, quality)
    )


def weigh_seniority(tables: Tables, store: Store) -> DataFrame:
    """Weight each application's score by how well the CV's years of experience meet the job's requirement.

    Writes ``seniority_fit`` and ``level_years``, the fallback values for postings that state no requirement.
    """
    plan = MatchPlan(with_texts(tables))
    scores, cv_years, level_years = run_concurrently(
        tables.spark,
        plan.application_similarities,
        lambda: materialize(plan.cv_years()),
        lambda: store.write("level_years", seniority.level_years(plan.postings)),
    )
    scored_applications = scores.join(plan.resolved_applications, ["cv_id", "job_id"])
    required_years = seniority.needed_years(plan.postings, level_years)
    return store.write(
        "seniority_fit",
        seniority.seniority_fit(scored_applications, cv_years, required_years),
    )


def suggest_jobs(
    tables: Tables, store: Store, k: int = SHORTLIST_LENGTH, hold_out: bool = False
) -> DataFrame:
    """Recommend ``k`` additional jobs to each applicant using collaborative filtering on applications.

    Writes ``job_suggestions`` and the model's ``related_jobs`` and ``popular_jobs``. With ``hold_out``,
    every fifth application is excluded from training, and ``suggestion_hits`` counts how many of those
    are recommended by the model and by a popularity baseline.
    """
    tables.require("applications", "cv_files", "job_postings")
    pairs = materialize(
        application_pairs(
            tables["applications"], tables["cv_files"], tables["job_postings"]
        )
    )
    is_test = is_held_out("application_id") & hold_out
    train_pairs = pairs.filter(~is_test).select("cv_id", "job_id")
    model = CoapplicationModel(
        **store.write_all(**vars(CoapplicationModel.fit(train_pairs)))
    )
    suggestions = store.write("job_suggestions", model.suggest(train_pairs, k))
    if hold_out:
        baseline = replace(model, related_jobs=model.related_jobs.limit(0)).suggest(
            train_pairs, k
        )
        count_tasks = (
            df.join(pairs.filter(is_test), ["cv_id", "job_id"]).count
            for df in (suggestions, baseline)
        )
        hits, baseline_hits = run_concurrently(tables.spark, *count_tasks)
        store.write(
            "suggestion_hits",
            create_single_row_df(
                tables.spark, hits=hits, popularity_hits=baseline_hits
            ),
        )
    return suggestions


def summarise_skill_reach(tables: Tables, store: Store) -> DataFrame:
    """Build monthly applicant sketches per skill, mergeable over any period. Writes ``skill_reach_sketches``."""
    tables.require("applications", "job_postings")
    sketches = market.monthly_reach_sketches(
        tables["applications"], tables["job_postings"]
    )
    return store.write("skill_reach_sketches", sketches)
