"""Queries for application scores, rankings and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs import applications as jobs
from vitaweave.operators import applications, assignment
from vitaweave.plans.applications import compute_scores_and_quality
from vitaweave.plans.matching import MatchPlan
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def application_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each application by text similarity and coverage of the required skills."""
    return jobs.score_applications(Tables(spark, data_dir), Store.scratch(spark))


def seniority_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each application's score by the CV's experience against the job's stated or level-typical years."""
    return jobs.weigh_seniority(Tables(spark, data_dir), Store.scratch(spark))


def applicant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each job's applicants by similarity and include their CV quality scores."""
    return jobs.rank_applicants(Tables(spark, data_dir), Store.scratch(spark))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each job's applicant scores, for setting shortlisting thresholds."""
    return applications.score_quantiles(
        MatchPlan(Tables(spark, data_dir)).application_similarities()
    )


def stable_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign interview slots by stable matching, with at most one per CV and five per job."""
    return assignment.stable_assignment(
        MatchPlan(Tables(spark, data_dir)).application_similarities()
    )


def match_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of similarity, skill coverage and CV quality against recruiter decisions."""
    scores, quality = compute_scores_and_quality(Tables(spark, data_dir))
    return applications.auc_by_measure(
        scores.join(quality, "cv_id"), ["score", "skill_share", "overall"]
    )
