"""Build one feedback report per upload from quality scoring and matching results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitaweave.operators.presentation import advice_for_weakest_dimension
from vitaweave.operators.quality import Weights, overall_scores
from vitaweave.plans.matching import MatchPlan
from vitaweave.plans.quality import QUALITY_INPUTS, QualityPlan
from vitaweave.session import run_concurrently, materialize
from vitaweave.sources.tables import Tables


def feedback_reports(tables: Tables, weights: Weights = Weights()) -> DataFrame:
    """Return each upload's quality score, missing sections, error count, advice, top job and missing skills."""
    plan = QualityPlan(tables.require(*QUALITY_INPUTS, "job_postings", "advice"))
    structure_scores = plan.structure_scores()
    language_scores, presentation_scores, top_jobs = run_concurrently(
        tables.spark,
        lambda: materialize(plan.language_scores()),
        lambda: materialize(plan.presentation_scores()),
        lambda: _get_top_job_per_cv(MatchPlan(plan.tables)),
    )
    advice = advice_for_weakest_dimension(presentation_scores, tables["advice"])
    detail_dfs = (
        structure_scores.select("cv_id", "missing_sections"),
        language_scores.select("cv_id", "error_count"),
        advice.selectExpr("cv_id", "dimension AS weakest_dimension", "advice_text"),
        top_jobs,
    )
    reports = overall_scores(
        plan.texts, structure_scores, language_scores, presentation_scores, weights
    ).select("cv_id", "overall")
    for detail_df in detail_dfs:
        reports = reports.join(detail_df, "cv_id", "left")
    return reports


def _get_top_job_per_cv(plan: MatchPlan) -> DataFrame:
    return plan.with_skill_overlap(plan.known_shortlists(k=1)).selectExpr(
        "cv_id",
        "row_pos AS best_row_pos",
        "title AS best_title",
        "score AS best_score",
        "missing AS missing_skills",
    )
