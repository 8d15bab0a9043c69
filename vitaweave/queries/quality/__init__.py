"""Queries for overall CV quality scores and the reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs import quality as jobs
from vitaweave.operators import quality
from vitaweave.plans.quality import QualityPlan
from vitaweave.plans.versions import compute_revision_changes
from vitaweave.queries.runs import split_by_sequence
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's structure, language and presentation scores and their weighted sum."""
    return jobs.score_quality(Tables(spark, data_dir), Store.scratch(spark))


def component_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score components that fell back to 0 for each upload, with the failure reason."""
    plan = QualityPlan(Tables(spark, data_dir))
    return quality.failure_reasons(plan.overall_scores(), plan.texts)


def quality_score_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each upload using only the built-in detectors, without an external parser, tagger or checker."""
    store = Store.scratch(spark)
    scores = jobs.score_quality_from_text(Tables(spark, data_dir), store)
    with_error_counts = scores.join(
        store.read("language_scores").select("cv_id", "error_count"), "cv_id", "left"
    )
    return with_error_counts.select(
        "cv_id",
        "structure_score",
        "error_count",
        "language_score",
        "presentation_score",
        "overall",
    )


def cv_standalone_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each upload from the CV alone, and flag whether it could be spell-checked."""
    return jobs.review_cvs(Tables(spark, data_dir), Store.scratch(spark))


def quality_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads' scores in two batches and return the current score for each file path."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    for batch in split_by_sequence(tables["cv_files"], "cv_id"):
        jobs.update_quality_store(tables.with_tables(cv_files=batch), store)
    return store.read("current_quality")


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quality scores by upload month and file type, with subtotals and a grand total."""
    plan = QualityPlan(Tables(spark, data_dir))
    return quality.monthly_rollup(
        plan.overall_scores(), plan.tables["cv_files"], plan.texts
    )


def quality_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's score and rank, overall and within its account, under three weighting schemes."""
    plan = QualityPlan(Tables(spark, data_dir))
    return quality.weight_sweep(plan.overall_scores(), plan.tables["cv_files"])


def quality_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each re-uploaded file's score improved between consecutive versions."""
    plan = QualityPlan(Tables(spark, data_dir))
    return quality.revision_history(plan.overall_scores(), plan.tables["cv_files"])


def cv_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills, sections and errors that each re-upload added or removed."""
    return compute_revision_changes(Tables(spark, data_dir))


def cv_feedback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one report per upload with its quality score, what to fix first, top job match and skill gaps."""
    return jobs.write_feedback(Tables(spark, data_dir), Store.scratch(spark))
