"""Compute application scores together with the applicants' CV quality scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from vitaweave.plans.matching import MatchPlan
from vitaweave.plans.quality import QUALITY_INPUTS, QualityPlan
from vitaweave.plans.texts import with_texts
from vitaweave.session import run_concurrently, materialize
from vitaweave.sources.tables import Tables


def compute_scores_and_quality(
    tables: Tables,
    score_fn: Callable[[MatchPlan], DataFrame] = MatchPlan.application_scores,
) -> list[DataFrame]:
    """Compute application scores and quality scores for all uploads concurrently, sharing one text extraction."""
    tables = with_texts(tables.require(*QUALITY_INPUTS, "job_postings", "applications"))
    return run_concurrently(
        tables.spark,
        lambda: materialize(score_fn(MatchPlan(tables))),
        lambda: materialize(QualityPlan(tables).overall_scores()),
    )
