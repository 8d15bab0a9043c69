"""Compute the skill, section and error changes of each re-upload from the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from vitaweave.operators.extraction import filter_lossless, filter_readable
from vitaweave.operators.language import NO_RULE
from vitaweave.operators.skills import detect_skills
from vitaweave.operators.structure import section_contents
from vitaweave.operators.versions import Items, diff_items, find_reuploads
from vitaweave.plans.quality import QualityPlan
from vitaweave.plans.texts import filter_tables_by_uploads
from vitaweave.session import materialize
from vitaweave.sources.tables import Tables


def compute_revision_changes(tables: Tables) -> DataFrame:
    """Diff every re-upload against its previous version. Only files with multiple versions are read."""
    pairs = materialize(find_reuploads(tables["cv_files"]))
    version_ids = pairs.select(explode(array(*pairs.columns)).alias("cv_id"))
    uploads = materialize(tables["cv_files"].join(version_ids, "cv_id", "left_semi"))
    plan = QualityPlan(
        filter_tables_by_uploads(tables, uploads, "cv_fields", "cv_issues", "cv_terms")
    )
    cvs = filter_readable(plan.texts)
    sections = section_contents(plan.parsed_fields())

    def select_items(
        df: DataFrame, item_col: str, rule_id: Column = lit("")
    ) -> DataFrame:
        return df.select("cv_id", rule_id.alias("rule_id"), col(item_col).alias("item"))

    return diff_items(
        pairs,
        skill=Items(
            select_items(detect_skills(cvs, tables["job_postings"]), "skill"), cvs
        ),
        section=Items(
            select_items(sections.filter("present"), "section"), plan.parsed_fields()
        ),
        error=Items(
            select_items(plan.errors(), "term", coalesce("rule_id", lit(NO_RULE))),
            filter_lossless(plan.texts),
        ),
    )
