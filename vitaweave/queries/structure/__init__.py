"""Queries for CV sections and fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs.quality import score_structure
from vitaweave.operators import structure
from vitaweave.plans.quality import extract_cv_fields, sections, worked_years
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def structure_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each parsed CV on which of the four required sections it has, at 25 points each."""
    return score_structure(Tables(spark, data_dir), Store.scratch(spark))


def section_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed field value for each required section of each CV."""
    return structure.section_contents(Tables(spark, data_dir)["cv_fields"])


def cv_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each CV's text into sections at its headings."""
    return sections(Tables(spark, data_dir))


def cv_work_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CV's years of experience from its date ranges, counting overlapping periods once."""
    return worked_years(Tables(spark, data_dir))


def cv_field_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each CV's email address, degree, experience and skills without an external parser."""
    extracted = extract_cv_fields(Tables(spark, data_dir))
    return extracted.select(
        "cv_id",
        "email",
        "degree",
        "years",
        "education_lines",
        "experience_lines",
        "skills",
    )
