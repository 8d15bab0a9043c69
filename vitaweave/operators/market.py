"""Skill market metrics: supply and demand, salaries, applicant reach and the most frequent CV terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from vitaweave.functions.numbers import utc_month
from vitaweave.functions.requirements import currency, pay
from vitaweave.functions.text import terms
from vitaweave.operators.postings import current_postings
from vitaweave.operators.ranking import mean_and_median
from vitaweave.operators.skills import explode_by_skill
from vitaweave.operators.tfidf import MATCH_VOCABULARY_SIZE, remove_stop_words

# A theta sketch retains 2^13 hashes: counts are exact up to that many CVs, with a 1.1% standard error above it.
_SKETCH_BITS = 13


def supply_and_demand(
    postings: DataFrame, detected_skills: DataFrame, files: DataFrame
) -> DataFrame:
    """For each skill, count the postings and companies that require it and the uploads and files that mention it."""
    demand = (
        explode_by_skill(postings, "company_name")
        .groupBy("skill")
        .agg(
            count("*").alias("postings"),
            count_distinct("company_name").alias("companies"),
        )
    )
    supply = (
        detected_skills.join(files.select("cv_id", "file_path"), "cv_id")
        .groupBy("skill")
        .agg(count("*").alias("cvs"), count_distinct("file_path").alias("files"))
    )
    joined = demand.join(supply, "skill", "left").fillna(0)
    return joined.withColumn("files_per_posting", col("files") / col("postings"))


def salary_by_skill(postings: DataFrame) -> DataFrame:
    """Return the posting count and the mean and median pay by skill, currency and seniority."""
    salaries = postings.select(
        "required_skills",
        currency("salary_unit").alias("currency"),
        coalesce("profile_level", lit("unknown")).alias("profile_level"),
        pay("salary").alias("pay"),
    )
    skill_pay = explode_by_skill(
        salaries.dropna(subset=["currency", "pay"]), "currency", "profile_level", "pay"
    )
    summary = mean_and_median(skill_pay, ["skill", "currency", "profile_level"], "pay")
    return summary.withColumnsRenamed(
        {"count": "postings", "mean": "mean_pay", "median": "median_pay"}
    )


def monthly_reach_sketches(applications: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``skill, applied_month, sketch``: a mergeable sketch of the CVs that applied to jobs requiring the skill.

    Applications are pre-aggregated per job, so a popular job contributes only one row per month to the join.
    """
    job_sketches = applications.groupBy(
        "job_id", utc_month("applied_at").alias("applied_month")
    ).agg(theta_sketch_agg("cv_id", _SKETCH_BITS).alias("sketch"))
    joined = job_sketches.join(
        explode_by_skill(current_postings(postings, "required_skills"), "job_id"),
        "job_id",
    )
    return joined.groupBy("skill", "applied_month").agg(
        theta_union_agg("sketch", _SKETCH_BITS).alias("sketch")
    )


def _union_estimate() -> Column:
    return theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias("cvs")


def reach_over_period(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Return ``skill, cvs``: the approximate distinct CV count over an inclusive range of ``YYYY-MM`` months."""
    in_range = col("applied_month").between(first_month, last_month)
    return sketches.filter(in_range).groupBy("skill").agg(_union_estimate())


def reach_by_month(sketches: DataFrame) -> DataFrame:
    """Return ``skill, applied_month, cvs`` for each month, plus an all-time total under the month ``all``."""
    periods = sketches.withColumn(
        "applied_month", explode(array("applied_month", lit("all")))
    )
    return periods.groupBy("skill", "applied_month").agg(_union_estimate())


def top_cv_terms(
    cvs: DataFrame,
    stop_words: DataFrame,
    vocabulary: DataFrame,
    size: int = MATCH_VOCABULARY_SIZE,
) -> DataFrame:
    """Return ``term, total, in_job_vocabulary`` for the ``size`` most frequent terms across all CVs.

    Per-CV counts are never computed: each task aggregates its tokens map-side and shuffles one row per
    distinct term. This costs no more than a frequent-items sketch, and is exact.
    """
    totals = (
        cvs.select(explode(terms("text")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("total"))
    )
    top_terms = (
        remove_stop_words(totals, stop_words).orderBy(desc("total"), "term").limit(size)
    )
    job_terms = vocabulary.select("term", lit(True).alias("in_job_vocabulary"))
    return top_terms.join(job_terms, "term", "left").fillna(False)
