"""Queries for skills in postings and CVs, and for their supply and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs.applications import summarise_skill_reach
from vitaweave.operators import market, skill_graph, skills
from vitaweave.plans.texts import detect_cv_skills
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each posting's skills field into one row per item, in the original order."""
    return skills.explode_skill_items(Tables(spark, data_dir)["job_postings"])


def job_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's distinct required skills, without fragments of malformed list literals."""
    return skills.count_skill_mentions(Tables(spark, data_dir)["job_postings"])


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequently mentioned skills in postings."""
    return skills.top_skills(Tables(spark, data_dir)["job_postings"])


def cv_skill_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the skills from postings that each CV mentions, matching whole tokens only."""
    return detect_cv_skills(Tables(spark, data_dir))


def skill_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that require each skill and the CVs that mention it."""
    tables = Tables(spark, data_dir)
    cv_skills = detect_cv_skills(tables)
    return market.supply_and_demand(
        tables["job_postings"], cv_skills, tables["cv_files"]
    )


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median salary for each skill, by currency and seniority."""
    return market.salary_by_skill(Tables(spark, data_dir)["job_postings"])


def skill_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of CVs applying to jobs that require each skill, monthly and overall."""
    return market.reach_by_month(
        summarise_skill_reach(Tables(spark, data_dir), Store.scratch(spark))
    )


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's PageRank in the postings' skill co-occurrence graph."""
    return skill_graph.centrality(Tables(spark, data_dir)["job_postings"])


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of two to four skills that postings require together."""
    return skill_graph.find_frequent_itemsets(Tables(spark, data_dir)["job_postings"])
