"""Queries that train models on postings, CVs, applications and external tool output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs import applications, learning
from vitaweave.plans.texts import with_texts
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def job_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's category from its text, to impute missing labels and detect incorrect ones."""
    predictions = learning.learn_categories(
        Tables(spark, data_dir), Store.scratch(spark)
    )
    return predictions.selectExpr(
        "row_pos", "split_name", "CAST(predicted AS INT) AS predicted_category"
    )


def cv_category_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each CV's category from its text, alongside the category it applied to most often."""
    return learning.route_cvs(Tables(spark, data_dir), Store.scratch(spark))


def job_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's seniority level."""
    predictions = learning.learn_levels(Tables(spark, data_dir), Store.scratch(spark))
    return predictions.selectExpr(
        "row_pos", "split_name", "predicted AS predicted_level"
    )


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's salary in USD with a model trained on the postings that state one."""
    return learning.learn_salaries(Tables(spark, data_dir), Store.scratch(spark))


def shortlist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each application's shortlisting probability from similarity, skills, experience and CV quality."""
    predictions = learning.learn_shortlisting(
        Tables(spark, data_dir), Store.scratch(spark)
    )
    return predictions.select("cv_id", "job_id", "split_name", "probability")


def job_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to one of eight clusters and return its distance to the centroid."""
    return learning.cluster_postings(Tables(spark, data_dir), Store.scratch(spark))


def job_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's topic distribution, with the top terms of each topic."""
    store = Store.scratch(spark)
    topic_distributions = learning.learn_topics(Tables(spark, data_dir), store)
    return topic_distributions.join(
        store.read("topic_terms"), "topic_id", "left"
    ).select(*topic_distributions.columns, "main_terms")


def match_latent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's top five postings in a latent semantic space, matching related as well as identical terms."""
    return learning.match_by_meaning(Tables(spark, data_dir), Store.scratch(spark))


def jobs_also_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional jobs per applicant, training on 80% of the applications."""
    return applications.suggest_jobs(
        Tables(spark, data_dir), Store.scratch(spark), hold_out=True
    )
