"""Score job applications, rank the applicants and evaluate the scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from vitaweave.functions.numbers import round_for_ranking
from vitaweave.operators.personal import compare_pairs
from vitaweave.operators.postings import current_postings
from vitaweave.operators.ranking import (
    number_rows,
    top_per_group,
    with_running_aggregates,
)
from vitaweave.operators.skew import lookup_join, semi_join_batch
from vitaweave.operators.skills import skill_share


def resolve_applications(
    applications: DataFrame, postings: DataFrame, texts: DataFrame
) -> DataFrame:
    """Aggregate to one row per CV-job pair, with ``attempts``, ``shortlisted``, the job's ``row_pos`` and ``reason``.

    ``reason`` explains why the pair can't be scored, and is null if it can. ``shortlisted`` is true if
    any of the pair's applications was shortlisted.
    """
    pairs = applications.groupBy("cv_id", "job_id").agg(
        count_distinct("application_id").alias("attempts"),
        F.max("shortlisted").alias("shortlisted"),
    )
    reason = (
        when(isnull("row_pos"), "unknown job")
        .when(isnull("status"), "unknown CV")
        .when(col("status") == "failed", "unreadable CV")
    )
    with_job = lookup_join(pairs, current_postings(postings), "job_id", "left")
    with_job_and_cv = lookup_join(
        with_job, texts.select("cv_id", "status"), "cv_id", "left"
    )
    return with_job_and_cv.select(
        "cv_id", "job_id", "row_pos", "attempts", "shortlisted", reason.alias("reason")
    )


def unscorable_applications(resolved: DataFrame) -> DataFrame:
    """Return ``cv_id, job_id, attempts, reason`` for the pairs that can't be scored."""
    return resolved.filter("reason IS NOT NULL").select(
        "cv_id", "job_id", "attempts", "reason"
    )


def similarities(
    resolved: DataFrame, models: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return ``cv_id, job_id, score`` for the scorable pairs, using each CV's own model."""
    return compare_pairs(resolved.filter("reason IS NULL"), models, postings).select(
        "cv_id", "job_id", "score"
    )


def score_applications(
    resolved: DataFrame,
    models: DataFrame,
    postings: DataFrame,
    cv_skills: DataFrame,
    required_skills: DataFrame,
) -> DataFrame:
    """Return the scorable pairs with their text similarity ``score`` and ``skill_share``."""
    cvs = models.join(cv_skills, "cv_id", "left")
    jobs = postings.join(required_skills, "row_pos")
    share = skill_share(col("required"), col("skills")).alias("skill_share")
    scored = compare_pairs(resolved.filter("reason IS NULL"), cvs, jobs)
    return scored.select(
        "cv_id", "job_id", "row_pos", "score", share, "attempts", "shortlisted"
    )


def rank_applicants(scores: DataFrame, quality: DataFrame) -> DataFrame:
    """Rank all applicants for each job by similarity and then CV quality, with no limit on their number."""
    applicants = scores.select("job_id", "cv_id", "score").join(
        quality.select("cv_id", "overall"), "cv_id"
    )
    order = [desc("similarity"), desc("overall"), desc("cv_id")]
    with_similarity = applicants.withColumn("similarity", round_for_ranking("score"))
    ranked = number_rows(
        with_similarity, ["job_id"], order, "applicant_rank", size="applicants"
    )
    return ranked.select(
        "job_id", "cv_id", "applicant_rank", "applicants", "score", "overall"
    )


def merge_top_applicants(
    leaders: DataFrame, new_scores: DataFrame, k: int
) -> DataFrame:
    """Return the updated top ``k`` applicants and applicant count for each job in ``new_scores``.

    ``leaders`` and the result both have ``job_id, leader_rank, cv_id, score, applicants``. The new pairs
    must not have been counted before.
    """
    current_top = semi_join_batch(leaders, new_scores, "job_id")
    previous_counts = current_top.filter("leader_rank = 1").select(
        "job_id", "applicants"
    )
    new_counts = new_scores.select("job_id", lit(1).alias("applicants"))
    totals = (
        previous_counts.unionByName(new_counts)
        .groupBy("job_id")
        .agg(F.sum("applicants").alias("applicants"))
    )
    candidates = current_top.select(*new_scores.columns).unionByName(new_scores)
    top_k = top_per_group(
        candidates,
        ["job_id"],
        [round_for_ranking("score").desc(), desc("cv_id")],
        k,
        "leader_rank",
    )
    return top_k.join(totals, "job_id").select(
        "job_id", "leader_rank", "cv_id", "score", "applicants"
    )


def score_quantiles(scores: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return ``job_id, applicants, p50, p90, p99``, with a rank error of at most ``applicants / accuracy``."""
    approx_quantiles = percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    summaries = scores.groupBy("job_id").agg(
        count("*").alias("applicants"), approx_quantiles.alias("quantiles")
    )
    return summaries.selectExpr(
        "job_id",
        "applicants",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def applied_categories(applications: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``cv_id, applied_category``: each CV's most frequent job category, with ties going to the lowest ID."""
    categorised = current_postings(postings, "category_id").filter(
        "category_id IS NOT NULL"
    )
    jobs = lookup_join(
        applications.select("cv_id", "job_id").distinct(), categorised, "job_id"
    )
    most_frequent = min_by("category_id", struct(-col("count"), "category_id"))
    return (
        jobs.groupBy("cv_id", "category_id")
        .count()
        .groupBy("cv_id")
        .agg(most_frequent.alias("applied_category"))
    )


def auc_by_measure(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``measure, positives, negatives, auc``, with each measure's exact ROC AUC against ``shortlisted``.

    The AUC is the probability that a shortlisted application has a higher value than a rejected one, with
    ties counting half. Each distinct value only needs the count of negatives below it, which avoids a
    pairwise join.
    """
    values = df.unpivot("shortlisted", list(measures), "measure", "value").dropna()
    label_counts = values.groupBy(
        "measure", round_for_ranking("value").alias("value")
    ).agg(
        count_if("shortlisted").alias("yes"), count_if(~col("shortlisted")).alias("no")
    )
    cumulative = with_running_aggregates(
        label_counts, ["measure"], ["value"], sums={"no_below": col("no")}
    )
    totals = cumulative.groupBy("measure").agg(
        F.sum("yes").alias("positives"),
        F.sum("no").alias("negatives"),
        F.sum(col("yes") * (col("no_below") + col("no") / 2)).alias("wins"),
    )
    measure_names = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(measures))).alias("measure")
    )
    auc = try_divide("wins", col("positives").cast("double") * col("negatives"))
    return (
        measure_names.join(totals, "measure", "left")
        .fillna(0)
        .select("measure", "positives", "negatives", auc.alias("auc"))
    )
