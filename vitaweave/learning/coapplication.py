"""Recommend jobs by collaborative filtering on applications, without using any text.

A job's affinity to a CV is the probability of reaching it in a three-step random walk: to a job the
CV applied to, to one of that job's applicants, and to another of that applicant's jobs (Cooper et
al., 2014). A small popularity term is added so that every applicant gets a full list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from vitaweave.operators.ranking import number_rows, top_per_group
from vitaweave.operators.search import validate_k
from vitaweave.operators.skew import lookup_join, semi_join_batch

# Maximum number of related jobs stored per job.
RELATED_JOBS = 100
# CVs with more applications are salted into baskets of about this size to limit the number of job pairs.
APPLICATIONS_PER_WALKER = 128
POPULARITY_WEIGHT = 0.1

# Probabilities are summed in fixed point so that summation order cannot affect ties.
_FIXED_POINT_UNIT = 2.0**-30


def application_pairs(
    applications: DataFrame, files: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return ``cv_id, job_id, application_id`` for known CVs and jobs, keeping the first application per pair."""
    pairs = applications.groupBy("cv_id", "job_id").agg(
        F.min("application_id").alias("application_id")
    )
    return semi_join_batch(semi_join_batch(pairs, files, "cv_id"), postings, "job_id")


@dataclass(frozen=True)
class CoapplicationModel:
    """``related_jobs`` has ``job_id, other_job_id, chance``, and ``popular_jobs`` has ``job_id, share, place``."""

    related_jobs: DataFrame
    popular_jobs: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame, related: int = RELATED_JOBS) -> CoapplicationModel:
        """Fit the model on materialized, distinct ``cv_id, job_id`` pairs."""
        applicant_counts = pairs.groupBy("job_id").agg(count("*").alias("applicants"))
        with_counts = lookup_join(pairs, pairs.groupBy("cv_id").count(), "cv_id")
        salt = pmod(
            xxhash64("cv_id", "job_id"), ceil(col("count") / APPLICATIONS_PER_WALKER)
        )
        baskets = with_counts.groupBy("cv_id", salt).agg(
            collect_list("job_id").alias("jobs")
        )
        job_pairs = baskets.withColumn("job_id", explode("jobs")).withColumn(
            "other_job_id", explode("jobs")
        )
        by_job_pair = job_pairs.filter("job_id != other_job_id").groupBy(
            "job_id", "other_job_id"
        )
        edge_weights = by_job_pair.agg(
            F.sum(floor(1 / _FIXED_POINT_UNIT / size("jobs"))).alias("flow")
        )
        top_edges = top_per_group(
            edge_weights,
            ["job_id"],
            [desc("flow"), desc("other_job_id")],
            related,
            "place",
        )
        probability = (col("flow") * _FIXED_POINT_UNIT / col("applicants")).alias(
            "chance"
        )

        order = [desc("applicants"), desc("job_id")]
        ranked = number_rows(
            applicant_counts.withColumn("all", lit(0)), ["all"], order, "place"
        )
        share = (col("applicants") / max(pairs.count(), 1)).alias("share")
        return cls(
            top_edges.join(applicant_counts, "job_id").select(
                "job_id", "other_job_id", probability
            ),
            ranked.select("job_id", share, "place"),
        )

    def suggest(self, pairs: DataFrame, k: int) -> DataFrame:
        """Return ``cv_id, suggestion_rank, job_id, affinity`` for the top ``k`` jobs each CV has not applied to."""
        validate_k(k)
        application_counts = pairs.groupBy("cv_id").count()
        walk_score = floor(col("chance") / col("count") / _FIXED_POINT_UNIT).alias(
            "flow"
        )
        transitions = lookup_join(
            lookup_join(pairs, application_counts, "cv_id"), self.related_jobs, "job_id"
        )
        walk_candidates = transitions.select(
            "cv_id", col("other_job_id").alias("job_id"), walk_score
        )
        # Take the top count + k popular jobs so that k remain after excluding the CV's own applications.
        popularity_ranks = application_counts.select(
            "cv_id", explode(sequence(lit(1), col("count") + k)).alias("place")
        )
        popular_candidates = lookup_join(
            popularity_ranks, self.popular_jobs, "place"
        ).select("cv_id", "job_id", lit(0))
        candidates = (
            walk_candidates.union(popular_candidates)
            .groupBy("cv_id", "job_id")
            .agg(F.sum("flow").alias("flow"))
        )
        unseen_jobs = lookup_join(
            candidates.join(pairs, ["cv_id", "job_id"], "left_anti"),
            self.popular_jobs,
            "job_id",
        )
        scored = unseen_jobs.withColumn(
            "affinity",
            col("flow") * _FIXED_POINT_UNIT + POPULARITY_WEIGHT * col("share"),
        )
        top_jobs = top_per_group(
            scored, ["cv_id"], [desc("affinity"), desc("job_id")], k, "suggestion_rank"
        )
        return top_jobs.select("cv_id", "suggestion_rank", "job_id", "affinity")
