"""Find shortlisted jobs that were first listed after the CV's owner last viewed the shortlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from vitaweave.operators.skew import lookup_join


def first_listings(versions: DataFrame) -> DataFrame:
    """Return the earliest ``job_id, first_listed_at`` row for each job. Null timestamps sort first."""
    earliest = F.min(struct("first_listed_at")).alias("earliest")
    return (
        versions.filter("job_id IS NOT NULL")
        .groupBy("job_id")
        .agg(earliest)
        .select("job_id", "earliest.*")
    )


def unseen_matches(
    shortlists: DataFrame, jobs: DataFrame, files: DataFrame, views: DataFrame
) -> DataFrame:
    """Return the matches with a positive score whose job was first listed after the CV's last view.

    Only CVs with an account are included. ``jobs`` has ``title``, ``apply_link`` and ``first_listed_at``.
    If a CV has no views, every job counts as new.
    """
    last_views = views.groupBy("cv_id").agg(F.max("viewed_at").alias("last_viewed_at"))
    owners = (
        files.select("cv_id", "account_id").dropna().join(last_views, "cv_id", "left")
    )
    matches = lookup_join(
        shortlists.filter("score > 0").join(owners, "cv_id"), jobs, "job_id"
    )
    return matches.filter(
        "last_viewed_at IS NULL OR first_listed_at > last_viewed_at"
    ).select(
        *("account_id", "cv_id", "job_id", "match_rank", "title", "apply_link"),
        *("score", "first_listed_at", "last_viewed_at"),
    )
