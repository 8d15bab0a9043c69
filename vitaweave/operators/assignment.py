"""Stable matching of CVs to interview slots, so that no CV and job prefer each other to their assignments."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, zeroifnull

from vitaweave.functions.numbers import round_for_ranking
from vitaweave.operators.ranking import top_per_group
from vitaweave.operators.skew import lookup_join
from vitaweave.session import materialize, new_scratch_folder

PLACES_PER_JOB = 5

_PREFERENCE_ORDER = ("similarity", "cv_id", "job_id")
_log = logging.getLogger(__name__)


def stable_assignment(scores: DataFrame, places: int = PLACES_PER_JOB) -> DataFrame:
    """Return ``cv_id, job_id, place, score`` with at most one job per CV and ``places`` CVs per job.

    Both sides prefer higher scores, so the only stable matching is the greedy one in descending score
    order. A pair that is its CV's first choice and ranks within its job's remaining capacity is always
    accepted. Each iteration accepts all such pairs, writes them out, and keeps only the pairs of
    unassigned CVs and unfilled jobs. The iteration count is logged. It is small unless many CVs rank
    many jobs similarly, in which case those jobs fill sequentially.
    """
    spark = scores.sparkSession
    order = list(map(desc, _PREFERENCE_ORDER))
    pairs = scores.select(
        "cv_id", "job_id", "score", round_for_ranking("score").alias("similarity")
    )
    pending = materialize(pairs.withColumn("free", lit(places))).filter("score > 0")
    accepted_dir = new_scratch_folder(spark)
    reader = spark.read.schema(pending.schema)
    for iteration in count(1):
        offers = (
            top_per_group(pending, ["job_id"], order, places, "place")
            .filter("place <= free")
            .drop("place")
        )
        first_choices = pending.groupBy("cv_id").agg(
            F.max(struct(*_PREFERENCE_ORDER))["job_id"].alias("job_id")
        )
        offers.join(first_choices, ["cv_id", "job_id"]).write.parquet(
            f"{accepted_dir}/{iteration}"
        )
        accepted = reader.parquet(f"{accepted_dir}/{iteration}")

        filled_counts = accepted.groupBy("job_id").agg(
            F.count("*").cast("int").alias("taken")
        )
        unassigned = lookup_join(
            pending.join(accepted, "cv_id", "left_anti"),
            filled_counts,
            "job_id",
            "left",
        )
        with_capacity = unassigned.withColumn(
            "free", col("free") - zeroifnull("taken")
        ).filter("free > 0")
        pending = materialize(with_capacity.drop("taken"))
        if pending.isEmpty():
            _log.info("The assignment took %d passes", iteration)
            break

    ranked = top_per_group(
        reader.parquet(f"{accepted_dir}/*"), ["job_id"], order, places, "place"
    )
    return ranked.select("cv_id", "job_id", "place", "score")
