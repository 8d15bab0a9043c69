"""Compute the overall quality score and report on its distribution and trends."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    median,
    split,
    struct,
    when,
    zeroifnull,
)

from vitaweave.functions.numbers import round_tenth, utc_month
from vitaweave.operators.ranking import with_running_aggregates
from vitaweave.session import materialize

STEPS = ("structure", "language", "presentation")
SCORE_COLUMNS = tuple(f"{step}_score" for step in STEPS)


class Weights(NamedTuple):
    """Component weights for the overall score. They are not renormalized when a step fails."""

    structure: float = 0.5
    language: float = 0.4
    presentation: float = 0.1

    def overall(self) -> Column:
        """Return the weighted sum of the three score columns, rounded to one decimal place."""
        return round_tenth(
            sum(col(name) * float(weight) for name, weight in zip(SCORE_COLUMNS, self))
        )


WEIGHTINGS = {
    "default": Weights(),
    "language_first": Weights(0.3, 0.6, 0.1),
    "balanced": Weights(0.4, 0.3, 0.3),
}


def overall_scores(
    uploads: DataFrame,
    structure: DataFrame,
    language: DataFrame,
    presentation: DataFrame,
    weights: Weights = Weights(),
) -> DataFrame:
    """Return ``cv_id``, the three component scores, ``failed_steps`` and ``overall``. Missing components score 0."""
    scores = uploads.select("cv_id")
    for component, column in zip((structure, language, presentation), SCORE_COLUMNS):
        scores = scores.join(component.select("cv_id", column), "cv_id", "left")
    failed = concat_ws(
        ", ",
        *(when(isnull(column), step) for step, column in zip(STEPS, SCORE_COLUMNS)),
    )
    return (
        scores.withColumn("failed_steps", failed)
        .fillna(0.0, SCORE_COLUMNS)
        .withColumn("overall", weights.overall())
    )


def failure_reasons(scores: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``cv_id, step, reason`` for every failed step."""
    steps = explode(split("failed_steps", ", "))
    failures = scores.filter("failed_steps != ''").select("cv_id", steps.alias("step"))
    reason = (
        when(col("step") == "structure", "no parsed fields")
        .when((col("step") == "presentation") & (col("kind") != "pdf"), "not a PDF")
        .otherwise(col("reason"))
    )
    return failures.join(texts, "cv_id").select("cv_id", "step", reason.alias("reason"))


def monthly_rollup(scores: DataFrame, files: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute counts, means and the exact median by upload month and file kind, with totals labelled ``all``.

    Scores have one decimal place, so the median's aggregation buffer holds at most 1,001 distinct values per group.
    """
    months = files.select("cv_id", utc_month("uploaded_at").alias("upload_month"))
    enriched = scores.join(months, "cv_id").join(texts.select("cv_id", "kind"), "cv_id")
    cube = enriched.cube("upload_month", "kind").agg(
        count("*").alias("cvs"),
        count_if(col("failed_steps") != "").alias("with_failures"),
        *(
            avg(column).alias(f"mean_{step}")
            for step, column in zip(STEPS, SCORE_COLUMNS)
        ),
        avg("overall").alias("mean_overall"),
        median("overall").alias("median_overall"),
    )
    # Emit the grand total row even when there are no uploads.
    total = scores.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS upload_month", "'all' AS kind"
    )
    return (
        cube.fillna("all", total.columns)
        .join(total, total.columns, "full")
        .fillna(0, ["cvs", "with_failures"])
    )


def _rank_distinct_scores(
    scores: DataFrame, keys: list[str], rank_col: str
) -> DataFrame:
    """Rank each distinct score per group. Ranking the histogram instead of individual CVs keeps the window small."""
    higher_scores = (
        Window.partitionBy(*keys)
        .orderBy(desc("overall"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = scores.groupBy(*keys, "overall").count()
    return histogram.select(
        *keys,
        "overall",
        (zeroifnull(F.sum("count").over(higher_scores)) + 1).alias(rank_col),
    )


def weight_sweep(
    scores: DataFrame, files: DataFrame, weightings: Mapping[str, Weights] = WEIGHTINGS
) -> DataFrame:
    """Score and rank CVs under each weighting, returning ``cv_id, weighting, overall, standing, account_standing``."""
    score_map = map_from_arrays(
        lit(list(weightings)), array(*map(Weights.overall, weightings.values()))
    )
    rescored = materialize(
        scores.join(files.select("cv_id", "account_id"), "cv_id").select(
            "cv_id", "account_id", explode(score_map).alias("weighting", "overall")
        )
    )
    account_ranks = _rank_distinct_scores(
        rescored.filter("account_id IS NOT NULL"),
        ["weighting", "account_id"],
        "account_standing",
    )
    return (
        rescored.join(account_ranks, ["weighting", "account_id", "overall"], "left")
        .join(
            _rank_distinct_scores(rescored, ["weighting"], "standing"),
            ["weighting", "overall"],
        )
        .select("cv_id", "weighting", "overall", "standing", "account_standing")
    )


def revision_history(scores: DataFrame, files: DataFrame) -> DataFrame:
    """Return the score history of every file path that was uploaded more than once."""
    uploads = files.select("cv_id", "file_path", "uploaded_at").join(
        scores.select("cv_id", "overall"), "cv_id"
    )
    history = with_running_aggregates(
        uploads,
        ["file_path"],
        ["uploaded_at", "cv_id"],
        sums={"earlier": lit(1)},
        maxima={
            "previous": struct("uploaded_at", "cv_id", "overall"),
            "best_earlier": col("overall"),
        },
        totals={"uploads": lit(1)},
    )
    overall = col("overall")
    previous = col("previous.overall")
    trend = (
        when(previous.isNull(), "first")
        .when(overall > previous, "better")
        .when(overall < previous, "worse")
    )
    return history.filter("uploads > 1").select(
        "cv_id",
        "file_path",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "overall",
        previous.alias("previous_overall"),
        greatest("best_earlier", "overall").alias("best_so_far"),
        trend.otherwise("same").alias("trend"),
    )


def latest_per_path(scored_uploads: DataFrame) -> DataFrame:
    """Return the latest upload and its score for each ``file_path``, with the upload count in ``uploads``."""
    latest = max_by(
        struct("cv_id", "uploaded_at", "overall", "failed_steps"),
        struct("uploaded_at", "cv_id"),
    )
    per_path = scored_uploads.groupBy("file_path").agg(
        latest.alias("latest"), count("*").alias("uploads")
    )
    return per_path.select("file_path", "latest.*", "uploads")
