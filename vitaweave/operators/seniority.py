"""Required years of experience per posting, imputed where it states only a level such as "Senior"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, nullif

from vitaweave.functions.requirements import experience_factor, experience_range
from vitaweave.functions.text import strip
from vitaweave.operators.ranking import mean_and_median
from vitaweave.operators.skew import lookup_join


def level_years(postings: DataFrame) -> DataFrame:
    """Return ``level, postings, usual_years``: the median of the stated minimum years for each level."""
    medians = mean_and_median(
        _extract_stated_seniority(postings).dropna(), ["level"], "stated_years"
    )
    return medians.selectExpr("level", "count AS postings", "median AS usual_years")


def needed_years(postings: DataFrame, levels: DataFrame) -> DataFrame:
    """Return ``row_pos, needed_years, years_source``, using the ``stated`` years, else the ``level`` median, else ``unknown``."""
    return lookup_join(
        _extract_stated_seniority(postings), levels, "level", "left"
    ).selectExpr(
        "row_pos",
        "nvl(CAST(stated_years AS DOUBLE), usual_years) AS needed_years",
        "nvl2(stated_years, 'stated', nvl2(usual_years, 'level', 'unknown')) AS years_source",
    )


def seniority_fit(
    similarities: DataFrame, experience_years: DataFrame, required_years: DataFrame
) -> DataFrame:
    """Add the CV's and the required years to scored applications, and scale ``score`` by the experience factor."""
    cv_years = experience_years.select(
        "cv_id", col("years").cast("double").alias("cv_years")
    )
    joined = lookup_join(
        lookup_join(similarities, cv_years, "cv_id", "left"), required_years, "row_pos"
    )
    return joined.withColumn(
        "factor", experience_factor(col("cv_years"), col("needed_years"))
    ).selectExpr(
        *("cv_id", "job_id", "row_pos", "score AS similarity"),
        *(
            "cv_years",
            "needed_years",
            "years_source",
            "factor",
            "score * factor AS score",
        ),
    )


def _extract_stated_seniority(postings: DataFrame) -> DataFrame:
    level = nullif(lower(strip("profile_level")), lit("")).alias("level")
    return postings.select(
        "row_pos",
        level,
        experience_range("experience")["min_years"].alias("stated_years"),
    )
