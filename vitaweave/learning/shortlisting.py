"""Predict shortlisting probability with logistic regression trained on recruiters' past decisions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, zeroifnull

from vitaweave.functions.requirements import experience_factor
from vitaweave.learning.common import split_name, training_rows
from vitaweave.operators.quality import SCORE_COLUMNS

FEATURE_COLUMNS = ("score", "skill_share", "no_skills_asked", "factor", *SCORE_COLUMNS)


def shortlist_examples(
    scores: DataFrame, quality: DataFrame, years: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return ``cv_id, job_id, split_name, shortlisted`` and the ``FEATURE_COLUMNS`` for each scored application."""
    derived_features = {
        "skill_share": zeroifnull("skill_share"),
        "no_skills_asked": isnull("skill_share").cast("double"),
        "factor": experience_factor(col("years"), col("min_years")),
    }
    joined_df = (
        scores.join(requirements, "row_pos")
        .join(quality, "cv_id")
        .join(years, "cv_id", "left")
    )
    split_col = split_name(col("shortlisted"), "cv_id")
    return joined_df.withColumns(derived_features).select(
        "cv_id", "job_id", split_col, "shortlisted", *FEATURE_COLUMNS
    )


def fit_shortlist_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression pipeline on ``FEATURE_COLUMNS``. Return None if the training set lacks either class."""
    train_df = training_rows(examples).withColumn(
        "label", col("shortlisted").cast("double")
    )
    if train_df.select("label").distinct().count() < 2:
        return None
    stages = [
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        LogisticRegression(regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(train_df)


def shortlist_chances(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` column, which is null only when ``model`` is None."""
    if model is None:
        return examples.withColumn("probability", lit(None).cast("double"))
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )
