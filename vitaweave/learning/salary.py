"""Estimate pay with ridge regression on log pay, since seniority and occupation have multiplicative effects."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exp, lit, log, percentile_approx, when

from vitaweave.functions.requirements import currency, experience_range, pay
from vitaweave.learning.common import (
    split_name,
    token_hasher,
    training_rows,
    value_tokens,
    word_tokens,
)


def salary_examples(postings: DataFrame) -> DataFrame:
    """Return ``row_pos, split_name, stated_pay, tokens``. Only pay stated in USD is used as a label."""
    tokens = concat(
        word_tokens("title", "title"),
        value_tokens(
            level=col("profile_level"),
            years=experience_range("experience")["min_years"],
            category=col("category_id"),
            type=col("job_type"),
            remote=col("job_location") == "Remote",
        ),
    )
    with_pay = postings.withColumn(
        "stated_pay", when(currency("salary_unit") == "USD", pay("salary"))
    )
    return with_pay.select(
        "row_pos",
        split_name(col("stated_pay"), "job_id"),
        "stated_pay",
        tokens.alias("tokens"),
    )


def fit_salary_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a pipeline that predicts log pay from ``tokens``. Return None if there are no training rows."""
    train = training_rows(examples).withColumn("label", log("stated_pay"))
    if train.isEmpty():
        return None
    stages = [
        token_hasher(),
        LinearRegression(
            solver="l-bfgs", regParam=0.001, standardization=False, maxIter=40, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(train)


def estimate_pay(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Return ``row_pos, split_name, stated_pay, predicted_pay``. Predictions are null if ``model`` is None."""
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", lit(None))
    )
    return scored.select(
        "row_pos", "split_name", "stated_pay", exp("prediction").alias("predicted_pay")
    )


def pay_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the test-split mean absolute error of the model and of a training-median baseline."""
    median_pay = (
        training_rows(estimates).select(percentile_approx("stated_pay", 0.5)).scalar()
    )
    errors = estimates.filter("split_name = 'test'").select(
        F.abs(col("predicted_pay") - col("stated_pay")).alias("model"),
        F.abs(median_pay - col("stated_pay")).alias("baseline"),
    )
    return errors.selectExpr(
        "count(*) AS postings",
        "avg(model) AS model_error",
        "avg(baseline) AS baseline_error",
    )
