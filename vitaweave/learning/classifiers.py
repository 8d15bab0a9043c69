"""Predict a posting's category and seniority with logistic regression on hashed tokens."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_except,
    avg,
    col,
    collect_set,
    concat,
    count,
    lit,
    when,
)

from vitaweave.functions.requirements import experience_range
from vitaweave.functions.text import join_fields, terms
from vitaweave.learning.common import (
    split_name,
    token_hasher,
    training_rows,
    value_tokens,
    word_tokens,
)
from vitaweave.operators.tfidf import MATCH_FIELDS

LEVELS = ("Entry", "Mid", "Senior")


def content_tokens(text: Column | str, stop_words: DataFrame) -> Column:
    """Return a text's distinct terms without stop words, plus a constant token that is added even to empty text."""
    stop_list = stop_words.select(collect_set("entry")).scalar()
    return array_append(array_except(terms(text), stop_list), "*").alias("tokens")


def _build_examples(postings: DataFrame, label: Column, tokens: Column) -> DataFrame:
    repartitioned = postings.repartition("row_pos")
    return repartitioned.select(
        "row_pos",
        split_name(label, "job_id"),
        label.alias("label"),
        tokens.alias("tokens"),
    )


def category_examples(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``row_pos, split_name, label, tokens`` for predicting the category from title, description and skills."""
    tokens = content_tokens(join_fields(*MATCH_FIELDS), stop_words)
    return _build_examples(postings, col("category_id").cast("string"), tokens)


def level_examples(postings: DataFrame) -> DataFrame:
    """Return ``row_pos, split_name, label, tokens`` for predicting seniority from text, experience and job type."""
    label = when(col("profile_level").isin(*LEVELS), col("profile_level"))
    tokens = concat(
        word_tokens("title", "title"),
        word_tokens("description", "text"),
        value_tokens(
            years=experience_range("experience")["min_years"], type=col("job_type")
        ),
    )
    return _build_examples(postings, label, tokens)


def fit_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a pipeline that maps ``tokens`` to ``predicted``. Return None if there are no training rows."""
    train = training_rows(examples)
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(train)
    if not indexer.labels:
        return None
    stages = [
        token_hasher(),
        LogisticRegression(
            labelCol="class", regParam=0.01, standardization=False, maxIter=30, tol=1e-4
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train))


def classify(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, which is null only if ``model`` is None."""
    if model is None:
        return df.withColumn("predicted", lit(None).cast("string"))
    return model.transform(df).select(*df.columns, "predicted")


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix for the test split as ``label, predicted, postings``."""
    return (
        predictions.filter("split_name = 'test'")
        .groupBy("label", "predicted")
        .agg(count("*").alias("postings"))
    )


def accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Return ``label, postings, accuracy`` for the test split, with an ``all`` row for the total."""
    is_correct = (col("label") == col("predicted")).cast("int")
    by_label = predictions.filter("split_name = 'test'").rollup("label")
    return by_label.agg(
        count("*").alias("postings"), avg(is_correct).alias("accuracy")
    ).fillna("all", "label")
