"""Topic modeling for job postings with online latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    max_by,
    posexplode,
    sort_array,
    struct,
    unwrap_udt,
)

from vitaweave.learning.common import SEED, TOKEN_SLOTS, token_hasher
from vitaweave.operators.tfidf import count_terms, build_posting_documents

TOPIC_COUNT = 8
_TRAINING_ITERATIONS = 20


def bags_of_words(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``row_pos, tokens`` for each posting with at least one term left after stop word removal."""
    term_counts = count_terms(build_posting_documents(postings), "row_pos", stop_words)
    repeated_terms = array_repeat("term", col("term_count").cast("int"))
    return term_counts.groupBy("row_pos").agg(
        flatten(collect_list(repeated_terms)).alias("tokens")
    )


def fit_topics(
    tokens_df: DataFrame,
    num_topics: int = TOPIC_COUNT,
    seed: int = SEED,
    num_buckets: int | None = TOKEN_SLOTS,
) -> PipelineModel | None:
    """Fit an LDA pipeline that maps ``tokens`` to a topic distribution, or return None if the input is empty.

    Terms are hashed into ``num_buckets`` features; if it is None, an exact vocabulary is used instead.
    Each iteration uses a subsampling rate of 1, regardless of corpus size.
    """
    if tokens_df.isEmpty():
        return None
    count_vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=2**31 - 1
    )
    # Most hash buckets are empty, so use a small prior and let the first update overwrite the random initialization.
    lda_params = {
        "maxIter": _TRAINING_ITERATIONS,
        "subsamplingRate": 1.0,
        "learningOffset": 1e-6,
        "topicConcentration": 0.005,
    }
    return Pipeline(
        stages=[
            token_hasher(num_buckets) if num_buckets else count_vectorizer,
            LDA(k=num_topics, seed=seed, **lda_params),
        ]
    ).fit(tokens_df)


def main_terms(
    model: PipelineModel | None, tokens_df: DataFrame, num_terms: int = 8
) -> DataFrame:
    """Return ``topic_id, main_terms``, with each topic's terms ordered by descending weight.

    On a hash collision, the most frequent term represents the bucket.
    """
    if model is None:
        return tokens_df.limit(0).selectExpr("0 AS topic_id", "tokens AS main_terms")
    vectorizer, lda = model.stages
    term_counts = (
        tokens_df.select(explode("tokens").alias("term"))
        .groupBy("term")
        .count()
        .withColumn("tokens", array("term"))
    )
    terms_by_bucket = vectorizer.transform(term_counts).groupBy(
        unwrap_udt("features")["indices"][0].alias("slot")
    )
    bucket_labels = terms_by_bucket.agg(
        max_by("term", struct("count", "term")).alias("term")
    )
    top_buckets = lda.describeTopics(num_terms).selectExpr(
        "topic AS topic_id", "posexplode(termIndices) AS (place, slot)"
    )
    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        top_buckets.join(bucket_labels, "slot")
        .groupBy("topic_id")
        .agg(ranked_terms.alias("main_terms"))
    )


def topic_mixes(model: PipelineModel | None, tokens_df: DataFrame) -> DataFrame:
    """Return each posting's topic distribution as ``row_pos, topic_id, share``. Shares sum to 1 per posting."""
    if model is None:
        return tokens_df.limit(0).selectExpr("row_pos", "0 AS topic_id", "0D AS share")
    topic_shares = posexplode(vector_to_array("topicDistribution")).alias(
        "topic_id", "share"
    )
    return model.transform(tokens_df).select("row_pos", topic_shares)
