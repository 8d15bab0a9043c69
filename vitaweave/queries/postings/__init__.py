"""Queries for job posting text, terms, requirements, features and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs import matching as matching_jobs
from vitaweave.jobs import postings as posting_jobs
from vitaweave.operators import postings, reposts, tfidf
from vitaweave.plans.matching import fit_on_postings, build_packed_posting_vectors
from vitaweave.sources.schemas import LISTING_SCHEMA
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def job_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw feed record into a typed posting, or report its rejection reason."""
    return posting_jobs.load_feed(Tables(spark, data_dir), Store.scratch(spark)).select(
        "record_no", "status", *LISTING_SCHEMA
    )


def job_postings_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality issues in postings that would cause poor or duplicate matches."""
    return posting_jobs.validate_postings(Tables(spark, data_dir), Store.scratch(spark))


def job_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's normalised text for feature extraction and for matching."""
    return postings.normalized_texts(Tables(spark, data_dir)["job_postings"])


def job_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's required experience and salary into numeric columns."""
    return postings.parse_requirements(Tables(spark, data_dir)["job_postings"])


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term frequencies per posting, before vocabulary selection."""
    tables = Tables(spark, data_dir)
    return tfidf.count_terms(
        tfidf.build_posting_documents(tables["job_postings"]),
        "row_pos",
        tables.word_list("stop"),
    )


def job_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the shared matching model and return the most frequent posting terms with their IDF weights."""
    return matching_jobs.fit_shared_model(Tables(spark, data_dir), Store.scratch(spark))


def job_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's L2-normalised TF-IDF vector under the shared model."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    matching_jobs.fit_shared_model(tables, store)
    return matching_jobs.vectorize_postings(tables, store).drop("term_rank")


def job_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's term weights and skill indicators, one row per feature."""
    return postings.unpivot_features(
        posting_jobs.build_features(Tables(spark, data_dir), Store.scratch(spark))
    )


def job_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and density of the posting feature matrix, with sample features and texts."""
    tables = Tables(spark, data_dir)
    model = fit_on_postings(tables, tfidf.FEATURE_FIELDS, tfidf.FEATURE_VOCABULARY_SIZE)
    vectors = model.transform(
        tfidf.build_posting_documents(tables["job_postings"], tfidf.FEATURE_FIELDS),
        "row_pos",
    )
    return postings.corpus_profile(tables["job_postings"], model.vocabulary, vectors)


def job_repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to a repost group: the rows that advertise the same vacancy."""
    tables = Tables(spark, data_dir)
    vectors = build_packed_posting_vectors(
        fit_on_postings(tables), tables["job_postings"]
    )
    return reposts.repost_groups(tables["job_postings"], vectors)
