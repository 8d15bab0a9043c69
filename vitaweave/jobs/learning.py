"""Training jobs. Each saves its model, predicts with the reloaded copy and evaluates on held-out rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vitaweave.learning import (
    classifiers,
    clusters,
    latent,
    salary,
    shortlisting,
    topics,
)
from vitaweave.learning.common import SEED, TOKEN_SLOTS, load_model, save_model
from vitaweave.operators import applications, matching
from vitaweave.operators.extraction import problem_files, filter_readable
from vitaweave.operators.matching import SHORTLIST_LENGTH
from vitaweave.operators.postings import parse_requirements
from vitaweave.operators.structure import years_of_experience
from vitaweave.operators.tfidf import (
    MATCH_VOCABULARY_SIZE,
    TfidfModel,
    filter_nonzero_vectors,
    build_posting_documents,
)
from vitaweave.plans.applications import compute_scores_and_quality
from vitaweave.plans.matching import (
    fit_on_postings,
    build_packed_posting_vectors,
    materialize_packed_vectors,
)
from vitaweave.plans.texts import cv_texts, with_texts
from vitaweave.session import materialize, materialize_all
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def _save_and_reload_model(
    store: Store, name: str, model: PipelineModel | None
) -> PipelineModel | None:
    if model is None:
        return None
    save_model(store, name, model)
    return load_model(store, name)


def _train_and_predict_labels(
    examples: DataFrame, store: Store, prefix: str
) -> DataFrame:
    examples = materialize(examples)
    model = _save_and_reload_model(
        store, f"{prefix}_model", classifiers.fit_classifier(examples)
    )
    predictions = store.write(
        f"{prefix}_predictions", classifiers.classify(model, examples).drop("tokens")
    )
    reports = {
        f"{prefix}_accuracy": classifiers.accuracy_by_label(predictions),
        f"{prefix}_confusion": classifiers.confusion_counts(predictions),
    }
    store.write_all(**reports)
    return predictions


def learn_categories(tables: Tables, store: Store) -> DataFrame:
    """Train a classifier and predict each posting's category from its text.

    Writes ``category_predictions``, ``category_model``, ``category_accuracy`` and ``category_confusion``.
    """
    tables.require("job_postings", "word_lists")
    examples = classifiers.category_examples(
        tables["job_postings"], tables.word_list("stop")
    )
    return _train_and_predict_labels(examples, store, "category")


def learn_levels(tables: Tables, store: Store) -> DataFrame:
    """Train a classifier and predict each posting's seniority level.

    Writes ``level_predictions``, ``level_model``, ``level_accuracy`` and ``level_confusion``.
    """
    return _train_and_predict_labels(
        classifiers.level_examples(tables["job_postings"]), store, "level"
    )


def route_cvs(tables: Tables, store: Store) -> DataFrame:
    """Classify each CV with a model trained on all labelled postings, and compare with the category applied to.

    Writes ``cv_routes``, ``routing_model`` and ``routing_agreement``.
    """
    tables.require("job_postings", "word_lists", "applications")
    postings = tables["job_postings"]
    stop_words = tables.word_list("stop")
    labelled = classifiers.category_examples(
        postings.filter("category_id IS NOT NULL"), stop_words
    )
    examples = materialize(labelled.withColumn("split_name", lit("train")))
    model = _save_and_reload_model(
        store, "routing_model", classifiers.fit_classifier(examples)
    )

    cvs = filter_readable(cv_texts(tables)).select(
        "cv_id", classifiers.content_tokens("text", stop_words)
    )
    predictions = classifiers.classify(model, cvs).selectExpr(
        "cv_id", "CAST(predicted AS INT) AS predicted_category"
    )
    applied_categories = applications.applied_categories(
        tables["applications"], postings
    )
    routes = store.write(
        "cv_routes", predictions.join(applied_categories, "cv_id", "left")
    )
    agreement = routes.filter("applied_category IS NOT NULL").selectExpr(
        "count(*) AS cvs",
        "avg(CAST(predicted_category = applied_category AS INT)) AS agreement",
    )
    store.write("routing_agreement", agreement)
    return routes


def learn_salaries(tables: Tables, store: Store) -> DataFrame:
    """Estimate each posting's salary in USD. Writes ``salary_estimates``, ``salary_model`` and ``salary_errors``."""
    examples = materialize(salary.salary_examples(tables["job_postings"]))
    model = _save_and_reload_model(
        store, "salary_model", salary.fit_salary_model(examples)
    )
    estimates = store.write("salary_estimates", salary.estimate_pay(model, examples))
    store.write("salary_errors", salary.pay_errors(estimates))
    return estimates


def learn_shortlisting(tables: Tables, store: Store) -> DataFrame:
    """Estimate each application's probability of being shortlisted.

    Writes ``shortlist_chances``, ``shortlist_model`` and ``shortlist_auc``, which compares the model
    with a similarity-only baseline on the test split.
    """
    scores, quality = compute_scores_and_quality(tables)
    cv_years = years_of_experience(tables["cv_fields"])
    requirements = parse_requirements(tables["job_postings"])
    examples = materialize(
        shortlisting.shortlist_examples(scores, quality, cv_years, requirements)
    )
    model = _save_and_reload_model(
        store, "shortlist_model", shortlisting.fit_shortlist_model(examples)
    )
    predictions = store.write(
        "shortlist_chances", shortlisting.shortlist_chances(model, examples)
    )
    test_predictions = predictions.filter("split_name = 'test'")
    store.write(
        "shortlist_auc",
        applications.auc_by_measure(test_predictions, ["probability", "score"]),
    )
    return predictions


def cluster_postings(
    tables: Tables,
    store: Store,
    families: int = clusters.DEFAULT_CLUSTER_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the postings by text similarity. Writes ``posting_clusters`` and ``cluster_centres``."""
    model = fit_on_postings(tables)
    vectors = filter_nonzero_vectors(
        materialize(build_packed_posting_vectors(model, tables["job_postings"]))
    )
    assignments, centroids = clusters.cluster_postings(
        vectors, MATCH_VOCABULARY_SIZE, families, seed
    )
    centroid_terms = clusters.describe_centres(centroids, model.vocabulary)
    return store.write_all(
        posting_clusters=assignments, cluster_centres=centroid_terms
    )["posting_clusters"]


def learn_topics(
    tables: Tables,
    store: Store,
    topic_count: int = topics.TOPIC_COUNT,
    seed: int = SEED,
    slots: int | None = TOKEN_SLOTS,
) -> DataFrame:
    """Fit a topic model on the postings.

    Writes ``topic_mixes``, ``topic_model``, ``topic_terms`` and ``postings_without_topics`` (with the reason).
    Terms are hashed into ``slots`` buckets. 0 or None disables hashing, so the model grows with the vocabulary.
    """
    tables.require("job_postings", "word_lists")
    bags_of_words = materialize(
        topics.bags_of_words(tables["job_postings"], tables.word_list("stop"))
    )
    model = _save_and_reload_model(
        store, "topic_model", topics.fit_topics(bags_of_words, topic_count, seed, slots)
    )
    postings_without_terms = tables["job_postings"].join(
        bags_of_words, "row_pos", "left_anti"
    )
    return store.write_all(
        topic_mixes=topics.topic_mixes(model, bags_of_words),
        topic_terms=topics.main_terms(model, bags_of_words),
        postings_without_topics=postings_without_terms.selectExpr(
            "row_pos", "'no terms but stop words' AS reason"
        ),
    )["topic_mixes"]


def match_by_meaning(
    tables: Tables,
    store: Store,
    k: int = SHORTLIST_LENGTH,
    dimensions: int = latent.DIMENSIONS,
    slots: int | None = TOKEN_SLOTS,
) -> DataFrame:
    """Find each CV's top ``k`` postings in a latent semantic space fitted on the postings.

    Writes ``latent_shortlists``, ``latent_vocabulary``, ``meaning_space`` and ``unreadable_cvs``. A CV
    that shares no term with any posting scores 0 against all of them. Terms are hashed into ``slots``
    buckets. 0 or None disables hashing, so the model grows with the vocabulary.
    """
    tables, postings = with_texts(tables), tables["job_postings"]
    model = TfidfModel.fit_all(
        build_posting_documents(postings), "row_pos", tables.word_list("stop"), slots
    )
    vocabulary = store.write("latent_vocabulary", model.vocabulary)
    (cv_vectors, posting_vectors), num_features = (
        materialize_packed_vectors(tables, replace(model, vocabulary=vocabulary)),
        slots or vocabulary.count(),
    )
    fitted_space = latent.fit_latent_space(posting_vectors, num_features, dimensions)
    latent_space = store.write_all(
        meaning_space=fitted_space, unreadable_cvs=problem_files(tables["cv_texts"])
    )["meaning_space"]
    embeddings = materialize_all(
        latent.project(cv_vectors, latent_space, num_features),
        latent.project(posting_vectors, latent_space, num_features),
    )
    matches = matching.with_posting_details(
        matching.nearest_postings(*embeddings, k), postings, "job_id", "title"
    )
    return store.write("latent_shortlists", matches)
