"""Queries that match CVs and postings, in both directions and by several similarity measures.

Queries downstream of the top matches read them from the ``shortlists`` table if the data directory has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs import matching as jobs
from vitaweave.learning.approximate import approximate_nearest_postings
from vitaweave.operators import market, matching, reposts, skills
from vitaweave.operators.extraction import filter_readable
from vitaweave.operators.matching import SHORTLIST_LENGTH
from vitaweave.operators.postings import parse_requirements
from vitaweave.operators.ranking import latest_per_key
from vitaweave.operators.structure import years_of_experience
from vitaweave.operators.tfidf import MATCH_VOCABULARY_SIZE, filter_nonzero_vectors
from vitaweave.plans.matching import (
    MatchPlan,
    fit_on_postings,
    build_packed_posting_vectors,
    materialize_packed_vectors,
    build_posting_index,
)
from vitaweave.plans.texts import cv_texts, detect_cv_skills, with_texts
from vitaweave.session import materialize
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def match_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's top five postings by TF-IDF cosine similarity, fitted on all postings plus that CV."""
    return jobs.match_cvs(Tables(spark, data_dir), Store.scratch(spark))


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's top five postings weighted by the experience in its text, with CV and posting skills."""
    return jobs.report_matches(Tables(spark, data_dir), Store.scratch(spark))


def match_top_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's top five vacancies, deduplicating each repost group to its latest posting."""
    plan = MatchPlan(Tables(spark, data_dir))
    repost_groups = reposts.repost_groups(
        plan.postings,
        build_packed_posting_vectors(fit_on_postings(plan.tables), plan.postings),
    )
    cv_models, postings = plan.sides
    vacancies = materialize(
        postings.join(repost_groups.filter("is_newest"), "row_pos", "left_semi")
    )
    return matching.with_posting_details(
        matching.best_postings(cv_models, vacancies), plan.postings, "job_id", "title"
    )


def per_cv_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary and IDF weights of each per-CV model."""
    tables = Tables(spark, data_dir)
    index = build_posting_index(tables)
    return index.vocabularies(index.fit(filter_readable(cv_texts(tables))))


def match_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's contribution to the score of each top match."""
    plan = MatchPlan(Tables(spark, data_dir))
    return matching.explain_matches(materialize(plan.known_shortlists()), *plan.sides)


def match_skill_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched and missing required skills for each of a CV's top matches."""
    plan = MatchPlan(with_texts(Tables(spark, data_dir)))
    return plan.with_skill_overlap(
        plan.known_shortlists().select("cv_id", "match_rank", "row_pos")
    )


def skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three missing skills that would most improve each CV's top matches."""
    return skills.skill_gaps(match_skill_overlap(spark, data_dir))


def match_experience_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's top five postings, penalising jobs that require more years of experience than it shows."""
    plan = MatchPlan(Tables(spark, data_dir))
    experience_years = years_of_experience(plan.tables["cv_fields"])
    return matching.best_postings_for_experience(
        *plan.sides, experience_years, parse_requirements(plan.postings)
    )


def job_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each posting's recommendations, including zero counts, and the applications from those CVs."""
    plan = MatchPlan(Tables(spark, data_dir))
    return matching.posting_exposure(
        plan.postings, plan.known_shortlists(), plan.tables["applications"]
    )


def match_by_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's top five postings by coverage of required skills."""
    tables = Tables(spark, data_dir)
    cv_skills = skills.collect_skill_lists(detect_cv_skills(tables))
    return matching.best_postings_by_skills(
        cv_skills, skills.required_skills(tables["job_postings"])
    )


def cv_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's L2-normalised TF-IDF vector under the persisted shared model."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    jobs.fit_shared_model(tables, store)
    return jobs.vectorize_cvs(tables, store).drop("term_rank")


def match_shared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's top five postings under one shared model, so that scores are comparable across CVs."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    jobs.fit_shared_model(tables, store)
    jobs.vectorize_postings(tables, store)
    return jobs.match_with_shared_model(tables, store)


def match_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's approximate top five postings under the shared model, scoring only a subset of pairs."""
    tables = Tables(spark, data_dir)
    cvs, postings = materialize_packed_vectors(tables, fit_on_postings(tables))
    return approximate_nearest_postings(
        filter_nonzero_vectors(cvs), postings, MATCH_VOCABULARY_SIZE
    )


def job_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's top five CVs, including non-applicants, using each file's latest readable version."""
    tables = Tables(spark, data_dir)
    cvs, postings = materialize_packed_vectors(tables, fit_on_postings(tables))
    versions = (
        tables["cv_files"]
        .select("cv_id", "file_path", "uploaded_at")
        .join(cvs, "cv_id", "left_semi")
    )
    latest_versions = latest_per_key(versions, "file_path", ["uploaded_at", "cv_id"])
    candidates = materialize(cvs.join(latest_versions, "cv_id", "left_semi"))
    top_candidates = matching.nearest_cvs(
        postings, "row_pos", candidates, SHORTLIST_LENGTH, "candidate_rank"
    )
    return top_candidates.select("row_pos", "candidate_rank", "cv_id", "score")


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's five most similar postings, excluding those for the same job."""
    tables = Tables(spark, data_dir)
    vectors = build_packed_posting_vectors(
        fit_on_postings(tables), tables["job_postings"]
    )
    return matching.similar_postings(
        filter_nonzero_vectors(vectors), tables["job_postings"]
    )


def cv_vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms across all CVs, flagging those missing from the posting vocabulary."""
    tables = Tables(spark, data_dir)
    model = fit_on_postings(tables)
    return market.top_cv_terms(
        filter_readable(cv_texts(tables)), model.stop_words, model.vocabulary
    )
