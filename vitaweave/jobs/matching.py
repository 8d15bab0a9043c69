"""Jobs that match CVs to postings using either a per-CV model or a saved shared model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from vitaweave.operators import matching
from vitaweave.operators.extraction import problem_files, filter_readable
from vitaweave.operators.matching import SHORTLIST_LENGTH
from vitaweave.operators.search import validate_k
from vitaweave.operators.skills import skill_gaps
from vitaweave.operators.tfidf import (
    MATCH_FIELDS,
    MATCH_VOCABULARY_SIZE,
    TfidfModel,
    pack,
    build_posting_documents,
)
from vitaweave.plans.matching import MatchPlan, catalog_digest
from vitaweave.plans.texts import cv_texts, with_texts
from vitaweave.session import (
    run_concurrently,
    materialize,
    materialize_all,
    create_single_row_df,
)
from vitaweave.sources.schemas import require_columns
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def match_cvs(tables: Tables, store: Store, k: int = SHORTLIST_LENGTH) -> DataFrame:
    """Find each CV's top ``k`` postings using a per-CV model.

    Writes ``shortlists``, ``unreadable_cvs`` and ``shortlist_origin``, which records ``k`` and a
    fingerprint of the postings.
    """
    validate_k(k)
    require_columns(
        tables["job_postings"], ["row_pos", "job_id", *MATCH_FIELDS], "job_postings"
    )
    plan = MatchPlan(tables)
    write_outputs = partial(
        store.write_all,
        shortlists=lambda: plan.shortlists(k),
        unreadable_cvs=problem_files(plan.texts),
    )
    outputs, fingerprint = run_concurrently(
        tables.spark, write_outputs, partial(catalog_digest, tables)
    )
    store.write(
        "shortlist_origin",
        create_single_row_df(tables.spark, k=k, made_from=fingerprint),
    )
    return outputs["shortlists"]


def report_matches(
    tables: Tables,
    store: Store,
    k: int = SHORTLIST_LENGTH,
    by_experience: bool = True,
    by_seniority: bool = False,
) -> DataFrame:
    """Report each CV's top ``k`` postings, weighted by experience, with matched and missing skills.

    Writes ``match_report`` and ``unreadable_cvs``. Without weighting, the ranking is the same as :func:`match_cvs`.
    """
    validate_k(k)
    plan = MatchPlan(with_texts(tables))
    report = plan.report(k, by_experience, by_seniority)
    return store.write_all(
        match_report=report, unreadable_cvs=problem_files(plan.texts)
    )["match_report"]


def explain_shortlists(tables: Tables, store: Store, k: int | None = None) -> DataFrame:
    """Explain the stored ``shortlists`` of a match run, recomputing only CVs with fewer than ``k`` matches.

    ``k`` defaults to the value used by that run. Writes ``match_terms``, ``match_skills`` and ``skill_gaps``.
    """
    plan = MatchPlan(with_texts(tables.require("shortlists")))
    matches = materialize(plan.known_shortlists(k))
    outputs = store.write_all(
        match_terms=lambda: matching.explain_matches(matches, *plan.sides),
        match_skills=lambda: plan.with_skill_overlap(matches),
    )
    store.write("skill_gaps", skill_gaps(outputs["match_skills"]))
    return outputs["match_terms"]


def fit_shared_model(
    tables: Tables, store: Store, vocabulary_size: int = MATCH_VOCABULARY_SIZE
) -> DataFrame:
    """Fit the shared TF-IDF model on the postings. Writes ``shared_vocabulary`` and ``shared_stop_words``."""
    tables.require("job_postings", "word_lists")
    documents = build_posting_documents(tables["job_postings"])
    model = TfidfModel.fit(
        documents, "row_pos", tables.word_list("stop"), vocabulary_size
    )
    return store.write_all(
        shared_vocabulary=model.vocabulary, shared_stop_words=model.stop_words
    )["shared_vocabulary"]


def load_shared_model(store: Store) -> TfidfModel:
    """Load the model saved by :func:`fit_shared_model`."""
    return TfidfModel(store.read("shared_vocabulary"), store.read("shared_stop_words"))


def vectorize_postings(tables: Tables, store: Store) -> DataFrame:
    """Apply the saved model to the postings. Writes ``posting_vectors``."""
    documents = build_posting_documents(tables["job_postings"])
    return store.write(
        "posting_vectors", load_shared_model(store).transform(documents, "row_pos")
    )


def vectorize_cvs(tables: Tables, store: Store) -> DataFrame:
    """Apply the saved model to the readable CVs. Writes ``cv_vectors``."""
    return store.write(
        "cv_vectors",
        load_shared_model(store).transform(filter_readable(cv_texts(tables)), "cv_id"),
    )


def match_with_shared_model(
    tables: Tables, store: Store, k: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Find each CV's top ``k`` postings using the saved model and posting vectors. Writes ``shared_shortlists``."""
    validate_k(k)
    postings = tables["job_postings"]
    # Postings without terms have no stored vector rows; the left join keeps them as candidates with a score of 0.
    cv_vectors, posting_vectors = materialize_all(
        load_shared_model(store).packed(filter_readable(cv_texts(tables)), "cv_id"),
        postings.select("row_pos").join(
            pack(store.read("posting_vectors"), "row_pos"), "row_pos", "left"
        ),
    )
    matches = matching.nearest_postings(cv_vectors, posting_vectors, k)
    return store.write(
        "shared_shortlists", matching.with_posting_details(matches, postings, "job_id")
    )
