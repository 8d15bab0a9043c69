"""Jobs that load the postings feed, validate postings and build model features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode

from vitaweave.operators import postings, skills
from vitaweave.operators.tfidf import (
    FEATURE_FIELDS,
    FEATURE_VOCABULARY_SIZE,
    build_posting_documents,
)
from vitaweave.plans.feed import parsed_once
from vitaweave.plans.matching import fit_on_postings
from vitaweave.session import run_concurrently, materialize
from vitaweave.sources.listings import accepted_records, rejected_records
from vitaweave.sources.schemas import validate_table_schema
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def load_feed(tables: Tables, store: Store) -> DataFrame:
    """Parse the raw feed. Writes ``feed_postings``, ``feed_quarantine`` and ``feed_counts``.

    Returns every record with its status.
    """
    parsed = parsed_once(tables["job_feed"])
    store.write_all(
        feed_postings=accepted_records(parsed).drop("raw_record"),
        feed_quarantine=rejected_records(parsed),
        feed_counts=parsed.groupBy("file_name", "status").agg(
            count("*").alias("records")
        ),
    )
    return parsed


def validate_postings(tables: Tables, store: Store) -> DataFrame:
    """Flag duplicate postings and those with data quality problems that would degrade matching.

    Writes ``sound_postings``, ``flagged_postings`` and ``problem_counts``, and returns one row per
    posting and problem.
    """
    tables.require("job_postings", "word_lists")
    validate_table_schema(tables["job_postings"], "job_postings")
    checked_postings = materialize(
        postings.with_problems(tables["job_postings"], tables.word_list("stop"))
    )
    problems = checked_postings.select(
        "row_pos", explode("problems").alias("problem"), "job_id"
    )
    store.write_all(
        sound_postings=checked_postings.filter("size(problems) = 0").drop("problems"),
        flagged_postings=checked_postings.filter("size(problems) > 0"),
        problem_counts=problems.groupBy("problem").agg(count("*").alias("postings")),
    )
    return problems


def build_features(
    tables: Tables,
    store: Store,
    vocabulary_size: int = FEATURE_VOCABULARY_SIZE,
    skill_count: int = skills.TOP_SKILL_COUNT,
) -> DataFrame:
    """Build a TF-IDF vector and skill indicator features for each posting.

    Writes ``posting_features``, ``feature_vocabulary`` and ``top_skills``.
    """
    job_postings = tables["job_postings"]
    model, top_skills = run_concurrently(
        tables.spark,
        partial(fit_on_postings, tables, FEATURE_FIELDS, vocabulary_size),
        partial(
            store.write, "top_skills", skills.top_skills(job_postings, skill_count)
        ),
    )
    skill_names = [
        row.skill for row in top_skills.orderBy("skill_rank").take(skill_count)
    ]
    vectors = model.transform(
        build_posting_documents(job_postings, FEATURE_FIELDS), "row_pos"
    )
    features = postings.build_feature_table(job_postings, vectors, skill_names)
    return store.write_all(
        posting_features=features, feature_vocabulary=model.vocabulary
    )["posting_features"]
