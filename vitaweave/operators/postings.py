"""Posting preprocessing: text normalization, requirement parsing, model features and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from vitaweave.functions.requirements import currency, experience_range, salary_range
from vitaweave.functions.skills import parse_skills, parse_clean_skills
from vitaweave.functions.text import join_fields, normalize, or_empty, strip, terms
from vitaweave.operators.skew import lookup_join
from vitaweave.operators.skills import skill_indicators
from vitaweave.operators.tfidf import FEATURE_FIELDS, MATCH_FIELDS, remove_stop_words
from vitaweave.sources.schemas import quote_identifier

UNSTATED_SALARY = "0-0"


def normalized_texts(postings: DataFrame) -> DataFrame:
    """Return ``row_pos, feature_text, match_text``. Only ``match_text`` includes the skills column."""
    return postings.select(
        "row_pos",
        normalize(join_fields(*FEATURE_FIELDS)).alias("feature_text"),
        normalize(join_fields(*MATCH_FIELDS)).alias("match_text"),
    )


def parse_requirements(postings: DataFrame) -> DataFrame:
    """Return ``row_pos, min_years, max_years, salary_low, salary_high, currency``, with nulls where parsing fails."""
    parsed = postings.select(
        "row_pos",
        experience_range("experience").alias("years"),
        salary_range("salary").alias("salary"),
        currency("salary_unit").alias("currency"),
    )
    return parsed.select("row_pos", "years.*", "salary.*", "currency")


def current_postings(postings: DataFrame, *columns: str) -> DataFrame:
    """Return ``job_id, row_pos`` and ``columns`` from each job's latest row, which is the one that CVs apply to."""
    latest_cols = (max_by(name, "row_pos").alias(name) for name in columns)
    return (
        postings.filter("job_id IS NOT NULL")
        .groupBy("job_id")
        .agg(F.max("row_pos").alias("row_pos"), *latest_cols)
    )


def build_feature_table(
    postings: DataFrame, vectors: DataFrame, skill_names: Sequence[str]
) -> DataFrame:
    """Return ``row_pos, feature_text, skills, term_vector`` and one 0/1 indicator column per skill, in that order."""
    entries = sort_array(collect_list(struct("term", "weight")))
    term_vectors = vectors.groupBy("row_pos").agg(entries.alias("entries"))
    features = postings.join(term_vectors.hint("merge"), "row_pos", "left").select(
        "row_pos",
        normalize(join_fields(*FEATURE_FIELDS)).alias("feature_text"),
        parse_skills("required_skills").alias("skills"),
        map_from_entries(coalesce("entries", array())).alias("term_vector"),
    )
    return features.select("*", *skill_indicators(col("skills"), skill_names))


def unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot :func:`build_feature_table` output to the fixed schema ``row_pos, kind, feature, feature_value``."""
    indicators = [
        struct(
            lit("skill"),
            lit(name.removeprefix("skill_")),
            col(quote_identifier(name)).alias("held"),
        )
        for name in features.columns
        if name.startswith("skill_")
    ]
    entries = map_entries("term_vector")
    weights = transform(
        entries, lambda entry: struct(lit("term"), entry["key"], entry["value"])
    )
    schema = "array<struct<kind:string,feature:string,feature_value:double>>"
    return features.select(
        "row_pos", inline(concat(weights.cast(schema), array(*indicators).cast(schema)))
    )


def corpus_profile(
    postings: DataFrame, vocabulary: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Summarize the document-term matrix in one row: shape, sparsity, ten sample features and the first five texts."""
    posting_count = postings.select(count("*")).scalar()
    features = vocabulary.select(sort_array(collect_list("term"))).scalar()
    first_rows = normalized_texts(postings.orderBy("row_pos").limit(5))
    preview = first_rows.select(
        sort_array(collect_list(struct("row_pos", "feature_text")))["feature_text"]
    )
    nonzero_counts = (
        vectors.groupBy("row_pos")
        .count()
        .agg(count("*").alias("filled_rows"), F.sum("count").alias("cells"))
    )
    return nonzero_counts.select(
        posting_count.alias("postings"),
        size(features).alias("features"),
        zeroifnull("cells").alias("filled_cells"),
        (posting_count - col("filled_rows")).alias("empty_postings"),
        F.slice(features, 1, 10).alias("sample_features"),
        preview.scalar().alias("preview_texts"),
    )


def with_problems(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``problems``, the failed checks that would cause poor or duplicate matches; empty for a valid posting."""
    tokens = postings.select(
        "row_pos", explode(terms(join_fields(*MATCH_FIELDS))).alias("term")
    )
    rows_with_terms = (
        remove_stop_words(tokens, stop_words)
        .select("row_pos", lit(True).alias("has_terms"))
        .distinct()
    )
    latest_rows = current_postings(postings).withColumnRenamed(
        "row_pos", "last_row_pos"
    )
    checks = {
        "missing_id": isnull("job_id"),
        "superseded": col("row_pos") < col("last_row_pos"),
        "missing_title": strip(or_empty("title")) == "",
        "no_terms": isnull("has_terms"),
        "no_skills": size(parse_clean_skills("required_skills")) == 0,
        "bad_experience": isnotnull("experience")
        & experience_range("experience").isNull(),
        "bad_salary": (col("salary") != UNSTATED_SALARY)
        & salary_range("salary").isNull(),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    joined = lookup_join(postings, latest_rows, "job_id", "left").join(
        rows_with_terms, "row_pos", "left"
    )
    return joined.select(*postings.columns, problems.alias("problems"))
