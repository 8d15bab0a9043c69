"""Queries for CV language quality: text cleaning, name extraction, issue detection and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.functions import text
from vitaweave.jobs.quality import (
    check_grammar,
    proofread_cvs,
    report_language_errors,
    score_language,
)
from vitaweave.operators import language, names, proofing
from vitaweave.operators.extraction import filter_lossless
from vitaweave.operators.phrase_rules import phrase_issues
from vitaweave.operators.skills import explode_by_skill
from vitaweave.plans.quality import QualityPlan, load_lexicons, find_misspellings
from vitaweave.plans.texts import cv_texts
from vitaweave.session import materialize
from vitaweave.sources.defaults import with_phrase_rules
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def _get_clean_texts(tables: Tables) -> DataFrame:
    return language.clean_texts(filter_lossless(cv_texts(tables)))


def _build_quality_plan(spark: SparkSession, data_dir: str) -> QualityPlan:
    return QualityPlan(
        Tables(spark, data_dir).require("cv_issues", "cv_terms", "word_lists")
    )


def unicode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand ligatures and remove invisible characters in each CV's full text, e.g. for search indexing."""
    return filter_lossless(cv_texts(Tables(spark, data_dir))).select(
        "cv_id", text.repair_unicode("text").alias("text")
    )


def hyphen_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejoin hyphenated compounds split across lines in the Unicode-repaired texts."""
    return unicode_repair(spark, data_dir).withColumn(
        "text", text.unwrap_hyphens("text")
    )


def contact_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove email addresses, URLs and phone numbers from the unwrapped texts, preserving all lines."""
    return hyphen_unwrap(spark, data_dir).withColumn(
        "text", text.strip_contacts("text")
    )


def cv_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CV's cleaned text (Unicode repaired, contact details removed) and its word count."""
    return _get_clean_texts(Tables(spark, data_dir))


def readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CV's Automated Readability Index."""
    return language.readability(_get_clean_texts(Tables(spark, data_dir)))


def acronym_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the acronyms from each CV."""
    return names.extract_acronyms(filter_lossless(cv_texts(Tables(spark, data_dir))))


def entity_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names and proper nouns from each CV without an external tagger."""
    tables = Tables(spark, data_dir)
    return names.extract_proper_names(
        filter_lossless(cv_texts(tables)), tables.word_list("known_name")
    )


def allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and acronyms that suppress issues in each CV, with their source."""
    tables = Tables(spark, data_dir)
    cv_allow_list = names.build_allow_list(
        filter_lossless(cv_texts(tables)), tables["cv_terms"]
    )
    return names.mark_global(cv_allow_list, tables.word_list("global_term"))


def issue_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each grammar checker issue as cosmetic, an allowed name or an error."""
    return (
        _build_quality_plan(spark, data_dir)
        .triage()
        .select("cv_id", "issue_no", "snippet", "verdict")
    )


def language_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CV's error rate per 100 words and the resulting language score."""
    return score_language(Tables(spark, data_dir), Store.scratch(spark))


def language_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counted errors in reading order, each underlined in its source line, with suggestions."""
    return report_language_errors(Tables(spark, data_dir), Store.scratch(spark))


def cv_proofread(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the errors found by the built-in checker in reading order, with positions and corrections."""
    return proofread_cvs(Tables(spark, data_dir), Store.scratch(spark))


def issue_rule_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and penalized CVs per grammar rule, for tuning the list of ignored rules."""
    triaged_issues = (
        _build_quality_plan(spark, data_dir)
        .triage()
        .select("cv_id", "rule_id", "term", "verdict")
    )
    return language.rule_statistics(materialize(triaged_issues))


def allow_list_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words counted as misspellings in many distinct files, as candidates for the global allow list."""
    plan = _build_quality_plan(spark, data_dir)
    allowed_terms = names.build_allow_list(
        filter_lossless(plan.texts), plan.tagged_terms()
    )
    skills = explode_by_skill(plan.tables["job_postings"])
    return language.allow_list_candidates(
        plan.errors(), plan.tables["cv_files"], allowed_terms, skills
    )


def cv_language_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language used to spell-check each CV."""
    tables = Tables(spark, data_dir)
    return proofing.detect_languages(
        _get_clean_texts(tables), load_lexicons(tables)
    ).drop("unknown")


def spelling_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word that is not in the lexicon of its CV's language, with its position."""
    tables = Tables(spark, data_dir)
    return find_misspellings(tables, materialize(_get_clean_texts(tables)))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five corrections for every distinct out-of-vocabulary word."""
    tables = Tables(spark, data_dir)
    return proofing.suggest_spellings(
        find_misspellings(tables, materialize(_get_clean_texts(tables))),
        load_lexicons(tables),
    )


def rule_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grammar and typography issues found by the built-in rules."""
    issues = proofing.rule_issues(_get_clean_texts(Tables(spark, data_dir)))
    return issues.select(
        "cv_id", "rule_id", "error_offset", "error_length", "snippet", "issue_type"
    )


def phrase_rule_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases flagged by the phrase rules for each CV's language, with their replacements."""
    tables = with_phrase_rules(Tables(spark, data_dir))
    clean_texts = materialize(_get_clean_texts(tables))
    return phrase_issues(
        clean_texts,
        proofing.detect_languages(clean_texts, load_lexicons(tables)),
        tables["phrase_rules"],
    )


def grammar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check spelling, grammar and typography in all CVs and return the stored issues in the ``cv_issues`` schema."""
    return check_grammar(Tables(spark, data_dir), Store.scratch(spark))
