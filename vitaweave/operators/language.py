"""Language scoring: classify a checker's findings, compute their penalty and locate them in the text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from vitaweave.functions.characters import NON_WORD, WHITE_SPACE, WORD
from vitaweave.functions.numbers import round_tenth
from vitaweave.functions.text import clean_for_checking, or_empty, strip, word_count
from vitaweave.operators.names import mark_global
from vitaweave.operators.ranking import number_rows
from vitaweave.operators.skew import lookup_join

# Spacing and layout rules, which are triggered more often by text extraction than by the author.
COSMETIC_RULES = (
    "WHITESPACE_RULE",
    "COMMA_PARENTHESIS_WHITESPACE",
    "PUNCTUATION_PARAGRAPH_END",
    "UPPERCASE_SENTENCE_START",
    "HYPHENATION",
)
# Report placeholders for a finding without a rule or without suggestions.
NO_RULE = "<rule>"
NO_SUGGESTIONS = "<none>"
SUGGESTIONS_SHOWN = 5
FALLBACK_SNIPPET_LENGTH = 40

# Findings are joined to their text per passage. The join key is also salted for CVs with very many findings.
_PASSAGE_LENGTH = 8_192
_FINDINGS_PER_SALT = 4_096
_SALTS = 512


@dataclass(frozen=True)
class LanguageSettings:
    """``error_weight`` is the penalty per error per 100 words; ``extra_terms`` are allowed in every CV."""

    error_weight: float = 5.0
    ignored_rules: tuple[str, ...] = COSMETIC_RULES
    extra_terms: tuple[str, ...] = ()
    unwrap_hyphens: bool = True


def clean_texts(cvs: DataFrame, unwrap_hyphens: bool = True) -> DataFrame:
    """Return ``cv_id, clean_text, word_count``. All finding offsets are code point offsets into ``clean_text``."""
    cleaned = cvs.select(
        "cv_id", clean_for_checking("text", unwrap_hyphens).alias("clean_text")
    )
    return cleaned.withColumn("word_count", word_count("clean_text"))


def _salt() -> Column:
    return expr(f"pmod(issue_no div {_FINDINGS_PER_SALT}, {_SALTS})")


def is_cosmetic(
    rule_id: Column, ignored_rules: tuple[str, ...] = COSMETIC_RULES
) -> Column:
    """Return whether a finding's rule is ignored. A null rule is never ignored."""
    return coalesce(rule_id.isin(list(ignored_rules)), lit(False))


def with_snippets(issues: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Deduplicate the findings of cleaned CVs and add the trimmed ``snippet`` they flag and the ``text_length``.

    A finding without a length falls back to its context, and then to the text after its offset.
    Each group of nearby findings is joined only to the passage it needs, so a long CV is not copied
    or scanned once per finding.
    """
    offset = col("error_offset").cast("bigint")
    has_length = col("error_length") > 0
    salted = issues.withColumns(
        {
            "span": when(has_length, col("error_length")).otherwise(
                FALLBACK_SNIPPET_LENGTH
            ),
            "passage_start": offset - offset % _PASSAGE_LENGTH,
            "salt": _salt(),
        }
    )
    passage_key = ["cv_id", "passage_start", "salt"]
    passage_bounds = salted.groupBy(*passage_key).agg(
        F.max(offset + col("span")).alias("passage_end")
    )
    start, end = (
        least(bound, "text_length").cast("int")
        for bound in ("passage_start", "passage_end")
    )
    passages = (
        cleaned.withColumn("text_length", length("clean_text"))
        .join(passage_bounds, "cv_id")
        .select(
            *passage_key,
            "text_length",
            substring("clean_text", start + 1, end - start).alias("passage"),
        )
    )

    flagged_text = strip(
        substring(
            "passage", (offset - col("passage_start") + 1).cast("int"), col("span")
        )
    )
    context = nullif(strip("context"), lit(""))
    snippet = when(has_length, flagged_text).otherwise(coalesce(context, flagged_text))
    # Force a shuffle. On the streamed side of a broadcast join, each passage would be recomputed per finding.
    joined = salted.dropDuplicates(["cv_id", "issue_no"]).join(
        passages.hint("merge"), passage_key
    )
    return joined.select(*issues.columns, "text_length", snippet.alias("snippet"))


def triage(
    findings: DataFrame,
    allowed: DataFrame,
    global_terms: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
) -> DataFrame:
    """Add ``term`` (the lower-cased snippet) and ``verdict`` to the output of :func:`with_snippets`.

    The verdict is ``cosmetic`` for an ignored rule, ``allowed`` if the term is on the CV's allow list
    or the global one, and ``error`` otherwise.
    """
    findings = findings.withColumn("term", lower("snippet"))
    cv_terms = allowed.select("cv_id", "term", lit(True).alias("is_own"))
    is_extra = col("term").isin([term.lower() for term in settings.extra_terms])
    verdict = (
        when(is_cosmetic(col("rule_id"), settings.ignored_rules), "cosmetic")
        .when(isnotnull("is_own") | col("is_global") | is_extra, "allowed")
        .otherwise("error")
    )
    joined = lookup_join(
        mark_global(findings, global_terms), cv_terms, ["cv_id", "term"], "left"
    )
    return joined.select(*findings.columns, verdict.alias("verdict"))


def counted_errors(triaged: DataFrame) -> DataFrame:
    """Return the findings that count against the score."""
    return triaged.filter("verdict = 'error'")


def language_scores(
    texts: DataFrame, errors: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> DataFrame:
    """Return ``cv_id, word_count, error_count, density, language_score``. A CV without words scores 100."""
    error_counts = errors.groupBy("cv_id").agg(count("*").alias("error_count"))
    counts = (
        texts.select("cv_id", "word_count")
        .join(error_counts, "cv_id", "left")
        .fillna(0, "error_count")
    )
    density = zeroifnull(try_divide("error_count", "word_count") * 100)
    score = greatest(lit(0.0), 100.0 - settings.error_weight * density)
    return counts.withColumns(
        {"density": round_tenth(density), "language_score": round_tenth(score)}
    )


def _lines_by_passage(cleaned: DataFrame) -> DataFrame:
    """Return each line with its number and offsets, including the trailing LF, once per passage it overlaps."""
    lines = cleaned.select(
        "cv_id",
        posexplode(split("clean_text", "\n")).alias("lines_before", "source_line"),
    )
    running_window = (
        Window.partitionBy("cv_id")
        .orderBy("lines_before")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    passage_numbers = expr(
        f"sequence(line_start div {_PASSAGE_LENGTH}, line_end div {_PASSAGE_LENGTH})"
    )
    return (
        lines.withColumn("line_length", length("source_line"))
        .withColumn("line_end", F.sum(col("line_length") + 1).over(running_window) - 1)
        .withColumn("line_start", col("line_end") - col("line_length"))
        .withColumn("passage_no", explode(passage_numbers))
    )


def build_error_report(
    errors: DataFrame, cleaned: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the counted errors, numbered in reading order, with line, column, underlined source and suggestions.

    ``extra_columns`` are passed through to the result. ``errors`` is read more than once.
    """
    # Clamp an offset past the end of the text to the last line.
    clamped = errors.withColumn("anchor", least("error_offset", "text_length"))
    salted = clamped.withColumns(
        {"passage_no": expr(f"anchor div {_PASSAGE_LENGTH}"), "salt": _salt()}
    )
    passage_key = ["cv_id", "passage_no", "salt"]
    cvs_with_errors = cleaned.join(
        errors.select("cv_id").distinct().hint("merge"), "cv_id", "left_semi"
    )
    lines = _lines_by_passage(cvs_with_errors).join(
        salted.select(*passage_key).distinct(), ["cv_id", "passage_no"]
    )
    unused_columns = {"context", "snippet", "term", "verdict"}.difference(extra_columns)
    numbered = number_rows(
        salted.drop(*unused_columns),
        ["cv_id"],
        ["error_offset", "issue_no"],
        "error_no",
    )
    with_lines = numbered.join(lines, passage_key).filter(
        "anchor BETWEEN line_start AND line_end"
    )

    indent = (col("error_offset") - col("line_start")).cast("int")
    carets = concat(
        repeat(lit(" "), indent), repeat(lit("^"), greatest("error_length", lit(1)))
    )
    suggestions = array_join(
        F.slice(array_compact("replacements"), 1, SUGGESTIONS_SHOWN), ", "
    )
    return with_lines.select(
        "cv_id",
        col("error_no").cast("int"),
        "issue_no",
        (col("lines_before") + 1).alias("line_no"),
        (indent + 1).alias("col_no"),
        coalesce("rule_id", lit(NO_RULE)).alias("rule_id"),
        "source_line",
        carets.alias("carets"),
        or_empty("message").alias("message"),
        coalesce(nullif(suggestions, lit("")), lit(NO_SUGGESTIONS)).alias(
            "suggestions"
        ),
        or_empty("issue_type").alias("issue_type"),
        *extra_columns,
    )


def readability(cleaned: DataFrame) -> DataFrame:
    """Return ``cv_id, word_chars, words, sentences, ari`` (Automated Readability Index; Smith and Senter, 1967)."""
    segments = split("clean_text", f"[.!?](?={WHITE_SPACE})")
    counts = cleaned.select(
        "cv_id",
        length(regexp_replace("clean_text", f"{NON_WORD}+", ""))
        .cast("bigint")
        .alias("word_chars"),
        col("word_count").alias("words"),
        size(F.filter(segments, lambda segment: segment.rlike(WORD)))
        .cast("bigint")
        .alias("sentences"),
    )
    ari = (
        4.71 * try_divide("word_chars", "words")
        + 0.5 * try_divide("words", "sentences")
        - 21.43
    )
    return counts.withColumn("ari", ari)


def rule_statistics(triaged: DataFrame) -> DataFrame:
    """Return each rule's finding counts by verdict, number of CVs with errors and most frequent error term."""
    findings = triaged.withColumn("rule_id", coalesce("rule_id", lit(NO_RULE)))
    verdicts = {"cosmetic": "cosmetic", "allowed": "allowed", "errors": "error"}
    per_term = findings.groupBy("rule_id", "term").agg(
        *(
            count_if(col("verdict") == verdict).alias(name)
            for name, verdict in verdicts.items()
        )
    )
    top_term = F.min(when(col("errors") > 0, struct(-col("errors"), "term")))["term"]
    per_rule = per_term.groupBy("rule_id").agg(
        *(F.sum(name).alias(name) for name in verdicts), top_term.alias("top_snippet")
    )
    cv_counts = (
        counted_errors(findings)
        .groupBy("rule_id")
        .agg(count_distinct("cv_id").alias("cvs_with_errors"))
    )
    joined = per_rule.join(cv_counts, "rule_id", "left").fillna(0, "cvs_with_errors")
    return joined.select("rule_id", *verdicts, "cvs_with_errors", "top_snippet")


def allow_list_candidates(
    errors: DataFrame,
    files: DataFrame,
    allowed: DataFrame,
    skills: DataFrame,
    min_files: int = 3,
) -> DataFrame:
    """Return terms counted as misspellings in at least ``min_files`` distinct files, with evidence they are valid."""
    frequent_terms = (
        errors.filter("issue_type = 'misspelling' AND term != ''")
        .groupBy("cv_id", "term")
        .count()
        .join(files.select("cv_id", "file_path"), "cv_id")
        .groupBy("term")
        .agg(count_distinct("file_path").alias("files"), F.sum("count").alias("flags"))
        .filter(col("files") >= min_files)
    )
    known_skills = skills.selectExpr("skill AS term", "true AS is_skill").distinct()
    tagged_counts = (
        allowed.filter("from_tagger")
        .groupBy("term")
        .agg(count("*").alias("tagged_cvs"))
    )
    return (
        frequent_terms.join(known_skills, "term", "left")
        .join(tagged_counts, "term", "left")
        .fillna(0)
        .fillna(False)
    )
