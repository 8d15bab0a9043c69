"""Table-driven grammar checks, supporting any number of rules and languages.

A rule has a ``lang`` (null for all languages), a ``rule_id``, an ``issue_type``, a ``message``, the incorrect
``phrase``, its ``replacements``, and an optional ``followed_by`` regex that must match the start of the next
word. Phrases are matched with a join on word n-grams, so the cost doesn't grow with the number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    explode,
    expr,
    format_string,
    get,
    isnull,
    lead,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sequence,
    size,
    split,
    when,
)

from vitaweave.operators.skew import lookup_join

_WORD_CHARACTER = r"\p{L}\p{M}\p{N}'’"
_GAP_AND_WORD = rf"\G([^{_WORD_CHARACTER}]*+)([{_WORD_CHARACTER}]++)"


def phrase_issues(
    clean_cvs: DataFrame, languages: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``cv_id, rule_id, issue_type, message, error_offset, error_length, snippet, replacements`` per match.

    Phrases match case-insensitively on whole words separated by single spaces, in CVs whose detected
    language matches the rule's. Replacements are capitalised if the matched text is. Rules without a
    phrase are ignored, and duplicate rules are dropped.
    """
    normalized_phrase = lower(
        array_join(regexp_extract_all("phrase", lit(_GAP_AND_WORD), 2), " ")
    )
    rules = rules.select(
        "rule_id",
        "issue_type",
        "message",
        "replacements",
        "followed_by",
        "lang",
        "phrase",
    )
    rules = (
        rules.withColumn("phrase", normalized_phrase)
        .filter("phrase != ''")
        .withColumnRenamed("lang", "only_in")
        .distinct()
    )
    max_words = rules.agg(F.max(size(split("phrase", " ")))).first()[0] or 1

    candidates = lookup_join(
        _extract_phrases(clean_cvs, max_words), rules, "phrase"
    ).join(languages.select("cv_id", "lang"), "cv_id")
    next_word_matches = regexp_like(
        "next_word", format_string("(?iu)^(?:%s)", "followed_by")
    )
    matches = candidates.filter("only_in IS NULL OR only_in = lang").filter(
        isnull("followed_by") | next_word_matches
    )
    capitalised = expr(
        "transform(replacements, fix -> upper(left(fix, 1)) || substr(fix, 2))"
    )
    replacements = when(col("snippet").rlike(r"^\p{Lu}"), capitalised).otherwise(
        col("replacements")
    )
    span_cols = "error_offset", length("snippet").alias("error_length"), "snippet"
    return matches.select(
        "cv_id",
        "rule_id",
        "issue_type",
        "message",
        *span_cols,
        replacements.alias("replacements"),
    )


def _extract_phrases(clean_cvs: DataFrame, max_words: int) -> DataFrame:
    """Return ``cv_id, error_offset, snippet, phrase, next_word`` per space-separated n-gram of up to ``max_words``."""
    separators, words = (
        regexp_extract_all("clean_text", lit(_GAP_AND_WORD), group) for group in (1, 2)
    )
    tokens = clean_cvs.select(
        "cv_id",
        posexplode(arrays_zip(separators.alias("gap"), words.alias("word"))).alias(
            "at", "it"
        ),
    )
    # Each CV's tokens come from a single row of text, which bounds the size of a window partition.
    window = Window.partitionBy("cv_id").orderBy("at")
    end_offset = F.sum(length("it.gap") + length("it.word")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    adjacent_word = when(col("it.gap") == " ", col("it.word"))
    lookahead = array(
        "it.word",
        *(lead(adjacent_word, step).over(window) for step in range(1, max_words + 1)),
    )
    with_offsets = tokens.select(
        "cv_id",
        (end_offset - length("it.word")).cast("int").alias("error_offset"),
        lookahead.alias("ahead"),
    )
    ngrams = with_offsets.withColumn("size", explode(sequence(lit(1), lit(max_words))))
    snippet = array_join(F.slice("ahead", 1, col("size")), " ", "\n")
    text_cols = (
        snippet.alias("snippet"),
        lower(snippet).alias("phrase"),
        get("ahead", "size").alias("next_word"),
    )
    return ngrams.select("cv_id", "error_offset", *text_cols)
