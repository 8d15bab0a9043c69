"""Built-in proofreading: language detection, lexicon-based spell checking and regex rules.

Lexicons are DataFrames with ``lang`` and a lowercase ``entry``. Input texts come from
:func:`vitaweave.operators.language.clean_texts`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    posexplode_outer,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from vitaweave.functions.characters import WORD, WORD_END, WORD_START
from vitaweave.functions.text import find_all
from vitaweave.operators.ranking import top_per_group
from vitaweave.sources.schemas import conform_to_schema

MAX_EDITS = 2
SPELLING_RULE = "SPELLING"
CHECKED_WORD = r"\p{L}{2,}"

# Cleaning strips the byte-order mark, so it is a safe delimiter in cleaned text.
_SPLIT_MARKER = "\ufeff"


@dataclass(frozen=True)
class Rule:
    """A rule that flags every non-empty match of ``pattern``, a Java regular expression."""

    rule_id: str
    pattern: str
    message: str
    issue_type: str


DEFAULT_RULES = (
    Rule(
        "DOUBLED_WORD",
        rf"{WORD_START}(\p{{L}}++) \1{WORD_END}",
        "This word is written twice.",
        "duplication",
    ),
    Rule(
        "ARTICLE_FORM",
        f"(?=a ){WORD_START}a [aeio]{WORD}*+",
        "Write 'an' before a vowel sound.",
        "grammar",
    ),
    Rule(
        "SMALL_PRONOUN",
        f"(?=i){WORD_START}i{WORD_END}",
        "The pronoun 'I' takes a capital.",
        "typographical",
    ),
    Rule(
        "REPEATED_SIGN",
        "[!?,;]{2,}",
        "One punctuation mark is enough.",
        "typographical",
    ),
    Rule("WHITESPACE_RULE", " {2,}", "One space is enough.", "whitespace"),
    Rule(
        "COMMA_PARENTHESIS_WHITESPACE",
        " [,)]",
        "No space goes before this mark.",
        "whitespace",
    ),
)


def _split_keeping_matches(pattern: str) -> Column:
    """Split ``clean_text`` into alternating unmatched and matched segments, evaluating the pattern once."""
    # A caller's pattern may match the empty string, but must not do so inside a surrogate pair.
    marked = regexp_replace(
        "clean_text",
        rf"(?:{pattern})(?![\x{{DC00}}-\x{{DFFF}}])",
        f"{_SPLIT_MARKER}$0{_SPLIT_MARKER}",
    )
    return split(marked, _SPLIT_MARKER)


def _with_offsets(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per selected non-empty match in ``pieces``, with its offset and length in code points.

    ``wanted`` holds the zero-based indices of the selected matches, in ascending order. Offsets are
    running sums of segment lengths, because ``regexp_instr`` counts an emoji as two characters.
    """
    matches = texts.selectExpr(
        "*", "posexplode_outer(wanted) AS (place, match_no)"
    ).selectExpr(
        *keys,
        "place",
        "2 * nvl(get(wanted, place - 1), -1) + 2 AS passed",
        "length(array_join(slice(pieces, passed + 1, 2 * match_no + 1 - passed), '')) AS gap_length",
        "get(pieces, 2 * match_no + 1) AS snippet",
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum(col("gap_length") + col("error_length")).over(running_window) - col(
        "error_length"
    )
    with_length = matches.filter("snippet IS NOT NULL").withColumn(
        "error_length", length("snippet")
    )
    with_offset = with_length.withColumn("error_offset", offset.cast("int"))
    return with_offset.filter("error_length > 0").select(
        *keys, "error_offset", "error_length", "snippet"
    )


def rule_issues(texts: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Apply each rule independently to the cleaned texts.

    Returns ``cv_id, rule_id, issue_type, message, error_offset, error_length, snippet``.
    """
    if not rules or len({rule.rule_id for rule in rules}) != len(rules):
        raise ValueError("Give at least one rule, and each rule an id of its own")
    rule_structs = [
        struct(
            lit(rule.rule_id).alias("rule_id"),
            lit(rule.issue_type).alias("issue_type"),
            lit(rule.message).alias("message"),
            _split_keeping_matches(rule.pattern).alias("pieces"),
        )
        for rule in rules
    ]
    match_indices = expr("sequence(0, shiftright(size(pieces), 1))")
    matched = texts.select("cv_id", inline(array(*rule_structs))).withColumn(
        "wanted", match_indices
    )
    return _with_offsets(matched, ["cv_id", "rule_id", "issue_type", "message"])


def detect_languages(texts: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Detect each CV's language as the one whose lexicon matches the most words.

    Returns ``cv_id, lang, hits, checked_words, unknown``, where ``unknown`` holds the indices of the
    words missing from that lexicon. Each word is looked up once and aggregated into a bitmap of word
    positions, grouped by the set of lexicons that contain the word.
    """
    langs_by_entry = lexicons.groupBy("entry").agg(collect_set("lang").alias("langs"))
    words = texts.select(
        "cv_id",
        posexplode_outer(find_all("clean_text", CHECKED_WORD)).alias("word_no", "word"),
    )
    bitmaps = (
        words.join(langs_by_entry, lower("word") == col("entry"), "left")
        .groupBy(
            "cv_id",
            expr("nvl(langs, array()) AS langs"),
            expr("word_no - word_no % 64 AS start"),
        )
        .agg(expr("nvl(bit_or(shiftleft(1L, word_no % 64)), 0L) AS bits"))
        .groupBy("cv_id")
        .agg(collect_list(struct("langs", "start", "bits")).alias("marks"))
    )

    def count_bits_sql(bitmaps_sql: str) -> str:
        return f"aggregate({bitmaps_sql}, 0L, (total, mark) -> total + bit_count(mark.bits))"

    hits_sql = count_bits_sql("filter(marks, mark -> array_contains(mark.langs, code))")
    scores_sql = f"transform(array_distinct(flatten(marks.langs)), code -> struct(-{hits_sql} AS lead, code AS lang))"
    unknown_sql = "filter(marks, mark -> NOT array_contains(mark.langs, leader.lang))"
    word_indices_sql = "filter(sequence(mark.start, mark.start + 63), n -> bit_get(mark.bits, n % 64) = 1)"
    return bitmaps.withColumn("leader", array_min(expr(scores_sql))).selectExpr(
        "cv_id",
        "leader.lang",
        "zeroifnull(-leader.lead) AS hits",
        f"{count_bits_sql('marks')} AS checked_words",
        f"sort_array(flatten(transform({unknown_sql}, mark -> {word_indices_sql}))) AS unknown",
    )


def spelling_coverage(uploads: DataFrame, languages: DataFrame) -> DataFrame:
    """Return the spell-check status of every upload as ``cv_id, spelling``.

    The status is ``checked`` or a skip reason: ``unreadable``, ``no_words`` or ``no_lexicon``.
    """
    n_words = col("checked_words")
    reason = (
        when(n_words.isNull(), "unreadable")
        .when(n_words == 0, "no_words")
        .when(isnull("lang"), "no_lexicon")
    )
    return uploads.join(languages, "cv_id", "left").select(
        "cv_id", reason.otherwise("checked").alias("spelling")
    )


def spelling_issues(texts: DataFrame, languages: DataFrame) -> DataFrame:
    """Return ``cv_id, error_offset, error_length, word, lang`` for the unknown words from :func:`detect_languages`."""
    joined = texts.join(
        languages.selectExpr("cv_id", "lang", "unknown AS wanted").hint("merge"),
        "cv_id",
    )
    segments = when(size("wanted") > 0, _split_keeping_matches(CHECKED_WORD))
    unknown_words = _with_offsets(
        joined.withColumn("pieces", segments), ["cv_id", "lang"]
    )
    return unknown_words.selectExpr(
        "cv_id", "error_offset", "error_length", "snippet AS word", "lang"
    )


def _with_delete_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into all variants with up to ``MAX_EDITS`` code points deleted, hashed as ``remnant``."""
    variants = df.withColumns({"rest": col(column), "cut": lit(1)})
    for _ in range(MAX_EDITS):
        # Delete from left to right; the position just past the end is a no-op.
        variants = variants.withColumn(
            "cut", explode(sequence("cut", length("rest") + 1))
        )
        variants = variants.withColumn("rest", overlay("rest", lit(""), "cut", 1))
    return variants.select(*df.columns, xxhash64("rest").alias("remnant"))


def suggest_spellings(
    misspellings: DataFrame, lexicons: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``lang, word, suggestion_rank, suggestion, distance``: the ``k`` nearest entries per distinct word."""
    return nearest_candidates(spelling_candidates(misspellings, lexicons), k)


def spelling_candidates(misspellings: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Find all lexicon entries within ``MAX_EDITS`` edits of each distinct, lowercased word.

    Uses the symmetric delete algorithm: two words within ``MAX_EDITS`` edits become equal after
    deleting at most that many code points from each. Joining on the delete variants therefore finds
    every candidate without a cross join.

    Returns ``lang, word, suggestion, distance``.
    """
    max_entry_length = lexicons.select(F.max(length("entry"))).scalar()
    words = misspellings.select("lang", lower("word").alias("word")).distinct()
    eligible_words = words.filter(length("word") <= max_entry_length + MAX_EDITS)
    entries = lexicons.selectExpr("lang", "entry AS suggestion")
    # Prevent a broadcast join: both sides grow about 40x, which Spark's size estimates miss.
    candidates = _with_delete_variants(eligible_words, "word").join(
        _with_delete_variants(entries, "suggestion").hint("merge"), ["lang", "remnant"]
    )
    distances = candidates.select(
        "lang",
        "word",
        "suggestion",
        levenshtein("word", "suggestion").alias("distance"),
    )
    return distances.filter(col("distance").between(1, MAX_EDITS)).distinct()


def nearest_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each word's top ``k`` candidates, ranked in ``suggestion_rank`` by distance, then alphabetically."""
    top_k = top_per_group(
        candidates, ["lang", "word"], ["distance", "suggestion"], k, "suggestion_rank"
    )
    return top_k.select("lang", "word", "suggestion_rank", "suggestion", "distance")


def misspelt_words(errors: DataFrame, languages: DataFrame) -> DataFrame:
    """Filter the counted errors to spelling errors and return ``cv_id, error_offset, lang, word``."""
    spelling_errors = errors.filter(col("rule_id") == SPELLING_RULE).join(
        languages.select("cv_id", "lang"), "cv_id"
    )
    return spelling_errors.selectExpr("cv_id", "error_offset", "lang", "term AS word")


def with_corrections(errors: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Set each spelling error's ``replacements`` to the ranked ``suggestions`` for its CV and offset, if any."""
    sorted_suggestions = sort_array(
        collect_list(struct("suggestion_rank", "suggestion"))
    )["suggestion"]
    per_offset = suggestions.groupBy("cv_id", "error_offset").agg(
        sorted_suggestions.alias("ranked")
    )
    corrections = per_offset.withColumn("rule_id", lit(SPELLING_RULE))
    joined = errors.join(corrections, ["cv_id", "error_offset", "rule_id"], "left")
    return joined.withColumn("replacements", coalesce("ranked", "replacements")).select(
        *errors.columns
    )


def spelling_findings(misspellings: DataFrame) -> DataFrame:
    """Convert the output of :func:`spelling_issues` to the schema of :func:`rule_issues`."""
    return misspellings.selectExpr(
        "cv_id",
        f"'{SPELLING_RULE}' AS rule_id",
        "'misspelling' AS issue_type",
        "'The lexicon lacks this word.' AS message",
        "error_offset",
        "error_length",
        "word AS snippet",
    )


def as_issue_table(findings: DataFrame) -> DataFrame:
    """Convert findings from the :func:`rule_issues` schema to the ``cv_issues`` schema, numbered in reading order."""
    # A CV's findings all come from a single row of text, which bounds the window partition size.
    issue_no = (
        row_number().over(
            Window.partitionBy("cv_id").orderBy("error_offset", "rule_id")
        )
        - 1
    )
    return conform_to_schema(
        findings.withColumn("issue_no", issue_no).withColumnRenamed(
            "snippet", "context"
        ),
        "cv_issues",
    )
