"""Rank spelling suggestions with a noisy channel model (Kernighan, Church and Gale, 1990).

A suggestion's score combines its frequency, its fit with the adjacent words, and the probability of
mistyping it as the observed word. The first two are estimated from bigram counts in the CVs. The
last is estimated from a checker's past replacements, backing off from the exact replacement to the
same character edit in any word, and then to the edit type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    lower,
    min_by,
    when,
    zeroifnull,
)

from vitaweave.learning.tokens import nearby, token_rows
from vitaweave.operators.ranking import top_per_group
from vitaweave.operators.skew import lookup_join
from vitaweave.session import materialize

ERROR_KEY_COLUMNS = ["cv_id", "error_offset"]

# Pseudo-counts for smoothing each estimate towards its coarser backoff estimate.
_EDIT_PRIOR = 200
_FIX_PRIOR = 50
_CONTEXT_PRIOR = 10
_ALPHABET_SIZE = 26
# Grouping keys for each count aggregated from past replacements.
_COUNT_GROUP_KEYS = {
    "kinds": ["kind"],
    "edits": ["meant", "typed"],
    "slips": ["suggestion"],
    "fixes": ["word", "suggestion"],
}


def words_in_context(clean_cvs: DataFrame) -> DataFrame:
    """Return ``cv_id, error_offset, word, before, after`` for each lowercased word, with ``''`` at text boundaries."""
    words = token_rows(clean_cvs, "clean_text", r"\p{L}++", r"\P{L}").withColumn(
        "word", lower("token")
    )
    context_columns = (
        coalesce(nearby("word", offset), lit("")).alias(side)
        for side, offset in (("before", -1), ("after", 1))
    )
    return words.select(
        "cv_id", col("offset").alias("error_offset"), "word", *context_columns
    )


def past_replacements(
    misspellings: DataFrame, issues: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ``cv_id, error_offset, word, suggestion`` where a checker's first replacement is a candidate for the word."""
    span_keys = [*ERROR_KEY_COLUMNS, "error_length"]
    first_replacement = min_by(lower(get("replacements", 0)), "issue_no").alias(
        "suggestion"
    )
    replacements = (
        issues.filter("issue_type = 'misspelling'")
        .groupBy(*span_keys)
        .agg(first_replacement)
    )
    proposed = misspellings.withColumn("word", lower("word")).join(
        replacements, span_keys
    )
    matched = lookup_join(
        proposed, candidates, ["lang", "word", "suggestion"], "left_semi"
    )
    return matched.select(*ERROR_KEY_COLUMNS, "word", "suggestion")


@dataclass(frozen=True)
class SpellingModel:
    """``spelling_fixes`` counts past replacements by ``word, suggestion``; ``word_pairs`` counts bigrams by ``before, word``."""

    spelling_fixes: DataFrame
    word_pairs: DataFrame

    @classmethod
    def fit(cls, contexts: DataFrame, replacements: DataFrame) -> SpellingModel:
        """Fit the model by counting the output of :func:`words_in_context` and :func:`past_replacements`."""
        return cls(
            replacements.groupBy("word", "suggestion").count(),
            contexts.groupBy("before", "word").count(),
        )

    def rank(
        self,
        misspellings: DataFrame,
        contexts: DataFrame,
        candidates: DataFrame,
        count: int,
    ) -> DataFrame:
        """Return ``cv_id, error_offset, suggestion_rank, suggestion`` for each misspelling's top ``count`` candidates."""
        word_counts = materialize(
            self.word_pairs.groupBy("word").agg(F.sum("count").alias("count"))
        )
        total_words = word_counts.agg(zeroifnull(F.sum("count"))).first()[0] + 1
        weighted_candidates = _with_count(
            self._with_channel(candidates), word_counts, "uses", word="suggestion"
        )

        errors = misspellings.select(*ERROR_KEY_COLUMNS, "lang").join(
            contexts, ERROR_KEY_COLUMNS
        )
        for side in ("before", "after"):
            errors = _with_count(errors, word_counts, f"{side}_uses", word=side)
        suggestions = lookup_join(errors, weighted_candidates, ["lang", "word"])
        suggestions = _with_count(
            suggestions,
            self.word_pairs,
            "before_pairs",
            before="before",
            word="suggestion",
        )
        suggestions = _with_count(
            suggestions,
            self.word_pairs,
            "after_pairs",
            before="suggestion",
            word="after",
        )

        def context_probability(side: str) -> Column:
            unigram_probability = (col(f"{side}_uses") + 1) / total_words
            return (col(f"{side}_pairs") + _CONTEXT_PRIOR * unigram_probability) / (
                col("uses") + _CONTEXT_PRIOR
            )

        score = (
            col("channel")
            * (col("uses") + 0.5)
            * context_probability("before")
            * context_probability("after")
        )
        top_suggestions = top_per_group(
            suggestions,
            ERROR_KEY_COLUMNS,
            [score.desc(), "suggestion"],
            count,
            "suggestion_rank",
        )
        return top_suggestions.select(
            *ERROR_KEY_COLUMNS, "suggestion_rank", "suggestion"
        )

    def _with_channel(self, candidates: DataFrame) -> DataFrame:
        """Return ``lang, word, suggestion, channel``: the probability that a typo in the suggestion produces the word."""
        fixes = materialize(with_edit(self.spelling_fixes))
        total_fixes = fixes.agg(zeroifnull(F.sum("count"))).first()[0]
        with_counts = with_edit(candidates)
        for name, keys in _COUNT_GROUP_KEYS.items():
            totals = fixes.groupBy(*keys).agg(F.sum("count").alias("count"))
            with_counts = _with_count(
                with_counts, totals, name, **{key: key for key in keys}
            )

        kind = col("kind")
        alphabet_size = lit(float(_ALPHABET_SIZE))
        edits_per_position = (
            when(kind.isin("added", "replaced"), alphabet_size)
            .when(kind == "two slips", alphabet_size**2)
            .otherwise(1.0)
        )
        # An edit seen at the rate expected for uniformly distributed letters has a lift of 1.
        possible_edits = alphabet_size ** when(
            kind.isin("replaced", "swapped"), 2
        ).when(kind == "two slips", 3).otherwise(1)
        edit_lift = (col("edits") * possible_edits + _EDIT_PRIOR) / (
            col("kinds") + _EDIT_PRIOR
        )
        edit_probability = (
            (col("kinds") + 1)
            / (total_fixes + 6)
            * edit_lift
            / (length("suggestion") * edits_per_position)
        )
        channel = (col("fixes") + _FIX_PRIOR * edit_probability) / (
            col("slips") + _FIX_PRIOR
        )
        return with_counts.select(
            "lang", "word", "suggestion", channel.alias("channel")
        )


def with_edit(pairs: DataFrame) -> DataFrame:
    """Add the differing substrings of the suggestion (``meant``) and the word (``typed``), and the edit ``kind``."""

    def common_affix_length(side: str, max_length: str) -> Column:
        return expr(
            f"size(filter(sequence(0, {max_length}), n -> {side}(word, n) = {side}(suggestion, n))) - 1"
        )

    def strip_common_affixes(column: str) -> Column:
        return expr(f"substr({column}, head + 1, length({column}) - head - tail)")

    min_length = "least(length(word), length(suggestion))"
    with_prefix = pairs.withColumn("head", common_affix_length("left", min_length))
    with_affixes = with_prefix.withColumn(
        "tail", common_affix_length("right", f"{min_length} - head")
    )
    kind = expr(
        """CASE WHEN meant = '' AND length(typed) = 1 THEN if(endswith(left(word, head), typed), 'doubled', 'added')
                WHEN length(meant) = 1 AND length(typed) <= 1 THEN if(typed = '', 'dropped', 'replaced')
                WHEN length(meant) = 2 AND meant = reverse(typed) THEN 'swapped'
                ELSE 'two slips' END"""
    )
    edits = with_affixes.withColumns(
        {
            "meant": strip_common_affixes("suggestion"),
            "typed": strip_common_affixes("word"),
        }
    )
    return edits.withColumn("kind", kind).drop("head", "tail")


def _with_count(
    rows: DataFrame, counts: DataFrame, name: str, **keys: str
) -> DataFrame:
    """Left-join ``count`` as ``name``, defaulting to 0. ``keys`` maps join keys in ``counts`` to those in ``rows``."""
    renamed_counts = counts.select(
        *(col(right_key).alias(left_key) for right_key, left_key in keys.items()),
        col("count").alias(name),
    )
    return lookup_join(rows, renamed_counts, list(keys.values()), "left").fillna(
        0, name
    )
