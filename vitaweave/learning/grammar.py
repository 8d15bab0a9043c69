"""Induce grammar rules from the spans flagged by a checker.

Templates turn each window of up to three tokens into several patterns, from literal tokens to "any
repeated word". The patterns of flagged windows are the candidate rules. Each is evaluated on all
training texts, and each flagged span then votes for the best rule that matches it. Rules are
applied by joining on the patterns, which scales to any number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    left,
    lit,
    lower,
    min_by,
    mode,
    right,
    struct,
    when,
    zeroifnull,
)

from vitaweave.learning.tokens import nearby, spacing, token_rows
from vitaweave.operators.language import is_cosmetic
from vitaweave.operators.ranking import top_per_group
from vitaweave.operators.sieve import prefilter_by_keys
from vitaweave.operators.skew import lookup_join
from vitaweave.session import materialize, stage

LEARNED_TYPES = ("grammar", "duplication", "typographical")

_DESCRIPTION_COLUMNS = ["template", "pattern"]
_RULE_COLUMNS = ["rule_id", *_DESCRIPTION_COLUMNS]
# Bin size in code points. Binning the range join avoids a cross product of all findings in a long CV.
_RANGE_JOIN_BIN_SIZE = 64


@dataclass(frozen=True)
class RuleThresholds:
    """A rule must be correct in at least ``least_cvs`` CVs and in ``least_precision`` of the CVs where it fires."""

    least_cvs: int = 2
    least_precision: float = 0.5


def grammar_targets(issues: DataFrame, clean_cvs: DataFrame) -> DataFrame:
    """Return the deduplicated checker findings in the cleaned CVs that can serve as training targets."""
    is_learnable = (
        col("issue_type").isin(*LEARNED_TYPES)
        & (col("error_length") > 0)
        & isnotnull("rule_id")
    )
    targets = issues.filter(is_learnable & ~is_cosmetic(col("rule_id"))).dropDuplicates(
        ["cv_id", "issue_no"]
    )
    return targets.join(
        clean_cvs.selectExpr("cv_id", "length(clean_text) AS text_length"), "cv_id"
    ).selectExpr(
        *("cv_id", "issue_no", "rule_id", "issue_type", "message", "error_offset"),
        "greatest(least(error_length, text_length - error_offset), 1) AS error_length",
    )


def extract_window_patterns(clean_cvs: DataFrame) -> DataFrame:
    """Return ``cv_id, error_offset, error_length, snippet, template, pattern`` for each token window and template."""
    tokens = token_rows(clean_cvs, "clean_text").withColumns(
        {"space": spacing(), "piece": concat("gap", "token")}
    )
    lookahead_columns = {
        f"{name}_{offset}": nearby(name, offset)
        for name in ("space", "token", "piece")
        for offset in (1, 2)
    }
    token = col("token")
    next_word = when(col("token_1").rlike(r"\A\p{L}"), col("token_1"))
    initial_sound = when(next_word.rlike(r"(?iu)\A[aeiouàâéèêîôû]"), "<vowel>").when(
        next_word.isNotNull(), "<consonant>"
    )
    repeated_word = when(lower(token) == lower(next_word), "<word>")
    ellipsis = lit("…")
    templates = {
        ("tokens", 1): [token],
        ("tokens", 2): [token, "space_1", "token_1"],
        ("tokens", 3): [token, "space_1", "token_1", "space_2", "token_2"],
        ("next initial", 2): [token, "space_1", left(next_word, lit(1)), ellipsis],
        ("next sound", 2): [token, "space_1", initial_sound, ellipsis],
        ("next ending", 2): [token, "space_1", ellipsis, right(next_word, lit(2))],
        ("repetition", 2): [repeated_word, "space_1", lit("<the same>")],
    }
    pattern_structs = (
        struct(
            lit(name).alias("template"),
            concat(*parts).alias("pattern"),
            lit(size).alias("size"),
        )
        for (name, size), parts in templates.items()
    )
    patterns = (
        tokens.withColumns(lookahead_columns)
        .select("*", inline(array(*pattern_structs)))
        .filter("pattern IS NOT NULL")
    )
    return patterns.selectExpr(
        "cv_id",
        "offset AS error_offset",
        "token || if(size > 1, piece_1, '') || if(size > 2, piece_2, '') AS snippet",
        "length(snippet) AS error_length",
        *_DESCRIPTION_COLUMNS,
    )


def induce_rules(
    windows: DataFrame,
    targets: DataFrame,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return ``rule_id, template, pattern, issue_type, message, example, right_cvs, precision`` for the selected rules.

    Checkers often report a rule only once per text, so a CV counts as a false positive only if the
    rule fires before anything in that CV is flagged with its rule id.
    """
    hits = stage(
        _join_overlapping_targets(windows, targets, ["cv_id"]).filter(
            "2 * shared >= target_length"
        )
    )
    # A CV's windows are co-located, so only the first match of each candidate pattern per CV is shuffled.
    candidates = prefilter_by_keys(windows, hits, *_DESCRIPTION_COLUMNS).groupBy(
        "cv_id", *_DESCRIPTION_COLUMNS
    )
    first_matches = candidates.agg(F.min("error_offset").alias("first_firing"))
    first_flags = targets.groupBy("cv_id", "rule_id").agg(
        F.min("error_offset").alias("first_flag")
    )
    trials = (
        lookup_join(
            first_matches, hits.select(*_RULE_COLUMNS).distinct(), _DESCRIPTION_COLUMNS
        )
        .join(
            hits.select(
                "cv_id", *_RULE_COLUMNS, lit(True).alias("is_right")
            ).distinct(),
            ["cv_id", *_RULE_COLUMNS],
            "left",
        )
        .join(first_flags, ["cv_id", "rule_id"], "left")
        .filter("is_right OR first_flag IS NULL OR first_firing < first_flag")
    )
    rule_stats = trials.groupBy(*_RULE_COLUMNS).agg(
        count("is_right").alias("right_cvs"), count("*").alias("trials")
    )
    eligible_rules = rule_stats.withColumn(
        "precision", col("right_cvs") / col("trials")
    ).filter(
        (col("right_cvs") >= thresholds.least_cvs)
        & (col("precision") >= thresholds.least_precision)
    )
    # For each flagged span, rank rules by true positives minus false positives, then by shortest window.
    gain = 2 * col("right_cvs") - col("trials")
    order = [gain.desc(), "error_length", desc("template"), "pattern"]
    votes = top_per_group(
        lookup_join(hits, eligible_rules, _RULE_COLUMNS),
        ["cv_id", "issue_no"],
        order,
        1,
        "choice",
    )
    mode_columns = (
        mode(name, True).alias(name) for name in ("issue_type", "message", "snippet")
    )
    selected_rules = votes.groupBy(*_RULE_COLUMNS, "right_cvs", "precision").agg(
        *mode_columns
    )
    return selected_rules.selectExpr(
        *_RULE_COLUMNS,
        "issue_type",
        "message",
        "snippet AS example",
        "right_cvs",
        "precision",
    )


def apply_rules(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``cv_id, rule_id, issue_type, message, error_offset, error_length, snippet``, one row per position and rule id."""
    matches = lookup_join(
        prefilter_by_keys(windows, rules, *_DESCRIPTION_COLUMNS),
        rules,
        _DESCRIPTION_COLUMNS,
    )
    best_matches = top_per_group(
        matches,
        ["cv_id", "rule_id", "error_offset"],
        [desc("precision"), *_DESCRIPTION_COLUMNS],
        1,
        "choice",
    )
    return best_matches.select(
        "cv_id",
        "rule_id",
        "issue_type",
        "message",
        "error_offset",
        "error_length",
        "snippet",
    )


def rule_accuracy(findings: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``findings, precision, targets, recall`` per ``rule_id``, plus the precision of each CV's first finding."""
    finding_keys = ["cv_id", "rule_id", "error_offset"]
    hits = materialize(
        _join_overlapping_targets(
            findings.select(*finding_keys, "error_length"), targets, finding_keys[:2]
        )
    )
    labelled = findings.join(
        hits.select(*finding_keys, lit(1).alias("hit")).distinct(), finding_keys, "left"
    ).fillna(0, "hit")
    per_cv = labelled.groupBy(*finding_keys[:2]).agg(
        count("*").alias("findings"),
        F.sum("hit").alias("hits"),
        min_by("hit", "error_offset").alias("first_hit"),
    )
    precision = per_cv.groupBy("rule_id").agg(
        F.sum("findings").alias("findings"),
        (F.sum("hits") / F.sum("findings")).alias("precision"),
        avg("first_hit").alias("first_precision"),
    )
    matched_targets = hits.select("cv_id", "issue_no", lit(1).alias("hit")).distinct()
    per_rule = targets.join(matched_targets, ["cv_id", "issue_no"], "left").groupBy(
        "rule_id"
    )
    recall = per_rule.agg(
        count("*").alias("targets"), avg(zeroifnull("hit")).alias("recall")
    )
    return precision.join(recall, "rule_id", "full").fillna(0, ["findings", "targets"])


def _join_overlapping_targets(
    spans: DataFrame, targets: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each span to the targets covering at least half of it, and hence its midpoint. ``shared`` is the overlap length."""
    target_spans = targets.withColumnsRenamed(
        {"error_offset": "target_offset", "error_length": "target_length"}
    )
    target_bins = expr(
        f"sequence(target_offset div {_RANGE_JOIN_BIN_SIZE}, (target_offset + 0L + target_length) div {_RANGE_JOIN_BIN_SIZE})"
    )
    binned_spans = spans.withColumn(
        "stretch",
        expr(f"(error_offset + error_length div 2) div {_RANGE_JOIN_BIN_SIZE}"),
    )
    binned_targets = target_spans.withColumn("stretch", explode(target_bins))
    join_keys = [*keys, "stretch"]
    joined = (
        prefilter_by_keys(binned_spans, binned_targets, *join_keys)
        .join(binned_targets, join_keys)
        .drop("stretch")
    )
    overlap_end = (
        "least(error_offset + error_length, target_offset + 0L + target_length)"
    )
    overlap_length = expr(f"{overlap_end} - greatest(error_offset, target_offset)")
    return joined.withColumn("shared", overlap_length).filter(
        "2 * shared >= error_length"
    )
