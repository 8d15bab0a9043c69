"""Learn which abbreviations in CVs are aliases of the skills listed in postings.

Aliases are identified by three signals. *Context*: the token has the same neighbouring tokens as
known skills. *Alignment*: its letters match the skill's as initials, a shortened word or both.
*Co-occurrence*: the other skills in its CVs tend to appear with that skill, which also
disambiguates skills with the same initials.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    left,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from vitaweave.functions.numbers import round_for_ranking
from vitaweave.functions.skills import skill_tokens
from vitaweave.operators.skew import lookup_join, semi_join_batch
from vitaweave.operators.skills import (
    build_skill_vocabulary,
    explode_by_skill,
    find_skill_positions,
)
from vitaweave.session import materialize, stage

# Length limits for candidate aliases and for the skills they can match.
ALIAS_LENGTH_RANGE = (2, 16)
MAX_SKILL_LENGTH = 80
# Prior weight of a contraction relative to initials, for tokens that could be either.
CONTRACTION_WEIGHT = 0.02

# Sentinels for any known skill and for a text boundary. Neither can collide with a real token.
_SKILL, _EDGE = "<skill>", ""


@dataclass(frozen=True)
class AliasThresholds:
    """Thresholds for accepting a token as an alias of a skill.

    Its context score must be at least ``least_fit`` times that of known skills. It must resolve to
    the skill in at least ``least_cvs`` CVs and in ``least_share`` of the CVs that use it. The skill's
    mean lift, given the co-occurring skills, must be at least ``least_lift``.
    """

    least_fit: float = 0.6
    least_cvs: int = 3
    least_share: float = 0.1
    least_lift: float = 0.7


def learn_aliases(
    cvs: DataFrame,
    postings: DataFrame,
    stop_words: DataFrame,
    thresholds: AliasThresholds = AliasThresholds(),
) -> DataFrame:
    """Return ``alias, skill, cvs, share``: each alias's CV count and the share in which it resolves to the skill.

    Stop words and known skills are excluded, so ``java`` is never an alias of ``javascript``.
    """
    tokenised = stage(cvs.select("cv_id", skill_tokens("text").alias("tokens")))
    vocabulary = stage(build_skill_vocabulary(postings))
    skill_positions = materialize(find_skill_positions(tokenised, vocabulary))
    token_usage = stage(_token_usage_stats(tokenised, skill_positions))
    skill_fit = (
        token_usage.agg(try_divide(F.sum("skill_fit"), F.sum("in_skills"))).first()[0]
        or 1.0
    )

    excluded_tokens = stop_words.selectExpr("entry AS alias").union(
        vocabulary.filter("size(tokens) = 1").selectExpr("tokens[0]")
    )
    context_stats = token_usage.groupBy("alias").agg(
        count("*").alias("cvs"),
        count_if(col("free") > 0).alias("free_cvs"),
        try_divide(F.sum("free_fit"), F.sum("free")).alias("fit"),
    )
    has_skill_context = (col("free_cvs") >= thresholds.least_cvs) & (
        col("fit") >= thresholds.least_fit * skill_fit
    )
    candidates = context_stats.filter(
        has_skill_context & length("alias").between(*ALIAS_LENGTH_RANGE)
    ).join(excluded_tokens, "alias", "left_anti")
    alias_pairs = materialize(
        align_aliases_to_skills(
            candidates.select("alias", "cvs"), vocabulary, stop_words
        )
    )

    expansions = lookup_join(
        token_usage.filter("free > 0").select("cv_id", "alias"), alias_pairs, "alias"
    )
    with_lift = _with_cooccurrence_lift(
        expansions,
        skill_positions.select("cv_id", "skill").distinct(),
        postings,
        alias_pairs,
    )
    weight = col("form") * col("documents") * col("lift")
    posteriors = with_lift.withColumn(
        "chance", weight / F.sum(weight).over(Window.partitionBy("cv_id", "alias"))
    )
    pair_stats = posteriors.groupBy("alias", "skill", "cvs").agg(
        round_for_ranking(F.sum("chance")).alias("support"),
        round_for_ranking(avg("chance")).alias("share"),
        round_for_ranking(avg("lift")).alias("lift"),
    )
    has_support = (col("support") >= thresholds.least_cvs) & (
        col("share") >= thresholds.least_share
    )
    return pair_stats.filter(
        has_support & (col("lift") >= thresholds.least_lift)
    ).select("alias", "skill", "cvs", "share")


def align_aliases_to_skills(
    aliases: DataFrame, vocabulary: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Pair ``aliases`` with each ``skill`` they abbreviate by at least two letters, adding a ``form`` weight.

    An alias must be a subsequence of the skill that includes a prefix of each word (stop words may be
    skipped), and must not equal any of those words. Contractions that use later consonants, such as
    ``mgmt``, get a lower weight. The alias's first three letters are the blocking key for the join.
    """
    words = vocabulary.select(
        "skill", "tokens", posexplode("tokens").alias("word_no", "entry")
    )
    flagged_words = words.join(
        stop_words.distinct().withColumn("is_stop", lit(True)), "entry", "left"
    )
    letter_fields = "letter AS letter, at = 0 AS opens, at = 0 AND (word_no = 0 OR is_stop IS NULL) AS needed"
    letters = expr(f"transform(split(entry, ''), (letter, at) -> ({letter_fields}))")
    ordered_letters = flatten(
        sort_array(collect_list(struct("word_no", letters.alias("letters"))))["letters"]
    )
    skill_letters = flagged_words.groupBy("skill", "tokens").agg(
        ordered_letters.alias("letters")
    )
    blocking_keys = (
        skill_letters.filter(
            size("letters").between(ALIAS_LENGTH_RANGE[0] + 2, MAX_SKILL_LENGTH)
        )
        .withColumn("second", expr("explode(sequence(1, size(letters) - 1))"))
        .withColumn("third", expr("explode(sequence(second + 1, size(letters)))"))
        .withColumn(
            "opening",
            concat_ws(
                "", *(get("letters.letter", index) for index in (0, "second", "third"))
            ),
        )
        .select(*skill_letters.columns, "opening")
        .dropDuplicates(["skill", "opening"])
    )
    joined = aliases.withColumn("opening", left("alias", lit(3))).join(
        blocking_keys, "opening"
    )
    candidates = joined.filter(
        "length(alias) <= size(letters) - 2 AND NOT array_contains(tokens, alias)"
    )
    form_weight = when(_alias_matches_skill("false"), 1.0).when(
        _alias_matches_skill("NOT contains('aeiou', next.letter)"), CONTRACTION_WEIGHT
    )
    return candidates.select(
        *aliases.columns, "skill", form_weight.alias("form")
    ).filter("form > 0")


def _alias_matches_skill(gap_condition: str) -> Column:
    """Match the alias with an NFA over the skill's letters. A state is the count ``taken`` and whether the ``last`` matched."""
    can_match = f"substr(alias, s.taken + 1, 1) = next.letter AND (s.last OR next.opens OR {gap_condition})"
    match_states = f"transform(filter(states, s -> {can_match}), s -> (s.taken + 1 AS taken, true AS last))"
    skip_states = "transform(filter(states, s -> NOT next.needed), s -> (s.taken AS taken, false AS last))"
    initial_states = "array((0 AS taken, false AS last))"
    transition = f"(states, next) -> array_union({match_states}, {skip_states})"
    return expr(
        f"array_contains(aggregate(letters, {initial_states}, {transition}).taken, length(alias))"
    )


def _token_usage_stats(tokenised: DataFrame, skill_positions: DataFrame) -> DataFrame:
    """Count each CV's tokens inside (``in_skills``) and outside (``free``) known skills, and sum the fit of each group.

    An occurrence's fit is the probability of a skill after its left neighbour or before its right one, whichever is higher.
    """
    skill_offsets = skill_positions.selectExpr(
        "*", "explode(sequence(position, position + length - 1)) AS at"
    )
    boundaries = skill_offsets.groupBy("cv_id", "at").agg(
        expr("min(at = position) AS opens"),
        expr("min(at = position + length - 1) AS closes"),
    )
    tokens = tokenised.select("cv_id", posexplode("tokens").alias("at", "alias")).join(
        boundaries, ["cv_id", "at"], "left"
    )
    in_skill = isnotnull("opens")
    window = Window.partitionBy("cv_id").orderBy("at")
    masked_token = when(in_skill, _SKILL).otherwise(col("alias"))
    context_columns = {
        "left": lag(masked_token, 1, _EDGE).over(window),
        "right": lead(masked_token, 1, _EDGE).over(window),
    }
    with_context = stage(tokens.withColumns(context_columns))

    scored = with_context
    for side, boundary_flag in (("left", "opens"), ("right", "closes")):
        by_neighbour = with_context.filter(coalesce(boundary_flag, lit(True))).groupBy(
            side
        )
        probabilities = by_neighbour.agg(
            (count(boundary_flag) / (count("*") + 1)).alias(f"{side}_fit")
        )
        scored = lookup_join(
            scored, probabilities.filter(f"{side}_fit > 0"), side, "left"
        )
    fit = greatest("left_fit", "right_fit", lit(0.0))
    return scored.groupBy("cv_id", "alias").agg(
        count_if(in_skill).alias("in_skills"),
        count_if(~in_skill).alias("free"),
        F.sum(when(in_skill, fit)).alias("skill_fit"),
        F.sum(when(~in_skill, fit)).alias("free_fit"),
    )


def _with_cooccurrence_lift(
    expansions: DataFrame,
    cv_skills: DataFrame,
    postings: DataFrame,
    alias_pairs: DataFrame,
) -> DataFrame:
    """Add each candidate skill's document frequency (``documents``) and mean ``lift`` given the CV's other skills."""
    posting_skills = explode_by_skill(
        postings, lit(False).alias("is_cv"), col("row_pos").alias("document")
    )
    document_skills = stage(
        posting_skills.unionByName(
            cv_skills.selectExpr("true AS is_cv", "cv_id AS document", "skill")
        )
    )
    document_count = document_skills.select("is_cv", "document").distinct().count()
    document_frequencies = document_skills.groupBy("skill").agg(
        count("*").alias("documents")
    )
    other_skills = document_skills.withColumnRenamed("skill", "other")
    cooccurrences = (
        semi_join_batch(document_skills, alias_pairs, "skill")
        .join(other_skills, ["is_cv", "document"])
        .groupBy("skill", "other")
        .count()
    )

    skill_pairs = lookup_join(expansions, document_frequencies, "skill").join(
        cv_skills.withColumnRenamed("skill", "other"), "cv_id", "left"
    )
    skill_pairs = lookup_join(
        skill_pairs,
        document_frequencies.selectExpr("skill AS other", "documents AS others"),
        "other",
        "left",
    )
    base_rate = col("documents") / document_count
    # Smoothing keeps the lift near 1 when the other skill is missing or rare.
    lift = (
        (zeroifnull("count") + 5 * base_rate) / (zeroifnull("others") + 5) / base_rate
    )
    with_counts = lookup_join(skill_pairs, cooccurrences, ["skill", "other"], "left")
    return with_counts.groupBy(*expansions.columns, "documents").agg(
        avg(lift).alias("lift")
    )
