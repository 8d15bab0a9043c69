"""Skill extraction from postings and CVs, and skill gap analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from vitaweave.functions.skills import (
    parse_skills,
    skill_set,
    skill_tokens,
    parse_clean_skills,
)
from vitaweave.operators.ranking import top_per_group, top_rows
from vitaweave.session import materialize

TOP_SKILL_COUNT = 20
# Up to this many known skills, their first-token hashes are broadcast (12 bytes of data per skill).
MAX_BROADCAST_SKILLS = 1_000_000


def explode_skill_items(postings: DataFrame) -> DataFrame:
    """Return ``row_pos, item_no, skill`` for each raw item in ``required_skills``, including duplicates."""
    return postings.select(
        "row_pos", posexplode(parse_skills("required_skills")).alias("item_no", "skill")
    )


def count_skill_mentions(postings: DataFrame) -> DataFrame:
    """Return ``row_pos, skill, mentions``: each posting's distinct skills and how often each is listed."""
    items = postings.select(
        "row_pos", explode(parse_clean_skills("required_skills")).alias("skill")
    )
    return items.groupBy("row_pos", "skill").agg(
        F.count("*").cast("int").alias("mentions")
    )


def required_skills(postings: DataFrame) -> DataFrame:
    """Return ``row_pos, required``: each posting's distinct skills as a sorted array."""
    return postings.select("row_pos", skill_set("required_skills").alias("required"))


def explode_by_skill(postings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` and ``skill``, with one row per posting and distinct required skill."""
    return postings.select(
        *columns, explode(skill_set("required_skills")).alias("skill")
    )


def top_skills(postings: DataFrame, count: int = TOP_SKILL_COUNT) -> DataFrame:
    """Return ``skill_rank, skill, mentions`` for the most mentioned items, breaking ties by first occurrence."""
    mention_counts = (
        explode_skill_items(postings)
        .groupBy("skill")
        .agg(
            F.count("*").alias("mentions"),
            F.min(struct("row_pos", "item_no")).alias("first_seen"),
        )
    )
    ranked = top_rows(
        mention_counts, [-col("mentions"), "first_seen"], count, "skill_rank"
    )
    return ranked.select("skill_rank", "skill", "mentions")


def skill_indicators(skills: Column, names: Sequence[str]) -> list[Column]:
    """Return a 0/1 column ``skill_<name>`` per name, indicating whether the ``skills`` array contains it."""
    return [
        array_contains(skills, name).cast("int").alias(f"skill_{name}")
        for name in names
    ]


def build_skill_vocabulary(postings: DataFrame) -> DataFrame:
    """Return ``skill, tokens`` for each distinct skill required by any posting."""
    return (
        explode_by_skill(postings)
        .distinct()
        .withColumn("tokens", skill_tokens("skill"))
    )


def detect_skills(
    cvs: DataFrame, postings: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return ``cv_id, skill, mentions`` for the postings' skills whose tokens appear consecutively in a CV.

    ``aliases`` provides alternative spellings as ``alias, skill``.
    """
    vocabulary = build_skill_vocabulary(postings)
    if aliases is not None:
        vocabulary = vocabulary.union(
            aliases.select("skill", skill_tokens("alias"))
        ).distinct()
    occurrences = find_skill_positions(
        cvs.select("cv_id", skill_tokens("text").alias("tokens")), vocabulary
    )
    return occurrences.groupBy("cv_id", "skill").agg(F.count("*").alias("mentions"))


def find_skill_positions(tokenised_cvs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``cv_id, skill, position, length`` for each occurrence of a known skill's ``tokens`` in a CV.

    N-grams are extracted only at positions that match a skill's first token, and only in the lengths
    of those skills. Both lookups are equi-joins, so this scales with the number of known skills.
    """
    phrases = materialize(
        vocabulary.selectExpr(
            "skill",
            "get(tokens, 0) AS token",
            "size(tokens) AS length",
            "array_join(tokens, ' ') AS phrase",
        )
    )
    first_tokens = phrases.select(
        xxhash64("token").alias("opener"), "length"
    ).distinct()
    positions = tokenised_cvs.select(
        "*", posexplode_outer("tokens").alias("position", "token")
    )
    positions = positions.withColumn("opener", xxhash64("token"))
    if phrases.count() <= MAX_BROADCAST_SKILLS:
        # A broadcast join avoids a shuffle, so each position can reference its CV's tokens without copying them.
        candidate_starts = positions.join(broadcast(first_tokens), "opener")
    else:
        candidate_starts = (
            positions.drop("tokens")
            .join(first_tokens, "opener")
            .join(tokenised_cvs.hint("merge"), "cv_id")
        )
    phrase_expr = "array_join(slice(tokens, position + 1, length), ' ') AS phrase"
    ngrams = candidate_starts.selectExpr("cv_id", phrase_expr, "position", "length")
    return ngrams.join(phrases, ["phrase", "length"]).select(
        "cv_id", "skill", "position", "length"
    )


def collect_skill_lists(detected_skills: DataFrame) -> DataFrame:
    """Return ``cv_id, skills``: a sorted array of detected skills for each CV that has any."""
    return detected_skills.groupBy("cv_id").agg(
        sort_array(collect_list("skill")).alias("skills")
    )


def skill_share(required: Column, cv_skills: Column) -> Column:
    """Return the fraction of ``required`` found in ``cv_skills``, or null if nothing is required."""
    return try_divide(
        size(array_intersect(required, coalesce(cv_skills, array()))), size(required)
    )


def add_skill_overlap(
    matches: DataFrame, required: DataFrame, cv_skills: DataFrame
) -> DataFrame:
    """Add the posting's ``required`` skills, the CV's ``matched`` and ``missing`` ones, and ``skill_share``."""
    skills_or_empty = coalesce("skills", array())
    return (
        matches.join(required, "row_pos")
        .join(cv_skills, "cv_id", "left")
        .select(
            *matches.columns,
            "required",
            array_intersect("required", skills_or_empty).alias("matched"),
            array_except("required", skills_or_empty).alias("missing"),
            skill_share(col("required"), skills_or_empty).alias("skill_share"),
        )
    )


def skill_gaps(overlap: DataFrame, count: int = 3) -> DataFrame:
    """Return each CV's top ``count`` missing skills, ranked by how many matches require them, then by best match rank."""
    missing = overlap.select("cv_id", "match_rank", explode("missing").alias("skill"))
    skill_demand = missing.groupBy("cv_id", "skill").agg(
        F.count("*").cast("int").alias("jobs_needing"),
        F.min("match_rank").alias("best_match_rank"),
    )
    gaps = top_per_group(
        skill_demand,
        ["cv_id"],
        [desc("jobs_needing"), "best_match_rank", "skill"],
        count,
        "gap_rank",
    )
    return gaps.select("cv_id", "gap_rank", "skill", "jobs_needing", "best_match_rank")
