"""Extract proper names and acronyms from CVs to suppress spell-check false positives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    lower,
    posexplode,
    size,
    split,
    transform,
)

from vitaweave.functions.characters import (
    AFTER_WORD,
    WORD,
    WORD_CHARS,
    WORD_END,
    WORD_START,
)
from vitaweave.functions.text import find_all, strip
from vitaweave.operators.skew import lookup_join

# Running the uppercase lookahead first skips the more expensive lookbehind at most positions.
_AT_CAPITAL = rf"(?=\p{{Lu}}){WORD_START}"
_ACRONYM = rf"{_AT_CAPITAL}\p{{Lu}}++s?{WORD_END}"
_CAPITALISED = rf"\p{{Lu}}{WORD}*+"
_SENTENCE_GAP = rf"[^{WORD_CHARS}.!?\n]"
_PROPER_RUN = f"(?={_SENTENCE_GAP}){AFTER_WORD}{_SENTENCE_GAP}++({_CAPITALISED}(?: {_CAPITALISED})*+)"


def extract_acronyms(cvs: DataFrame) -> DataFrame:
    """Return ``cv_id, term, mentions`` for all-uppercase words with an optional plural ``s``."""
    acronyms = cvs.select("cv_id", explode(find_all("text", _ACRONYM)).alias("term"))
    return acronyms.groupBy("cv_id", "term").agg(count("*").alias("mentions"))


def extract_proper_names(cvs: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return ``cv_id, term, known`` for mid-sentence capitalised words and phrases, and known names in any position."""
    matches = cvs.select(
        "cv_id",
        find_all("text", _PROPER_RUN, 1).alias("runs"),
        find_all("text", _AT_CAPITAL + _CAPITALISED).alias("capitalised"),
    )
    proper_names = array_union(
        "runs", flatten(transform("runs", lambda phrase: split(phrase, " ")))
    )
    # array_union preserves order, so proper names come before the other capitalised words.
    candidates = matches.withColumn("proper", proper_names).select(
        "cv_id",
        size("proper").alias("proper_count"),
        posexplode(array_union("proper", "capitalised")).alias("position", "term"),
    )
    joined = candidates.join(
        known_names.distinct(), lower("term") == col("entry"), "left"
    )
    names = joined.withColumn("known", isnotnull("entry")).filter(
        "known OR position < proper_count"
    )
    return names.select("cv_id", "term", "known")


def cv_specific_terms(cvs: DataFrame, tagged_terms: DataFrame) -> DataFrame:
    """Return ``cv_id, term, from_tagger, from_acronym`` for each CV's tagged names and acronyms, lowercased."""
    tagged = tagged_terms.select(
        "cv_id", strip("term").alias("term"), lit(True).alias("tagged")
    )
    acronyms = cvs.select(
        "cv_id",
        explode(array_distinct(find_all("text", _ACRONYM))).alias("term"),
        lit(False).alias("tagged"),
    )
    merged = (
        tagged.unionByName(acronyms)
        .groupBy("cv_id", lower("term").alias("term"))
        .agg(
            F.max("tagged").alias("from_tagger"),
            (~F.min("tagged")).alias("from_acronym"),
        )
    )
    return merged.filter("term != ''")


def build_allow_list(cvs: DataFrame, tagged_terms: DataFrame) -> DataFrame:
    """Return :func:`cv_specific_terms`, excluding tagger output for CVs that are not in ``cvs``."""
    return lookup_join(
        cv_specific_terms(cvs, tagged_terms), cvs.select("cv_id"), "cv_id"
    )


def mark_global(allow_list: DataFrame, global_terms: DataFrame) -> DataFrame:
    """Add an ``is_global`` flag indicating whether ``term`` is also on the global allow list."""
    global_lookup = global_terms.selectExpr(
        "entry AS term", "true AS is_global"
    ).distinct()
    joined = allow_list.join(global_lookup, "term", "left")
    return joined.select(*allow_list.columns, isnotnull("is_global").alias("is_global"))
