"""Default config tables, so that a first run needs only a listings file and a directory of CVs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from vitaweave.sources.schemas import PHRASE_RULES_DDL
from vitaweave.sources.tables import Tables

WORD_LISTS = {
    "degree": (
        "bachelor",
        "bsc",
        "master",
        "msc",
        "mba",
        "phd",
        "diploma",
        "licence",
        "doctorat",
    ),
    "heading_education": ("education", "academic background", "formation", "études"),
    "heading_experience": (
        "experience",
        "work experience",
        "professional experience",
        "expérience",
    ),
    "heading_skills": ("skills", "technical skills", "key skills", "compétences"),
    "heading_other": (
        "summary",
        "profile",
        "profil",
        "projects",
        "languages",
        "langues",
        "interests",
        "loisirs",
    ),
}

ADVICE = {
    "Typography": {
        0: "Set the whole CV in one common typeface, between 10 and 16 points.",
        1: "Little of the text has a common typeface and size; restyle it.",
        2: "More than half of the text needs a plainer typeface or an ordinary size.",
        3: "Bring the remaining passages in line with the main typeface and size.",
        4: "Check for the last stray typefaces and sizes.",
        5: "The lettering needs no change.",
    },
    "Layout": {
        0: "Widen all four margins, and thin out the first page.",
        1: "Widen the margins, and put more space between sections.",
        2: "The page is airy, but some text runs too close to an edge.",
        3: "The margins are right, but the page is crowded.",
        4: "A little more space between sections would finish the page.",
        5: "The layout needs no change.",
    },
    "Consistency": {
        2: "Choose one kind of bullet, and write year ranges with an en dash.",
        3: "Write every year range with an en dash, and keep to one kind of bullet.",
        4: "Either bullets or year ranges still come in two styles.",
        5: "Bullets and dates need no change.",
    },
    "PageLength": {
        0: "Cut the CV to two pages at most.",
        3: "Two pages will do, though one is read more often.",
        5: "The length needs no change.",
    },
    "ATS": {
        0: "Take out image tags and image links, which tracking software misreads.",
        5: "Tracking software should read this CV well.",
    },
}

# Maps (language, rule ID, message) to (phrase, replacement, optional regex for the start of the next word) tuples.
WRONG_PHRASES = {
    (
        "en",
        "ARTICLE_FORM",
        "Write 'an' before a vowel sound, and 'a' before any other.",
    ): (
        ("a", "an", "(?!eu|one)[aeio]"),
        ("an", "a", "[bcdgjkpqtvwyz]|[flmnrs][aeiou].."),
    ),
    ("en", "PREPOSITION", "This word takes another preposition."): (
        ("responsible of", "responsible for", None),
        ("in charge for", "in charge of", None),
        ("participated to", "participated in", None),
    ),
    ("en", "MASS_NOUN", "This noun has no plural."): (
        ("informations", "information", None),
        ("softwares", "software", None),
        ("equipments", "equipment", None),
    ),
    ("fr", "ELISION", "This word is shortened before a vowel."): (
        ("de", "d'", "[aeiouéè]"),
        ("le", "l'", "[aeiouéè]"),
        ("la", "l'", "[aeiouéè]"),
    ),
    ("fr", "CONTRACTION", "The preposition and the article merge."): (
        ("à les", "aux", None),
        ("de des", "de", None),
    ),
}


def default_word_lists(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words plus common headings and degrees.

    No lexicons are included, so spell checking is skipped.
    """
    word_lists = {
        "stop": StopWordsRemover.loadDefaultStopWords("english"),
        **WORD_LISTS,
    }
    rows = [
        {"list_name": name, "entry": entry}
        for name, entries in word_lists.items()
        for entry in entries
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def default_advice(spark: SparkSession) -> DataFrame:
    """Return a tip for every possible score in each presentation dimension."""
    rows = [
        {"dimension": dimension, "score": score, "text": text}
        for dimension, tips in ADVICE.items()
        for score, text in tips.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), "dimension string, score int, text string"
    )


def default_phrase_rules(spark: SparkSession) -> DataFrame:
    """Return phrase rules for common grammar errors in English and French CVs."""
    rows = [
        dict(lang=lang, rule_id=rule_id, issue_type="grammar", message=message)
        | dict(phrase=phrase, replacements=[replacement], followed_by=followed_by)
        for (lang, rule_id, message), corrections in WRONG_PHRASES.items()
        for phrase, replacement, followed_by in corrections
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), PHRASE_RULES_DDL)


def with_phrase_rules(tables: Tables) -> Tables:
    """Return ``tables`` with the default ``phrase_rules`` added if that table is missing."""
    return (
        tables
        if "phrase_rules" in tables
        else tables.with_tables(phrase_rules=default_phrase_rules(tables.spark))
    )


def with_defaults(tables: Tables) -> Tables:
    """Return ``tables`` with the default ``word_lists`` and ``advice`` tables added where missing."""
    factories = {"word_lists": default_word_lists, "advice": default_advice}
    return tables.with_tables(
        **{
            name: factory(tables.spark)
            for name, factory in factories.items()
            if name not in tables
        }
    )
