"""Built-in CV parser that splits sections by heading and extracts the fields used by the structure score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vitaweave.functions.characters import WHITE_SPACE, WORD_END, WORD_START
from vitaweave.functions.text import find_all, strip, words

_EMAIL_PATTERN = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_YEARS_PATTERN = (
    rf"(?=[0-9]){WORD_START}([0-9]{{1,2}})\+?{WHITE_SPACE}++(?i:years?|ans){WORD_END}"
)


def split_sections(cvs: DataFrame, headings: DataFrame) -> DataFrame:
    """Return ``cv_id, section_no, section, line_count, body``. Section 0, ``top``, precedes the first heading.

    ``headings`` has ``section`` and a lower-case ``entry``, which must match a whole line, ignoring a trailing colon.
    """
    heading_lookup = headings.groupBy("entry").agg(F.min("section").alias("opens"))
    # Prepend an empty line to start the top section, so that it exists even if the CV begins with a heading.
    all_lines = array_prepend(split("text", "\n"), "")
    lines = cvs.repartition("cv_id").select(
        "cv_id", posexplode(all_lines).alias("line_no", "line")
    )
    running_window = (
        Window.partitionBy("cv_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = (
        lines.withColumn("line", strip("line"))
        .withColumn("entry", lower(regexp_replace("line", r":\z", "")))
        .join(heading_lookup, "entry", "left")
        .withColumn("opens", when(col("line_no") == 0, "top").otherwise(col("opens")))
        .withColumn("section_no", count("opens").over(running_window) - 1)
    )
    body_line = when(isnull("opens") & (col("line") != ""), struct("line_no", "line"))
    sections = numbered.groupBy("cv_id", "section_no").agg(
        F.max("opens").alias("section"),
        sort_array(collect_list(body_line)).alias("lines"),
    )
    return sections.select(
        "cv_id",
        col("section_no").cast("int"),
        "section",
        size("lines").alias("line_count"),
        array_join("lines.line", "\n").alias("body"),
    )


def stated_years(text: Column | str) -> Column:
    """Return the largest number in phrases like "7+ years" or "7 ans", or null if there is none."""
    return array_max(find_all(text, _YEARS_PATTERN, 1).cast("array<int>"))


def listed_skills(sections: DataFrame) -> DataFrame:
    """Return ``cv_id, skills`` from the distinct lines of each CV's skills sections.

    This is the fallback when there are no job postings to supply a skill vocabulary.
    """
    lines = array_distinct(sort_array(flatten(collect_list(split("body", "\n")))))
    return (
        sections.filter("section = 'skills' AND line_count > 0")
        .groupBy("cv_id")
        .agg(lines.alias("skills"))
    )


def extract_fields(
    cvs: DataFrame, sections: DataFrame, degrees: DataFrame, cv_skills: DataFrame
) -> DataFrame:
    """Return ``cv_id, email, degree, years, education_lines, experience_lines, skills`` for every CV.

    The email address and the degree are the first matches in the text. The additional ``education``
    and ``experience`` columns list the bodies of those sections.
    """
    lowercase_words = transform(words("text"), lambda word: lower(word))
    text_fields = cvs.select(
        "cv_id",
        regexp_substr("text", lit(_EMAIL_PATTERN)).alias("email"),
        stated_years("text").alias("years"),
        get(
            array_intersect(
                lowercase_words, degrees.select(collect_set("entry")).scalar()
            ),
            0,
        ).alias("degree"),
    )

    def summarize_section(name: str) -> list[Column]:
        has_content = (col("section") == name) & (col("line_count") > 0)
        return [
            F.sum(when(has_content, col("line_count")).otherwise(0))
            .cast("int")
            .alias(f"{name}_lines"),
            sort_array(collect_list(when(has_content, struct("section_no", "body"))))[
                "body"
            ].alias(name),
        ]

    summaries = sections.groupBy("cv_id").agg(
        *summarize_section("education"), *summarize_section("experience")
    )
    extracted = text_fields.join(summaries, "cv_id").join(cv_skills, "cv_id", "left")
    return extracted.withColumn("skills", coalesce("skills", array()))


def as_parsed_fields(extracted: DataFrame) -> DataFrame:
    """Convert extracted fields to the ``cv_fields`` schema. Empty ones are null so they don't mask other fields."""
    return extracted.select(
        "cv_id",
        "email",
        *(
            when(size(name) > 0, col(name)).alias(name)
            for name in ("education", "experience")
        ),
        when(isnotnull("degree"), array("degree")).alias("degree"),
        col("years").cast("double").alias("total_experience"),
        "skills",
    )
