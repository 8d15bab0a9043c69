"""Structure scoring: check a parsed CV for the four sections that recruiters look for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from vitaweave.sources.schemas import TABLE_SCHEMAS, conform_to_schema, require_columns

# Maps each required section to its source fields, in order of precedence.
SECTION_FIELDS = {
    "email": ("email",),
    "education": (
        "education",
        "educational_history",
        "degree",
        "college_name",
        "university",
        "college",
    ),
    "experience": (
        "experience",
        "designation",
        "company_names",
        "total_experience",
        "experience_years",
    ),
    "skills": ("skills",),
}

_FIELD_TYPES = TABLE_SCHEMAS["cv_fields"]
_CONTENT_TYPE = (
    "struct<source_column:string,content_items:array<string>,content_years:double>"
)


def _is_populated(field: str) -> Column:
    """Check whether a field has a value other than ``''``, ``[]`` or 0. Returns null for a null field."""
    if _FIELD_TYPES[field] == "array<string>":
        return array_size(field) > 0
    return col(field) != ("" if _FIELD_TYPES[field] == "string" else 0)


def _is_present(section: str) -> Column:
    """Check whether the section's first non-null field is populated. An empty field does not fall back to later ones."""
    return coalesce(*map(_is_populated, SECTION_FIELDS[section]), lit(False))


def _content(field: str) -> Column:
    field_type = _FIELD_TYPES[field]
    null = lit(None)
    items = {"string": array(field), "array<string>": col(field)}.get(field_type, null)
    content = struct(lit(field), items, col(field) if field_type == "double" else null)
    return when(isnotnull(field), content.cast(_CONTENT_TYPE))


def _conform_cv_fields(cv_fields: DataFrame) -> DataFrame:
    require_columns(cv_fields, ["cv_id"], "The table of parsed fields")
    return conform_to_schema(cv_fields, "cv_fields")


def structure_scores(cv_fields: DataFrame) -> DataFrame:
    """Return ``cv_id, present_sections, missing_sections, structure_score``. Missing field columns are treated as null."""
    flags = (
        _conform_cv_fields(cv_fields)
        .select("cv_id", *(_is_present(name).alias(name) for name in SECTION_FIELDS))
        .distinct()
    )
    present_count = sum(col(name).cast("int") for name in SECTION_FIELDS)
    return flags.select(
        "cv_id",
        concat_ws(", ", *(when(col(name), name) for name in SECTION_FIELDS)).alias(
            "present_sections"
        ),
        concat_ws(", ", *(when(~col(name), name) for name in SECTION_FIELDS)).alias(
            "missing_sections"
        ),
        (present_count * (100 / len(SECTION_FIELDS))).alias("structure_score"),
    )


def section_contents(cv_fields: DataFrame) -> DataFrame:
    """Return one row per CV and section, with its source field, its content and whether it counts as present."""
    sections = [
        struct(
            lit(name).alias("section"),
            coalesce(*map(_content, source_fields)).alias("content"),
            _is_present(name).alias("present"),
        )
        for name, source_fields in SECTION_FIELDS.items()
    ]
    section_rows = (
        _conform_cv_fields(cv_fields)
        .distinct()
        .select("cv_id", inline(array(*sections)))
    )
    return section_rows.select("cv_id", "section", "content.*", "present")


def years_of_experience(cv_fields: DataFrame) -> DataFrame:
    """Return ``cv_id, years`` for the CVs whose parsed experience is non-null and non-negative."""
    years = _conform_cv_fields(cv_fields).select(
        "cv_id", coalesce("total_experience", "experience_years").alias("years")
    )
    return years.filter("years >= 0").distinct()
