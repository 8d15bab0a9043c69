"""Input table schemas and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# The thirteen fields of a job listing, in file order.
LISTING_SCHEMA = {
    "job_id": "bigint",
    "title": "string",
    "apply_link": "string",
    "description": "string",
    "company_name": "string",
    "job_location": "string",
    "experience": "string",
    "salary_unit": "string",
    "salary": "string",
    "job_type": "string",
    "required_skills": "string",
    "profile_level": "string",
    "category_id": "int",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "job_postings": {"row_pos": "bigint", **LISTING_SCHEMA, "posted_at": "timestamp"},
    "job_feed": {
        "record_no": "bigint",
        "file_name": "string",
        "sent_at": "timestamp",
        "raw_record": "string",
    },
    "cv_files": {
        "cv_id": "bigint",
        "account_id": "bigint",
        "file_path": "string",
        "content": "binary",
        "decode_error": "string",
        "uploaded_at": "timestamp",
    },
    "cv_pages": {
        "cv_id": "bigint",
        "page_no": "int",
        "text": "string",
        "width": "double",
        "height": "double",
        "blocks": "array<struct<lines:array<struct<spans:array<struct<font:string,size:double>>>>>>",
    },
    "cv_words": {
        "cv_id": "bigint",
        "page_no": "int",
        "word": "string",
        "x0": "double",
        "x1": "double",
        "y_top": "double",
        "y_bottom": "double",
    },
    "cv_raster": {
        "cv_id": "bigint",
        "page_no": "int",
        "y": "int",
        "pixels": "array<smallint>",
    },
    "cv_fields": {
        "cv_id": "bigint",
        "email": "string",
        "education": "array<string>",
        "educational_history": "array<string>",
        "degree": "array<string>",
        "college_name": "array<string>",
        "university": "array<string>",
        "college": "array<string>",
        "experience": "array<string>",
        "designation": "array<string>",
        "company_names": "array<string>",
        "total_experience": "double",
        "experience_years": "double",
        "skills": "array<string>",
    },
    "cv_issues": {
        "cv_id": "bigint",
        "issue_no": "int",
        "rule_id": "string",
        "error_offset": "int",
        "error_length": "int",
        "context": "string",
        "message": "string",
        "replacements": "array<string>",
        "issue_type": "string",
    },
    "cv_terms": {"cv_id": "bigint", "term": "string", "term_kind": "string"},
    "applications": {
        "application_id": "bigint",
        "cv_id": "bigint",
        "job_id": "bigint",
        "applied_at": "timestamp",
        "shortlisted": "boolean",
    },
    "shortlist_views": {
        "view_id": "bigint",
        "cv_id": "bigint",
        "viewed_at": "timestamp",
    },
    "word_lists": {"list_name": "string", "entry": "string"},
    "advice": {"dimension": "string", "score": "int", "text": "string"},
}
# Schema of the optional configuration table for :mod:`vitaweave.operators.phrase_rules`.
PHRASE_RULES_DDL = (
    "lang string, rule_id string, issue_type string, message string,"
    " phrase string, replacements array<string>, followed_by string"
)


def to_ddl(columns: Mapping[str, str], without: Iterable[str] = ()) -> str:
    """Format columns as a DDL schema string, which is also valid as the field list of a ``struct<...>``."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}"
        for name, dtype in columns.items()
        if name not in without
    )


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so it can contain dots, spaces or any other character."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` unless ``df`` has all of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks the column(s) {', '.join(missing)}")


def validate_table_schema(df: DataFrame, table: str) -> None:
    """Raise ``ValueError`` unless ``df`` has every column in the schema of ``table`` with the expected type."""
    require_columns(df, TABLE_SCHEMAS[table], table)
    actual = dict(df.dtypes)
    errors = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in TABLE_SCHEMAS[table].items()
        if actual[name] != dtype
    ]
    if errors:
        raise ValueError(f"{table} has columns of the wrong type: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Project and cast ``df`` to the schema of ``table``, filling missing columns with nulls."""
    exprs = {
        name: name if name in df.columns else "NULL" for name in TABLE_SCHEMAS[table]
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in TABLE_SCHEMAS[table].items()
        )
    )
