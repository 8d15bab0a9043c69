"""Provide the extracted CV texts, the shared input to quality scoring and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitaweave.operators.extraction import extract_texts, filter_readable
from vitaweave.operators.skew import semi_join_batch
from vitaweave.operators.skills import detect_skills
from vitaweave.session import materialize, stage
from vitaweave.sources.pruning import build_key_range_filter
from vitaweave.sources.tables import Tables


def cv_texts(tables: Tables) -> DataFrame:
    """Return the ``cv_texts`` table if present, otherwise extract the texts lazily from uploads and pages."""
    if "cv_texts" in tables:
        return tables["cv_texts"]
    tables.require("cv_files", "cv_pages")
    return extract_texts(tables["cv_files"], tables["cv_pages"])


def with_texts(tables: Tables) -> Tables:
    """Return the inputs with a ``cv_texts`` table, staging one if absent so that repeated reads are cheap."""
    return (
        tables
        if "cv_texts" in tables
        else tables.with_tables(cv_texts=stage(cv_texts(tables)))
    )


def cv_uploads(tables: Tables) -> DataFrame:
    """Return ``cv_id, file_path, uploaded_at``. For CVs ingested from a folder, ``uploaded_at`` is the file's mtime."""
    return tables["cv_paths" if "cv_paths" in tables else "cv_files"]


def detect_cv_skills(tables: Tables) -> DataFrame:
    """Detect the postings' skills in every readable CV, also matching ``skill_aliases`` if present."""
    aliases = tables["skill_aliases"] if "skill_aliases" in tables else None
    return detect_skills(
        filter_readable(cv_texts(tables)), tables["job_postings"], aliases
    )


def filter_tables_by_uploads(
    tables: Tables, uploads: DataFrame, *tool_tables: str
) -> Tables:
    """Restrict ``cv_files``, ``cv_texts``, ``cv_pages`` and ``tool_tables`` to the given uploads.

    Range predicates on ``cv_id`` are pushed down to the scans. If IDs increase over time, or the tables are
    sorted by ID (as after a folder ingest), a small batch skips most rows of the other uploads.
    """
    range_filter = build_key_range_filter(uploads, "cv_id")
    filtered_tables = {
        name: tables[name].filter(range_filter).join(uploads, "cv_id", "left_semi")
        for name in ("cv_pages", *tool_tables)
    }
    texts = materialize(extract_texts(uploads, filtered_tables["cv_pages"]))
    return tables.with_tables(cv_files=uploads, cv_texts=texts, **filtered_tables)


def filter_tables_by_cvs(tables: Tables, cv_ids: DataFrame) -> Tables:
    """Return the inputs with ``cv_texts`` restricted to the CVs in ``cv_ids``."""
    if "cv_texts" in tables:
        return tables.with_tables(
            cv_texts=materialize(semi_join_batch(tables["cv_texts"], cv_ids, "cv_id"))
        )
    return filter_tables_by_uploads(
        tables, materialize(semi_join_batch(tables["cv_files"], cv_ids, "cv_id"))
    )
