"""Queries for CV text extraction and data quality checks on external tool output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs import intake
from vitaweave.operators.extraction import assemble_pages
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def cv_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and extraction status of every upload, whether PDF or plain text."""
    return intake.extract_cv_texts(Tables(spark, data_dir), Store.scratch(spark)).drop(
        "reason"
    )


def page_text_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the pages of every fully or partially decoded PDF and flag PDFs with missing pages."""
    return assemble_pages(Tables(spark, data_dir)["cv_pages"])


def cv_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned, duplicate, missing and skipped records from external tools, per CV and table."""
    return intake.audit_tool_tables(Tables(spark, data_dir), Store.scratch(spark))
