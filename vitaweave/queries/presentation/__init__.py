"""Queries for the formatting and layout of PDF CVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitaweave.jobs.quality import score_presentation
from vitaweave.operators import presentation
from vitaweave.operators.extraction import filter_decoded_pdfs, filter_readable
from vitaweave.operators.reading_order import reading_order
from vitaweave.plans.quality import presentation_scores
from vitaweave.plans.texts import cv_texts
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables


def _get_decoded_pdf_ids(tables: Tables) -> DataFrame:
    return filter_decoded_pdfs(cv_texts(tables)).select("cv_id")


def _compute_margins(tables: Tables) -> DataFrame:
    return presentation.with_margins(
        _get_decoded_pdf_ids(tables), tables["cv_pages"], tables["cv_words"]
    )


def span_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the font and integer font size of every text span on every decoded page."""
    return presentation.text_spans(Tables(spark, data_dir)["cv_pages"])


def typography_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each PDF from 0 to 5 by its fraction of spans in approved fonts and sizes."""
    tables = Tables(spark, data_dir)
    return presentation.with_typography(
        _get_decoded_pdf_ids(tables), tables["cv_pages"]
    )


def font_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fonts and sizes used in CVs, for tuning the approved list."""
    tables = Tables(spark, data_dir)
    return presentation.font_usage(_get_decoded_pdf_ids(tables), tables["cv_pages"])


def margin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four margins of each PDF's first page against a half-inch threshold."""
    return _compute_margins(Tables(spark, data_dir))


def layout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each PDF's first page from 0 to 5 on margins and white space."""
    tables = Tables(spark, data_dir)
    scored = presentation.with_layout(_compute_margins(tables), tables["cv_raster"])
    return scored.select("cv_id", "white_ratio", "bonus", "layout")


def consistency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each CV on how consistently it formats bullets and year ranges."""
    scored = presentation.with_consistency(
        filter_readable(cv_texts(Tables(spark, data_dir)))
    )
    return scored.select("cv_id", "bullet_score", "date_score", "consistency")


def presentation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each PDF's five presentation dimension scores and their total, scaled to 100."""
    return score_presentation(Tables(spark, data_dir), Store.scratch(spark))


def presentation_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one tip for each of a PDF's five presentation scores."""
    tables = Tables(spark, data_dir)
    return presentation.advice_per_dimension(
        presentation_scores(tables), tables["advice"]
    )


def ats_layout_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hidden words and multi-column layouts per page, which applicant tracking systems (ATS) misparse."""
    return presentation.layout_risks(Tables(spark, data_dir)["cv_words"])


def cv_reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text in reading order, column by column."""
    return reading_order(Tables(spark, data_dir)["cv_words"])
