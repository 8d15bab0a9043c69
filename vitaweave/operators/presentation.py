"""Score the presentation of PDF CVs on five dimensions, each worth 0 to 5 points.

``pdfs`` has one row per decoded PDF, and each step adds its columns to it. The large word and image
tables are aggregated to one row per CV before any join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    rint,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from vitaweave.functions import presentation as rules
from vitaweave.functions.text import or_empty
from vitaweave.session import materialize

# Fonts that are legible in print and supported by applicant tracking systems (ATS).
APPROVED_FONTS = (
    "Arial",
    "Calibri",
    "Times New Roman",
    "Georgia",
    "Helvetica",
    "Cambria",
    "Verdana",
    "TimesNRMTPro",
    "TimesNRMTPro-SemiBold",
    "TimesNRMTPro-Bold",
)
# Maps each dimension name in the advice table to its score column.
DIMENSIONS = {
    "Typography": "typography",
    "Layout": "layout",
    "Consistency": "consistency",
    "PageLength": "page_length",
    "ATS": "ats",
}
# Thresholds in points: a shorter word box is illegible, and a wider gap separates two columns.
TINY_TEXT_THRESHOLD = 4.0
COLUMN_GAP = 24.0


@dataclass(frozen=True)
class PresentationSettings:
    """Approved fonts, font size range and minimum margin. Sizes and margins are in points."""

    fonts: tuple[str, ...] = APPROVED_FONTS
    size_range: tuple[int, int] = (10, 16)
    least_margin: float = 36.0

    def approves(self, font_name: Column, font_size: Column) -> Column:
        """Return whether the font name and integer size are both approved; false if either is null."""
        return coalesce(
            font_name.isin(list(self.fonts)) & font_size.between(*self.size_range),
            lit(False),
        )


def text_spans(pages: DataFrame) -> DataFrame:
    """Return ``cv_id, page_no, span_no, font_name, font_size`` for every span of every distinct page."""
    distinct_pages = pages.select(
        "cv_id", "page_no", rules.page_spans(col("blocks")).alias("spans")
    ).distinct()
    spans = distinct_pages.select(
        "cv_id", "page_no", posexplode_outer("spans").alias("span_no", "span")
    )
    return spans.filter("span_no IS NOT NULL").select(
        "cv_id",
        "page_no",
        "span_no",
        rules.font_name(col("span")).alias("font_name"),
        rules.font_size(col("span")).try_cast("bigint").alias("font_size"),
    )


def with_typography(
    pdfs: DataFrame,
    pages: DataFrame,
    settings: PresentationSettings = PresentationSettings(),
) -> DataFrame:
    """Add ``spans``, ``bad_spans`` and ``typography``, scored by the share of spans in an approved font and size."""
    bad_spans = F.filter(
        "spans",
        lambda span: ~settings.approves(rules.font_name(span), rules.font_size(span)),
    )
    per_page = pages.withColumn("spans", rules.page_spans(col("blocks"))).select(
        "cv_id",
        "page_no",
        size("spans").alias("spans"),
        size(bad_spans).alias("bad_spans"),
    )
    per_cv = (
        per_page.distinct()
        .groupBy("cv_id")
        .agg(*(F.sum(name).alias(name) for name in ("spans", "bad_spans")))
    )
    score = zeroifnull(rint((1 - try_divide("bad_spans", "spans")) * 5)).cast("int")
    return (
        pdfs.join(per_cv, "cv_id", "left")
        .fillna(0, ["spans", "bad_spans"])
        .withColumn("typography", score)
    )


def font_usage(
    pdfs: DataFrame,
    pages: DataFrame,
    settings: PresentationSettings = PresentationSettings(),
) -> DataFrame:
    """Return ``font_name, font_size, spans, cvs, span_share, approved``, skipping spans with a null font or size."""
    font_key = ["font_name", "font_size"]
    per_cv = (
        text_spans(pages)
        .dropna()
        .groupBy("cv_id", *font_key)
        .count()
        .join(pdfs.select("cv_id"), "cv_id")
    )
    usage = materialize(
        per_cv.groupBy(*font_key).agg(
            F.sum("count").alias("spans"), count("*").alias("cvs")
        )
    )
    share = col("spans") / usage.select(F.sum("spans")).scalar()
    return usage.withColumns(
        {"span_share": share, "approved": settings.approves(*map(col, font_key))}
    )


def with_margins(
    pdfs: DataFrame,
    pages: DataFrame,
    words: DataFrame,
    settings: PresentationSettings = PresentationSettings(),
) -> DataFrame:
    """Add the four margins of the first page (null if it has no words) and ``margins_ok``."""
    text_bounds = (
        words.filter("page_no = 0")
        .groupBy("cv_id")
        .agg(
            *(F.min(edge).alias(edge) for edge in ("x0", "y_top")),
            *(F.max(edge).alias(edge) for edge in ("x1", "y_bottom")),
        )
    )
    page_sizes = (
        pages.filter("page_no = 0")
        .groupBy("cv_id")
        .agg(*(F.max(n).alias(n) for n in ("width", "height")))
    )
    margins = text_bounds.join(page_sizes, "cv_id").selectExpr(
        "cv_id",
        "x0 AS left_margin",
        "width - x1 AS right_margin",
        "y_top AS top_margin",
        "height - y_bottom AS bottom_margin",
    )
    margins_ok = coalesce(
        least(*margins.columns[1:]) >= settings.least_margin, lit(False)
    )
    return pdfs.join(margins, "cv_id", "left").withColumn("margins_ok", margins_ok)


def white_ratios(raster: DataFrame, white_threshold: int = 250) -> DataFrame:
    """Return ``cv_id, white_ratio``: the fraction of white pixels in each first-page image."""
    # array_contains returns false only for arrays without nulls, and is much faster than array_compact.
    has_no_nulls = ~array_contains("pixels", lit(-1).cast("smallint"))
    pixel_rows = raster.filter("page_no = 0").select(
        "cv_id",
        "y",
        size(F.filter("pixels", lambda pixel: pixel > white_threshold)).alias("white"),
        when(has_no_nulls, size("pixels"))
        .otherwise(size(array_compact("pixels")))
        .alias("pixels"),
    )
    ratio = try_divide(F.sum("white"), F.sum("pixels"))
    return pixel_rows.distinct().groupBy("cv_id").agg(ratio.alias("white_ratio"))


def with_layout(pdfs: DataFrame, raster: DataFrame) -> DataFrame:
    """Add ``white_ratio``, the white space ``bonus`` and ``layout`` (the bonus, plus 3 if ``margins_ok``).

    Requires the columns from :func:`with_margins`. A first page without words scores 0.
    """
    bonus = rules.white_space_bonus(col("white_ratio"))
    layout = (
        when(isnull("left_margin"), 0)
        .when(col("margins_ok"), bonus + 3)
        .otherwise(bonus)
    )
    return pdfs.join(white_ratios(raster), "cv_id", "left").withColumns(
        {"bonus": bonus, "layout": layout}
    )


def with_consistency(cvs: DataFrame) -> DataFrame:
    """Add ``bullet_score``, ``date_score`` and their mean, ``consistency``, all computed from the raw text."""
    text = col("text")
    scored = cvs.withColumns(
        {"bullet_score": rules.bullet_score(text), "date_score": rules.date_score(text)}
    )
    return scored.withColumn(
        "consistency", rules.consistency(col("bullet_score"), col("date_score"))
    )


def presentation_scores(
    pdfs: DataFrame,
    pages: DataFrame,
    words: DataFrame,
    raster: DataFrame,
    settings: PresentationSettings = PresentationSettings(),
) -> DataFrame:
    """Return ``cv_id``, the five dimension scores and ``presentation_score``, their sum scaled to 0-100."""
    text_scores = with_consistency(pdfs).select(
        "cv_id",
        "consistency",
        rules.page_length_score(col("page_count")).alias("page_length"),
        rules.ats_score(col("text")).alias("ats"),
    )
    scored = with_layout(
        with_margins(
            with_typography(text_scores, pages, settings), pages, words, settings
        ),
        raster,
    )
    total = sum(map(col, DIMENSIONS.values())) * (100 / (5 * len(DIMENSIONS)))
    return scored.select(
        "cv_id", *DIMENSIONS.values(), total.alias("presentation_score")
    )


def _dimension_scores() -> Column:
    """Return the five scores as an array of structs that sort by score, then by dimension order."""
    return array(
        *(
            struct(
                col(column).alias("score"),
                lit(position).alias("position"),
                lit(name).alias("dimension"),
            )
            for position, (name, column) in enumerate(DIMENSIONS.items())
        )
    )


def _join_advice(scores: DataFrame, dimensions: Column, advice: DataFrame) -> DataFrame:
    joined = scores.select("cv_id", inline(dimensions)).join(
        advice.distinct(), ["dimension", "score"], "left"
    )
    return joined.select(
        "cv_id", "dimension", "score", or_empty("text").alias("advice_text")
    )


def advice_per_dimension(scores: DataFrame, advice: DataFrame) -> DataFrame:
    """Return ``cv_id, dimension, score, advice_text``, five rows per CV. The text is empty if no advice matches."""
    return _join_advice(scores, _dimension_scores(), advice)


def advice_for_weakest_dimension(scores: DataFrame, advice: DataFrame) -> DataFrame:
    """Like :func:`advice_per_dimension`, but only for each CV's lowest-scoring dimension."""
    return _join_advice(scores, array(array_min(_dimension_scores())), advice)


def layout_risks(
    words: DataFrame,
    min_height: float = TINY_TEXT_THRESHOLD,
    column_gap: float = COLUMN_GAP,
) -> DataFrame:
    """Return per-page indicators of hidden keywords (tiny words) and multi-column layouts (split lines)."""
    page_key = ["cv_id", "page_no"]
    tiny_word = when(col("y_bottom") - col("y_top") < min_height, col("word"))
    word_counts = (
        words.distinct().groupBy(*page_key, tiny_word.alias("tiny_word")).count()
    )
    is_tiny = isnotnull("tiny_word")
    word_stats = word_counts.groupBy(*page_key).agg(
        F.sum("count").alias("word_boxes"),
        F.sum(when(is_tiny, col("count")).otherwise(0)).alias("tiny_words"),
        F.min(when(is_tiny, struct(-col("count"), "tiny_word")))["tiny_word"].alias(
            "top_tiny_word"
        ),
    )
    line_stats = (
        _detect_split_lines(words, column_gap)
        .groupBy(*page_key)
        .agg(count("*").alias("text_lines"), count_if("is_split").alias("split_lines"))
    )
    return word_stats.join(line_stats, page_key)


def _detect_split_lines(words: DataFrame, column_gap: float) -> DataFrame:
    """Return one row per text line, flagging lines that contain a gap wider than ``column_gap``.

    Boxes that start within ``column_gap / 2`` of each other can't have such a gap between them, so
    they are merged first. This bounds a line's window size by the page width, regardless of its box
    count. Reversed boxes (``x1 < x0``) are the only exception and are not merged.
    """
    line_key = ["cv_id", "page_no", "y_top"]
    reversed_box = when(col("x1") < col("x0"), struct("x0", "x1", "y_bottom", "word"))
    segments = words.groupBy(
        *line_key, rint(col("x0") / (column_gap / 2)), reversed_box
    ).agg(F.min("x0").alias("start"), F.max("x1").alias("end"))
    preceding_rows = (
        Window.partitionBy(*line_key)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = segments.select(
        *line_key, (col("start") - F.max("end").over(preceding_rows)).alias("gap")
    )
    return gaps.groupBy(*line_key).agg((F.max("gap") > column_gap).alias("is_split"))
