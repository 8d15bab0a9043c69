"""Row-level presentation scoring rules for fonts, bullets, dates, page count and image links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    flatten,
    rint,
    substring_index,
    when,
)

from vitaweave.functions.characters import DIGIT, NON_SPACE, SPACE

# Only try the first URL in each token, since it covers anything a later one would match.
_IMAGE_LINK = (
    rf"(?<!{NON_SPACE})(?>{NON_SPACE}*?https?://){NON_SPACE}+\.(?:png|jpg|svg)"
)


def page_spans(blocks: Column) -> Column:
    """Flatten a page's blocks and lines into a single array of non-null text spans."""
    lines = flatten(array_compact(blocks["lines"]))
    return coalesce(array_compact(flatten(array_compact(lines["spans"]))), array())


def font_name(span: Column) -> Column:
    """Return a span's font name without the embedded subset prefix, such as ``ABCDEF+``."""
    return substring_index(span["font"], "+", -1)


def font_size(span: Column) -> Column:
    """Return a span's font size in whole points, rounding half to even."""
    return rint(span["size"])


def bullet_score(text: Column) -> Column:
    """Return 3 if unindented lines use both ``-`` and ``•`` as bullets, otherwise 5."""
    has_dash_bullets, has_dot_bullets = (
        text.rlike(f"(?md)^{marker}{SPACE}") for marker in "-•"
    )
    return when(has_dash_bullets & has_dot_bullets, 3).otherwise(5)


def date_score(text: Column) -> Column:
    """Return 5 if year ranges use only en dashes, 3 if they use both en dashes and hyphens, otherwise 1."""
    has_en_dash, has_hyphen = (
        text.rlike(f"{DIGIT}{{4}}{SPACE}*+{dash}{SPACE}*+{DIGIT}{{4}}") for dash in "–-"
    )
    return when(~has_en_dash, 1).when(has_hyphen, 3).otherwise(5)


def consistency(bullet_points: Column, date_points: Column) -> Column:
    """Return the mean of the bullet and date scores, which is always an integer because both are odd."""
    return ((bullet_points + date_points) / 2).cast("int")


def page_length_score(page_count: Column) -> Column:
    """Return 5 for one page, 3 for two pages, otherwise 0."""
    return when(page_count == 1, 5).when(page_count == 2, 3).otherwise(0)


def ats_score(text: Column) -> Column:
    """Return 0 if the text has an image tag or image link, which breaks applicant tracking systems, otherwise 5."""
    has_image_extension = (
        text.contains(".png") | text.contains(".jpg") | text.contains(".svg")
    )
    return when(
        text.contains("<img") | (has_image_extension & text.rlike(_IMAGE_LINK)), 0
    ).otherwise(5)


def white_space_bonus(white_ratio: Column) -> Column:
    """Return 2 if the page is over 70% white, 1 if at least 50%, otherwise 0 (including for a null ratio)."""
    return when(white_ratio > 0.7, 2).when(white_ratio >= 0.5, 1).otherwise(0)
