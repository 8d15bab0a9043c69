"""Extract the text of each uploaded CV from decoded PDF pages or the bytes of a plain-text file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_set,
    concat,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from vitaweave.functions.text import decode_plain_text, or_empty


def is_pdf(path: Column) -> Column:
    """Return whether a path ends in ``.pdf``, ignoring case. All other files are read as plain text."""
    return path.rlike(r"(?i)\.pdf\z")


def assemble_pages(pages: DataFrame) -> DataFrame:
    """Return ``cv_id, page_count, has_gap, text``, joining each PDF's pages in order with LF.

    Collecting into a set deduplicates pages before the shuffle.
    """
    page = struct("page_no", or_empty("text").alias("text"))
    sorted_pages = pages.groupBy("cv_id").agg(
        sort_array(collect_set(page)).alias("pages")
    )
    page_numbers = col("pages.page_no")
    return sorted_pages.select(
        "cv_id",
        size("pages").alias("page_count"),
        (
            size(F.filter(page_numbers, lambda page_no: page_no >= 0))
            <= array_max(page_numbers)
        ).alias("has_gap"),
        array_join("pages.text", "\n").alias("text"),
    )


def extract_texts(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``cv_id, kind, status, page_count, text, reason`` for every upload.

    ``status`` is ``ok``, ``lossy`` (invalid bytes were dropped) or ``failed`` (no text), and
    ``reason`` explains the last two. The result is partitioned by ``cv_id``: the sort-merge join keeps
    the texts from being broadcast to the few tasks that scan the much smaller upload table.
    """
    assembled = assemble_pages(pages).withColumn("has_pages", lit(True))
    is_pdf_file = col("kind") == "pdf"
    content = col("content")
    failure_reason = (
        when(
            is_pdf_file & isnotnull("decode_error"),
            concat(lit("not decoded: "), "decode_error"),
        )
        .when(is_pdf_file & isnull("has_pages"), "no pages")
        .when(~is_pdf_file & content.isNull(), "no content")
    )
    is_failed = isnotnull("failure")
    is_lossy = ~is_pdf_file & ~is_valid_utf8(content.cast("string"))
    kind = when(is_pdf(col("file_path")), "pdf").otherwise("txt")
    return (
        files.select("cv_id", kind.alias("kind"), "content", "decode_error")
        .join(assembled.hint("merge"), "cv_id", "left")
        .withColumn("failure", failure_reason)
        .select(
            "cv_id",
            "kind",
            when(is_failed, "failed")
            .when(is_lossy, "lossy")
            .otherwise("ok")
            .alias("status"),
            when(is_pdf_file & ~is_failed, col("page_count"))
            .otherwise(0)
            .alias("page_count"),
            when(~is_pdf_file, decode_plain_text(content))
            .when(~is_failed, col("text"))
            .alias("text"),
            when(is_lossy, "not valid UTF-8").otherwise(col("failure")).alias("reason"),
        )
    )


def filter_readable(texts: DataFrame) -> DataFrame:
    """Return the CVs with extracted text, even if lossy, which is sufficient for matching."""
    return texts.filter("status != 'failed'")


def filter_lossless(texts: DataFrame) -> DataFrame:
    """Return the CVs whose text was extracted without loss, as language checks require."""
    return texts.filter("status = 'ok'")


def filter_decoded_pdfs(texts: DataFrame) -> DataFrame:
    """Return the successfully decoded PDFs, the only CVs whose layout can be scored."""
    return texts.filter("kind = 'pdf' AND status = 'ok'")


def problem_files(texts: DataFrame, lossy_too: bool = False) -> DataFrame:
    """Return ``cv_id, status, reason`` for failed extractions, including lossy ones if ``lossy_too`` is set."""
    return texts.filter("status != 'ok'" if lossy_too else "status = 'failed'").select(
        "cv_id", "status", "reason"
    )
