"""Reconcile the output of external tools against the uploaded files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    isnull,
    lit,
    md5,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from vitaweave.operators.extraction import is_pdf
from vitaweave.sources.tables import PDF_TABLES


def _summarize_delivery(name: str, table: DataFrame) -> DataFrame:
    """Aggregate a table to one row per CV. Grouping by whole rows first spreads a very large CV across tasks."""
    page_no = col("page_no")
    missing_pages = (
        F.max(page_no).cast("bigint") + 1 - count_distinct(when(page_no >= 0, page_no))
    )
    # Compare large columns by hash to avoid shuffling pages and images just to count them.
    large_columns = [
        column
        for column, dtype in table.dtypes
        if column == "text" or dtype.startswith("array")
    ]
    digest = [unhex(md5(to_json(struct(*large_columns))))] if large_columns else []
    return (
        table.groupBy(*table.drop(*large_columns).columns, *digest)
        .count()
        .groupBy("cv_id")
        .agg(
            lit(name).alias("table_name"),
            F.sum("count").alias("rows"),
            F.sum(col("count") - 1).alias("repeats"),
            (F.max(page_no == 0) if name in PDF_TABLES else lit(True)).alias("usable"),
            (missing_pages if name == "cv_pages" else lit(0)).alias("pages_absent"),
        )
    )


def audit_deliveries(
    files: DataFrame, deliveries: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``cv_id, table_name, problem, amount`` for the tools' output tables, which are keyed by name.

    ``problem`` is ``orphan`` (rows of an unknown CV), ``repeated`` (duplicate rows), ``missing``
    (no parsed fields, or no first page of a decoded PDF) or ``gap`` (skipped page numbers).
    """
    delivered = reduce(
        DataFrame.unionByName,
        (_summarize_delivery(name, table) for name, table in deliveries.items()),
    )
    expected = files.select(
        "cv_id",
        (is_pdf(col("file_path")) & isnull("decode_error")).alias("decoded"),
        explode(lit(list(deliveries))).alias("table_name"),
    )
    is_required = (col("table_name") == "cv_fields") | (
        col("decoded") & col("table_name").isin(*PDF_TABLES)
    )
    problem_counts = {
        "orphan": when(isnull("decoded"), col("rows")),
        "repeated": col("repeats"),
        "missing": when(is_required & ~coalesce("usable", lit(False)), 1),
        "gap": col("pages_absent"),
    }
    reconciled = expected.join(delivered, ["cv_id", "table_name"], "full").withColumns(
        problem_counts
    )
    return reconciled.unpivot(
        ["cv_id", "table_name"], list(problem_counts), "problem", "amount"
    ).filter("amount > 0")


def uploads_to_redo(findings: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``cv_id, file_path, problems`` for uploads whose tool output is incomplete or duplicated."""
    problems = sort_array(collect_set(concat_ws(": ", "table_name", "problem")))
    return files.select("cv_id", "file_path").join(
        findings.groupBy("cv_id").agg(problems.alias("problems")), "cv_id"
    )
