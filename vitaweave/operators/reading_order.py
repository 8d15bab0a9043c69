"""Reconstruct page text from word boxes without interleaving side-by-side columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)

from vitaweave.operators.presentation import COLUMN_GAP, TINY_TEXT_THRESHOLD
from vitaweave.operators.spreading import spread

# Target number of visible word boxes per task for deduplication and sorting.
BOXES_PER_TASK = 250_000

_PAGE_KEY = ["cv_id", "page_no"]


def reading_order(
    words: DataFrame,
    min_height: float = TINY_TEXT_THRESHOLD,
    column_gap: float = COLUMN_GAP,
) -> DataFrame:
    """Return ``cv_id, page_no, column_count, visible_words, text``, with each page's lines ordered column by column.

    Columns are separated by gaps wider than ``column_gap`` points that span the full page height.
    Hidden words can be very numerous, so they are filtered out during the scan. The visible words
    are aggregated to one row per page.
    """
    legible = words.filter(col("y_bottom") - col("y_top") >= min_height)
    deduped = spread(legible, lit(1), BOXES_PER_TASK, *_PAGE_KEY).distinct()
    left_to_right = Window.partitionBy(*_PAGE_KEY).orderBy(
        "x0", "x1", "y_top", "word", "y_bottom"
    )
    prev_max_x1 = F.max("x1").over(
        left_to_right.rowsBetween(Window.unboundedPreceding, -1)
    )
    column_no = (
        count_if("after_gap").over(
            left_to_right.rowsBetween(Window.unboundedPreceding, 0)
        )
        + 1
    )
    boxes = deduped.withColumn(
        "after_gap", col("x0") - prev_max_x1 > column_gap
    ).withColumn("column", column_no)

    lines = boxes.groupBy(*_PAGE_KEY, "column", "y_top").agg(
        array_join(
            sort_array(collect_list(struct("x0", "x1", "word")))["word"], " "
        ).alias("line"),
        count("*").alias("words"),
    )
    pages = lines.groupBy(*_PAGE_KEY).agg(
        F.max("column").cast("int").alias("column_count"),
        F.sum("words").alias("visible_words"),
        array_join(
            sort_array(collect_list(struct("column", "y_top", "line")))["line"], "\n"
        ).alias("text"),
    )
    return (
        words.select(*_PAGE_KEY)
        .distinct()
        .join(pages, _PAGE_KEY, "left")
        .fillna(0)
        .fillna("")
    )
