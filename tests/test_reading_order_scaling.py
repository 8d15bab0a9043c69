"""Tests for how reading_order partitions word boxes across tasks."""

from __future__ import annotations

import re

from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.operators import reading_order


def test_partition_count_scales_with_box_count_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(reading_order, "BOXES_PER_TASK", 10)
    box_exprs = "id % 2 * 12D AS x0", "x0 + 10 AS x1", "0D AS y_top", "12D AS y_bottom"
    words = spark.range(400).selectExpr(
        "id div 2 AS cv_id", "0 AS page_no", "string(id % 2) AS word", *box_exprs
    )
    pages = reading_order.reading_order(words)
    (num_partitions,) = re.findall(r"(\d+)\), REPARTITION_BY_NUM", physical_plan(pages))
    assert int(num_partitions) >= 40
    assert collect_sorted_tuples(pages) == [
        (cv_id, 0, 1, 2, "0 1") for cv_id in range(200)
    ]
