"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from tests.rows import physical_plan
from vitaweave.queries import get_named_queries

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "name", ["cv_clean_text", "rule_issues", "acronym_terms", "consistency_score"]
)
def test_per_cv_queries_avoid_python_udfs_and_shuffles_after_extraction(
    spark, folder, name
):
    plan = physical_plan(QUERIES[name](spark, folder))
    assert not re.search("Python|InArrow|InPandas", plan)
    assert plan.count("Exchange") == 2


def test_margin_check_pushes_down_page_filter_and_prunes_columns(spark, folder):
    plan = physical_plan(QUERIES["margin_check"](spark, folder))
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "x0#" in line
    )
    assert "EqualTo(page_no,0)" in scan and "word#" not in scan
    assert "text#" not in plan and "blocks#" not in plan
