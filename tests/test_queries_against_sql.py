"""Tests that queries with reference SQL return exactly the same results as DuckDB."""

from __future__ import annotations

import pytest

from tests.odd_rows import write_tables_with_edge_cases
from tests.oracle import Oracle, assert_tables_equal
from vitaweave.operators import search
from vitaweave.queries import get_named_queries

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def odd_tables(spark, data_root, tmp_path_factory):
    folder = write_tables_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )
    return folder, Oracle(folder)


def test_proofreading_matches_reference_sql_except_message_column(spark, odd_tables):
    report = QUERIES["cv_proofread"](spark, odd_tables[0]).toArrow()
    assert_tables_equal(
        report.drop_columns("message"), odd_tables[1].table("proofreading_findings")
    )
    assert all(report["message"].to_pylist())
