"""Test that index builds and searches never collect a table to the driver that grows with the postings or CVs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.operators.ranking import number_rows


def test_number_rows_avoids_broadcast_when_input_size_is_underestimated(spark):
    exploded_df = spark.range(3).select(
        "id", explode(sequence(lit(1), lit(500))).alias("value")
    )
    numbered_df = number_rows(exploded_df, ["id"], ["value"], "place")
    assert collect_sorted_tuples(numbered_df, "id", "value", "place") == [
        (key, n, n) for key in range(3) for n in range(1, 501)
    ]
    assert "BroadcastExchange" not in physical_plan(numbered_df)
