"""Split a table into consecutive batches, for jobs that process their input incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx


def split_by_sequence(df: DataFrame, sequence_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into two batches at the approximate median of ``sequence_col``, which must be non-null."""
    median = df.agg(percentile_approx(sequence_col, 0.5, 100)).first()[0] or 0
    return df.filter(col(sequence_col) <= median), df.filter(col(sequence_col) > median)
