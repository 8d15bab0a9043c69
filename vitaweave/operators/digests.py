"""Table fingerprints for checking whether a stored result was computed from the same input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64


def digest(distinct_rows: DataFrame) -> str:
    """Return a hex checksum of all values, independent of row order. The rows must be distinct."""
    return f"{(distinct_rows.agg(bit_xor(xxhash64(*distinct_rows.columns))).first()[0] or 0) % 2**64:x}"
