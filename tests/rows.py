"""Helpers for building test rows and collecting results as plain Python values."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def arrow_table(schema: str, rows) -> pa.Table:
    column_names = _arrow_schema(schema).names
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, _arrow_schema(schema))


def timestamp_at_day(day_offset: float) -> datetime:
    """Return the UTC timestamp ``day_offset`` days after Monday, 6 January 2025."""
    return datetime(2025, 1, 6, tzinfo=UTC) + timedelta(days=day_offset)


def make_cv_file_row(cv_id: int, text: str | bytes | None, **overrides) -> dict:
    """Build a ``cv_files`` row for a plain-text CV."""
    content = text.encode() if isinstance(text, str) else text
    return {
        "cv_id": cv_id,
        "file_path": f"{cv_id}.txt",
        "content": content,
        "uploaded_at": timestamp_at_day(0),
        **overrides,
    }


def page(cv_id: int, page_no: int, text: str | None = None, spans=()) -> dict:
    """Build a ``cv_pages`` row with one line of ``(font, size)`` spans."""
    blocks = [
        {
            "lines": [
                {
                    "spans": [
                        span and {"font": span[0], "size": span[1]} for span in spans
                    ]
                }
            ]
        }
    ]
    return {
        "cv_id": cv_id,
        "page_no": page_no,
        "text": text,
        "width": 612.0,
        "height": 792.0,
        "blocks": blocks,
    }


def record(record_no: int, raw_record: str, sent: float = 0) -> dict:
    """Build a ``job_feed`` row."""
    return {
        "record_no": record_no,
        "file_name": "feed.csv",
        "sent_at": timestamp_at_day(sent),
        "raw_record": raw_record,
    }


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain`` output. After an action, it includes changes made by adaptive query execution."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = df.select(*columns or ["*"]).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
