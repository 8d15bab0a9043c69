"""A DuckDB test oracle over a directory of Parquet tables, with helpers to compare its results with Spark's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from vitaweave.queries import resolve_sql_steps
from vitaweave.sources.schemas import TABLE_SCHEMAS


class Oracle:
    """Runs the library's SQL statements in DuckDB, materializing each step as a table for later steps to reuse."""

    def __init__(self, data_dir: str | Path):
        self.connection = duckdb.connect(config={"threads": 4})
        self._computed: set[str] = set()
        for table in TABLE_SCHEMAS:
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def table(self, name: str) -> pa.Table:
        """Return the named query result or input table as an Arrow table."""
        for step, statement in (
            {} if name in TABLE_SCHEMAS else resolve_sql_steps(name)
        ).items():
            if step not in self._computed:
                self.connection.execute(f"CREATE TABLE {step} AS\n{statement}")
                self._computed.add(step)
        return pa.table(self.connection.sql(f"FROM {name}"))

    def rows(self, name: str) -> list[dict]:
        """Return the named query result or input table as a list of dicts."""
        return self.table(name).to_pylist()


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def floats_last_key(row: tuple) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=floats_last_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def assert_tables_equal(got: pa.Table, wanted: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (got, wanted)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    for actual_row, expected_row in zip(_sorted_rows(got), _sorted_rows(wanted)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(got) == len(wanted), f"{len(got)} rows instead of {len(wanted)}"
