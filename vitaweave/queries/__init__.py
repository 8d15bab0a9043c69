"""Named queries: functions of ``(spark, data_dir)`` that run over the tables in one directory.

There is one subpackage per domain. A query that runs a full job writes to a scratch store in the
shared directory and returns the stored result. Where a query can be expressed in SQL, an adjacent
``NAME.sql`` provides a simple DuckDB reference implementation; the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public query functions of all subpackages, keyed by name."""
    subpackages = [
        importlib.import_module(m.name)
        for m in pkgutil.iter_modules(__path__, f"{__name__}.")
        if m.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }


def list_sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by name. Some files define a step shared by several queries."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def resolve_sql_steps(name: str) -> dict[str, str]:
    """Return a statement and its transitive ``-- uses:`` dependencies in topological order."""
    sql_files, statements = list_sql_files(), {}

    def visit(step: str) -> None:
        if step not in statements:
            sql = sql_files[step].read_text(encoding="utf-8")
            for dependency in re.findall(
                r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
            ):
                visit(dependency)
            statements[step] = sql

    visit(name)
    return statements


def build_sql(name: str) -> str:
    """Build a self-contained statement over the input tables, with each step as a common table expression."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
