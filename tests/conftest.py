"""Shared Spark session and fixtures for building small test DataFrames."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import arrow_table
from vitaweave.session import build_session, session_settings
from vitaweave.sources.schemas import TABLE_SCHEMAS, to_ddl
from vitaweave.sources.store import Store, Table
from vitaweave.sources.tables import Tables

# Tiny tables don't benefit from the optimizing JIT compiler or a large young generation.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=384m"
)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset so that tests catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "results"))


@pytest.fixture
def stopping_after(monkeypatch):
    """Return a context manager that simulates a job failure right after a write to the named table."""
    original_add_version = Table.add_version

    @contextmanager
    def fail_after_write(table_name: str):
        def add_version_and_fail(table, *args, **kwargs):
            version = original_add_version(table, *args, **kwargs)
            if table.path.endswith(table_name):
                raise InterruptedError("stopped by the test")
            return version

        expect_failure = pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        )
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(Table, "add_version", add_version_and_fail)
            yield

    return fail_after_write


@pytest.fixture(scope="session")
def frame(spark):
    """Return a DataFrame factory that takes a table name or DDL schema, and rows as tuples or dicts of non-null values."""

    def create_df(schema: str, *rows):
        return spark.createDataFrame(
            arrow_table(
                to_ddl(TABLE_SCHEMAS[schema]) if schema in TABLE_SCHEMAS else schema,
                rows,
            )
        )

    return create_df


@pytest.fixture(scope="session")
def tables(spark, frame):
    """Return a factory that builds input tables from rows keyed by table name. Omitted tables are empty."""

    def create_tables(**rows_by_table) -> Tables:
        return Tables(
            spark,
            **{
                name: frame(name, *rows_by_table.get(name, ()))
                for name in TABLE_SCHEMAS
            },
        )

    return create_tables


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a helper that applies a column function to each value and collects the results in input order."""

    def apply(column_fn, values, data_type="string") -> list:
        input_df = frame(f"position int, value {data_type}", *enumerate(values))
        results = input_df.select(
            "position", column_fn(input_df["value"]).alias("result")
        ).toArrow()
        return results.sort_by("position")["result"].to_pylist()

    return apply


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so that small inputs shuffle like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, overrides):
        yield
