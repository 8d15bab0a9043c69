"""Versioned result tables with atomic commits.

A table is a folder of numbered Parquet versions. Each write adds a version and creates its commit marker
last, so readers never see a partial write, and nothing is overwritten or deleted. A write with a ``run``
ID is idempotent, which makes it safe to retry jobs and replay micro-batches.
A table supports only one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from vitaweave.session import run_concurrently, new_scratch_folder
from vitaweave.sources.pruning import build_key_range_filter

# A table is fully compacted after this many upserts, which bounds read amplification.
UPSERTS_BEFORE_REWRITE = 16
# Tiered compaction: this many versions of one tier are merged into one of the next, which limits write amplification.
VERSIONS_PER_MERGE = 16

_COMPLETE = "_COMPLETE"
_VERSION_NAME_PATTERN = re.compile(
    r"v(\d+)\.(replace|append|upsert|merge)((?:-\w+)*)(?:\.([\w-]+))?"
)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, on any file system that Spark can read."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(path)
    )
    # Fetch one "{uri,uri}" string, since a Py4J call for each of thousands of paths takes longer than listing them.
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return re.split(r",(?=[\w+.-]+:/)", joined_paths) if joined_paths else []


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a location exists and is a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


@dataclass(frozen=True, order=True)
class Version:
    """Metadata for one write. ``key`` holds the key columns of an upsert, or the :attr:`merged` values of a merge."""

    number: int
    mode: str
    key: tuple[str, ...]
    run: str | None
    path: str

    @property
    def merged(self) -> tuple[int, int]:
        """The compaction tier and the number of the earliest version whose rows this version contains."""
        return tuple(map(int, self.key)) if self.mode == "merge" else (0, self.number)


class Table:
    """A versioned table that supports replace, append and upsert writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema: StructType | None = None
        # Versions are cached after the first write. With a single writer, there is no need to list them again.
        self._written: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._written or self._list(f"/{_COMPLETE}")

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of version ``up_to``."""
        live_versions = self._live(up_to)
        if not live_versions:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        upsert_versions = [
            version for version in live_versions if version.mode == "upsert"
        ]
        base_versions = [
            version for version in live_versions if version.mode != "upsert"
        ]
        if not upsert_versions:
            return self.rows_of(*base_versions)
        key = list(upsert_versions[-1].key)
        upsert_dfs = [
            self.rows_of(version).withColumn("_version", lit(version.number))
            for version in upsert_versions
        ]
        latest_df = (
            reduce(DataFrame.unionByName, upsert_dfs)
            .withColumn(
                "_age", rank().over(Window.partitionBy(*key).orderBy(desc("_version")))
            )
            .filter("_age = 1")
            .drop("_version", "_age")
        )
        if not base_versions:
            return latest_df
        return latest_df.unionByName(
            self.rows_of(*base_versions).join(
                self.rows_of(*upsert_versions), key, "left_anti"
            )
        )

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` before the first write."""
        return self.read() if self.versions() else template_df.limit(0)

    def read_around(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Like :meth:`read_or_empty`, but filter to the batch's ``key`` ranges so the scan skips files and row groups."""
        if not self.versions():
            return batch_df.limit(0)
        return self.read().filter(build_key_range_filter(batch_df, key))

    def rows_of(self, *versions: Version) -> DataFrame:
        """Read the rows written by the given versions."""
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(version.path for version in versions))
        self._schema = self._schema or df.schema
        return df

    def not_yet_fed_from(self, source: Table) -> list[tuple[Version, str]]:
        """Return the appends to ``source`` not yet processed into this table, each with the run ID to use."""
        committed_runs = {version.run for version in self.versions()}
        appends = (
            (version, f"from-{version.number}")
            for version in source.versions()
            if version.mode == "append"
        )
        return [(version, run) for version, run in appends if run not in committed_runs]

    def replace(self, rows: DataFrame, run: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows``. Like append and upsert, returns the rows as stored."""
        return self._write(rows, "replace", run)

    def append(self, rows: DataFrame, run: str | None = None) -> DataFrame:
        """Append ``rows``. Do not mix appends and upserts on the same table.

        Earlier appends are compacted and sorted by the first column, so that :meth:`read_around` skips most of their data.
        """
        while (
            len(recent_versions := self._live()[-VERSIONS_PER_MERGE:])
            == VERSIONS_PER_MERGE
        ):
            tier, first_number = recent_versions[0].merged
            if tier != recent_versions[-1].merged[0]:
                break
            self._write(
                self.rows_of(*recent_versions).orderBy(rows.columns[0]),
                f"merge-{tier + 1}-{first_number}",
                None,
            )
        return self._write(rows, "append", run)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], run: str | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same non-null key. Writes only ``rows`` (merge-on-read)."""
        if len(self._live()) > UPSERTS_BEFORE_REWRITE:
            self.compact()
        return self._write(rows, "-".join(["upsert", *key]), run)

    def compact(self) -> None:
        """Rewrite the table as a single version, so that readers can skip all earlier ones."""
        self.replace(self.read())

    def add_version(
        self,
        write_fn: Callable[[str], None],
        mode: str = "replace",
        run: str | None = None,
    ) -> Version:
        """Call ``write_fn`` with a new version folder and commit it, unless ``run`` is already committed."""
        if run is not None and not re.fullmatch(r"[\w-]+", run):
            raise ValueError(
                f"A run name holds only letters, digits, '_' and '-', unlike {run!r}"
            )
        committed_versions = self.versions()
        for version in committed_versions:
            if run is not None and version.run == run:
                return version
        next_number = (
            max(
                (attempt.number for attempt in self._written or self._list("")),
                default=0,
            )
            + 1
        )
        folder, self._written = (
            f"{self.path}/v{next_number:06d}.{mode}" + (f".{run}" if run else ""),
            None,
        )
        write_fn(folder)
        file_system, commit_marker = _resolve_hadoop_path(
            self.spark, f"{folder}/{_COMPLETE}"
        )
        file_system.createNewFile(commit_marker)
        self._written = [*committed_versions, _parse_version(folder)]
        return self._written[-1]

    def _write(self, rows: DataFrame, mode: str, run: str | None) -> DataFrame:
        self._schema = rows.schema
        return self.rows_of(self.add_version(rows.write.parquet, mode, run))

    def _list(self, suffix: str) -> list[Version]:
        folders = (
            path.removesuffix(suffix)
            for path in glob_paths(self.spark, f"{self.path}/v*{suffix}")
        )
        return sorted(filter(None, map(_parse_version, folders)))

    def _live(self, up_to: int | None = None) -> list[Version]:
        versions = [
            version
            for version in self.versions()
            if up_to is None or version.number <= up_to
        ]
        last_replace_number = max(
            (version.number for version in versions if version.mode == "replace"),
            default=0,
        )
        live_versions = []
        for version in reversed(versions):
            if (
                last_replace_number
                <= version.number
                < (live_versions[-1].merged[1] if live_versions else math.inf)
            ):
                live_versions.append(version)
        return live_versions[::-1]


def _parse_version(folder: str) -> Version | None:
    match = _VERSION_NAME_PATTERN.fullmatch(folder.rpartition("/")[2])
    return match and Version(
        int(match[1]), match[2], tuple(match[3].split("-")[1:]), match[4], folder
    )


class Store:
    """A folder of result tables, used as a job's output location."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, new_scratch_folder(spark))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table and return its stored rows."""
        return self.table(name).replace(rows)

    def write_all(
        self, **dfs: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return their stored rows by name.

        Pass a callable when building a table's DataFrame involves work that should also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            return self.write(name, dfs[name]() if callable(dfs[name]) else dfs[name])

        return dict(
            zip(
                dfs,
                run_concurrently(
                    self.spark, *(partial(write_table, name) for name in dfs)
                ),
            )
        )
