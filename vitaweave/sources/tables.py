"""Input tables for a run, loaded from folders or passed in as DataFrames."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from vitaweave.session import run_concurrently
from vitaweave.sources.store import Table, glob_paths

# Per-CV output tables of the PDF decoder, CV parser, grammar checker and named-entity tagger.
PDF_TABLES = ("cv_pages", "cv_words", "cv_raster")
TOOL_TABLES = (*PDF_TABLES, "cv_fields", "cv_issues", "cv_terms")


class Tables:
    """A catalog of input tables looked up by name, such as ``tables["cv_files"]``.

    A name resolves to the DataFrame passed under that name, or else to the first of ``folders`` that
    contains ``NAME.parquet`` or a result table ``NAME``. This lets one job's output be another's input.
    """

    def __init__(self, spark: SparkSession, *folders: str, **dfs: DataFrame):
        self.spark = spark
        self._folders = folders
        self._given = dfs
        self._frames = dict(dfs)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise FileNotFoundError(self._not_found([name]))
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        if name not in self._frames and (df := self._load(name)) is not None:
            self._frames[name] = df
        return name in self._frames

    def require(self, *names: str) -> Tables:
        """Load the tables now, and raise ``FileNotFoundError`` listing any that don't exist."""
        unloaded_names = [name for name in names if name not in self._frames]
        found = run_concurrently(
            self.spark, *(partial(self.__contains__, name) for name in unloaded_names)
        )
        if not all(found):
            raise FileNotFoundError(
                self._not_found(
                    [name for name in unloaded_names if name not in self._frames]
                )
            )
        return self

    def with_tables(self, **dfs: DataFrame) -> Tables:
        """Return a copy with the given tables added or overridden."""
        updated = Tables(self.spark, *self._folders, **self._given | dfs)
        updated._frames = self._frames | dfs
        return updated

    def reopened(self) -> Tables:
        """Return a copy that reloads tables from their folders. A loaded table never sees files added later."""
        return Tables(self.spark, *self._folders, **self._given)

    def with_folder(self, folder: str) -> Tables:
        """Return a copy with ``folder`` prepended to the search path."""
        return Tables(self.spark, folder, *self._folders, **self._given)

    def word_list(self, name: str) -> DataFrame:
        """Return the named list from ``word_lists`` as a single ``entry`` column."""
        return self["word_lists"].filter(col("list_name") == name).select("entry")

    def word_list_family(self, prefix: str, suffix_col: str) -> DataFrame:
        """Return each ``entry`` of the lists whose names start with ``prefix``, with the name's suffix in ``suffix_col``."""
        matching_df = self["word_lists"].filter(col("list_name").startswith(prefix))
        return matching_df.select(
            substr("list_name", lit(len(prefix) + 1)).alias(suffix_col), "entry"
        )

    def _load(self, name: str) -> DataFrame | None:
        for folder in self._folders:
            if glob_paths(self.spark, f"{folder}/{name}.parquet"):
                return self.spark.read.parquet(f"{folder}/{name}.parquet")
            table = Table(self.spark, f"{folder}/{name}")
            if table.versions():
                return table.read()
        return None

    def _not_found(self, names: list[str]) -> str:
        return f"Input table(s) {', '.join(names)} not found in: {', '.join(self._folders) or 'the given DataFrames'}"
