"""Load word lists, such as stop words or a spelling lexicon, from text files."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, lower

from vitaweave.functions.text import strip
from vitaweave.sources.store import glob_paths
from vitaweave.sources.tables import Tables


def with_word_files(tables: Tables, **paths: str) -> Tables:
    """Return ``tables`` with each named list, such as ``stop`` or ``lexicon_en``, loaded from a file. Other lists are kept.

    Files are UTF-8 with one entry per line. Entries are lowercased and deduplicated, and blank lines are dropped.
    """
    if not paths:
        return tables
    word_lists_df = (
        tables["word_lists"]
        .filter(~col("list_name").isin(*paths))
        .select("list_name", "entry")
    )
    for name, path in paths.items():
        if not glob_paths(tables.spark, path):
            raise FileNotFoundError(f"The word list {path} does not exist")
        entries_df = tables.spark.read.text(path).select(
            lit(name), lower(strip("value", "\ufeff")).alias("entry")
        )
        word_lists_df = word_lists_df.union(entries_df.filter("entry != ''").distinct())
    return tables.with_tables(word_lists=word_lists_df)
