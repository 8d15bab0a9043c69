"""Shared utilities and input conventions for document operators.

Documents are rows with an integer ``doc_id`` and a string ``text``. For every operator:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Texts are loaded whole, so
  the longest must fit in a task's memory.
- Each row is a separate document and gets its own result row. Duplicate rows are treated like any other
  duplicate. Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text.
- Other columns may be null and have any name. Reports omit them, and filters pass them through.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from vitaweave.llm.arrays import BLOCK_BYTES
from vitaweave.session import stage

WHITE_SPACE = r"[\x20\x09-\x0D]"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, the sanitized ``text``, and any ``extra_cols``.

    Also sets the session's Arrow batch size to ``BLOCK_BYTES`` unless it is already configured. Spark's
    64 MB default, buffered several times in both the JVM and Python, would dominate memory usage.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def document_order() -> list[Column]:
    """Return the sort keys that define document order."""
    return [asc_nulls_last("doc_id"), xxhash64("text")]


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether the CRC-32 of the string ``doc_id`` modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


class Corpus:
    """Documents with a unique join key, for operators that shuffle derived data and join it back.

    ``rows`` has ``doc_id``, ``text``, the full input row as the struct ``row``, and a ``key`` that
    is unique, non-null and increasing in document order. Ids that are unique and non-null are used as
    the keys; otherwise the rows are sorted, assigned surrogate keys and staged in shared storage.
    """

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        id_stats_df = docs.groupBy("doc_id").agg(
            count("*").alias("rows"), F.sum(octet_length("text")).alias("size")
        )
        needs_keys, total_bytes = id_stats_df.agg(
            F.max(isnull("doc_id") | (col("rows") > 1)), F.sum("size")
        ).first()
        self.text_bytes: int = total_bytes or 0
        rows = texts(docs, struct("*").alias("row"))
        self.rows = (
            _assign_row_keys(rows)
            if needs_keys
            else rows.withColumn("key", col("doc_id"))
        )

    def shards(self, bytes_per_shard: int) -> int:
        """Return the number of shards needed for at most ``bytes_per_shard`` bytes of text per shard."""
        return max(1, math.ceil(self.text_bytes / bytes_per_shard))

    def without(self, rejected_df: DataFrame) -> DataFrame:
        """Return the original input rows, excluding those whose ``key`` is in ``rejected_df``.

        The keys are staged so that Spark knows their size and shuffles the texts only if the keys
        are too large to broadcast.
        """
        return self.rows.join(
            stage(rejected_df.select("key")), "key", "left_anti"
        ).select("row.*")


def _assign_row_keys(df: DataFrame) -> DataFrame:
    """Assign surrogate keys in document order. The first id is a tiebreaker so duplicate rows don't skew the sort."""
    with_tiebreaker_df = stage(df.withColumn("key", monotonically_increasing_id()))
    return stage(
        with_tiebreaker_df.orderBy(*document_order(), "key").withColumn(
            "key", monotonically_increasing_id()
        )
    )


class WorkerCache:
    """An object built once per Python worker from fixed-size broadcast data and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    @classmethod
    def copy_of(cls, spark: SparkSession, obj: Any) -> WorkerCache:
        """Broadcast an object from this library without requiring the library on the executors."""
        return cls(spark, pickle.loads, cloudpickle.dumps(obj))

    def get(self) -> Any:
        """Return this worker's cached object, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
