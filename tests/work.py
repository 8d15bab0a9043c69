"""Test helpers for collecting Spark shuffle metrics over a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkMetrics:
    shuffled_bytes: int = 0
    left_on_disk: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkMetrics]:
    """Yield shuffle metrics that are populated when the context exits."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def list_shuffle_files() -> set[Path]:
        local_dirs = context.env().blockManager().diskBlockManager().localDirsString()
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    metrics = WorkMetrics()
    initial_bytes = get_shuffle_write_bytes()
    initial_files = list_shuffle_files()
    yield metrics
    metrics.shuffled_bytes = get_shuffle_write_bytes() - initial_bytes
    for path in list_shuffle_files() - initial_files:
        with suppress(FileNotFoundError):
            metrics.left_on_disk += path.stat().st_size
