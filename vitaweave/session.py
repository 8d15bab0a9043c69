"""Spark session setup, and the shared checkpoint directory that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is CPU-intensive per byte, so even small shuffles are worth spreading over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM's case mappings give the same results and avoid slow ICU initialisation on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming state may outgrow the heap, since windows never close by default.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Micro-batches reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    builder = SparkSession.builder.appName("vitaweave").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session config values for the duration of a ``with`` block.

    Keys already set to the requested value are skipped, so concurrent blocks in other threads can't leak an override.
    """
    originals = {
        key: old_value
        for key, value in settings.items()
        if (old_value := spark.conf.get(key)) != value
    }
    try:
        for key in originals:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in originals.items():
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vitaweave-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` and return it with its lineage truncated."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` to a Parquet staging table, by default under the checkpoint directory, and read it back.

    Unlike a checkpoint, the table is compressed, gives the planner size statistics, and supports
    column pruning. Upstream shuffle files are cleaned up as soon as the write finishes.
    """
    spark = frame.sparkSession
    folder = folder or new_scratch_folder(frame.sparkSession)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`stage` function that writes to a new scratch directory, which is deleted on exit.

    Any result needed after the block must be written elsewhere before it ends.
    """
    folder = new_scratch_folder(spark)
    try:
        yield lambda frame: stage(frame, f"{folder}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def create_single_row_df(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a single-row DataFrame, e.g. for a report. Integers are always cast to ``long``."""
    columns = (
        lit(value).cast("long") if type(value) is int else lit(value)
        for value in values.values()
    )
    return spark.range(1, numPartitions=1).select(*columns).toDF(*values)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
