"""Tests for data skipping on small key batches and for scratch table cleanup in iterative jobs."""

from __future__ import annotations

from pyspark.sql.functions import xxhash64

from tests.rows import collect_sorted_tuples
from vitaweave.operators.components import connected_components
from vitaweave.session import get_shared_folder
from vitaweave.sources.pruning import build_key_range_filter
from vitaweave.sources.store import glob_paths


def test_key_range_filter_skips_most_rows_of_sorted_table(spark, tmp_path):
    def make_hashed_ids(count: int):
        return spark.range(count, numPartitions=2).select(xxhash64("id").alias("cv_id"))

    folder = str(tmp_path / "pages")
    make_hashed_ids(200_000).sortWithinPartitions("cv_id").write.option(
        "parquet.page.row.count.limit", 500
    ).parquet(folder)
    filtered_df = spark.read.parquet(folder).filter(
        build_key_range_filter(make_hashed_ids(10), "cv_id")
    )
    assert sorted(map(tuple, filtered_df.collect())) == collect_sorted_tuples(
        make_hashed_ids(10)
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 20_000


def test_key_range_filter_merges_closest_ranges_without_dropping_keys(frame):
    step = 2**56
    batch_keys = [-(2**63), 0, step, 50 * step, 2**63 - 1]
    other_keys = [-step, step // 2, 20 * step, 99 * step]
    table_df, keys_df = (
        frame("key long", *((key,) for key in [*values, None]))
        for values in (batch_keys + other_keys, batch_keys)
    )
    assert collect_sorted_tuples(
        table_df.filter(build_key_range_filter(keys_df, "key", 4))
    ) == sorted((key,) for key in [*batch_keys, step // 2])
    assert table_df.filter(
        build_key_range_filter(keys_df.filter("key IS NULL"), "key")
    ).isEmpty()


def test_connected_components_cleans_up_intermediate_tables(spark):
    def count_scratch_tables() -> int:
        return len(glob_paths(spark, f"{get_shared_folder(spark)}/scratch-*"))

    initial_count = count_scratch_tables()
    roots = connected_components(spark.range(20).selectExpr("id AS a", "id + 1 AS b"))
    assert count_scratch_tables() == initial_count + 1 and collect_sorted_tuples(
        roots
    ) == [(node, 0) for node in range(1, 21)]
