"""Tests for the named queries on the sample tables, against reference SQL, the tokenizers library and held-out labels."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.oracle import assert_tables_equal
from tests.rows import collect_sorted_tuples
from vitaweave.llm import queries, sql


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def database(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 4})
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.perplexity_quality, sql.QUALITY_SIGNALS),
        (queries.substring_dedup, sql.WORDS_LEFT_AFTER_REPEATS),
        (queries.attention_lm_scores, sql.WORD_FREQUENCY_SCORES),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.fill_in_middle, sql.INFILLING_EXAMPLES),
        (queries.hard_negatives, sql.HARD_NEGATIVES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_on_columns_expressible_in_sql(
    spark, folder, database, query, statement
):
    doc_ids = [
        doc_id for (doc_id,) in database.sql("SELECT doc_id FROM documents").fetchall()
    ]
    database.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "fold": [zlib.crc32(b"%d" % doc_id) % 5 for doc_id in doc_ids],
            }
        ),
    )
    expected = pa.table(database.sql(statement))
    assert_tables_equal(
        query(spark, folder).toArrow().select(range(expected.num_columns)), expected
    )


def test_token_id_digests_match_tokenizers_library(spark, folder, database, library):
    expected_round_trips = []
    expected_shards = []
    offset = 0
    for doc_id, text in database.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    ).fetchall():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids[:-1], text.encode())
        )
        expected_round_trips.append((doc_id, len(ids) - 1, *digests))
        expected_shards.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_tuples(queries.bpe_round_trip(spark, folder))
        == expected_round_trips
    )
    assert (
        collect_sorted_tuples(queries.wavelet_token_shards(spark, folder))
        == expected_shards
    )


def test_toxicity_classifier_is_accurate_on_held_out_labels(spark, data_root):
    scores_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    labels_df = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    scored_pdf = scores_df.join(labels_df, "doc_id").toArrow().to_pandas()
    assert (
        scored_pdf.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf.doc_id]
    ).all()
    positive_rates = scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
