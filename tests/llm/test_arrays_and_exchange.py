"""Tests for the array, hashing and shuffle helpers shared by all operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import AMBIGUOUS_ID_DOCUMENTS, generate_text, words_of
from tests.rows import collect_sorted_tuples
from vitaweave.llm.arrays import (
    TokenizedBlock,
    blocks,
    fast_divmod,
    sort_hashes,
    window_hashes,
)
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.counts import HashCounts
from vitaweave.llm.exchange import (
    PACKETS_SCHEMA,
    Exchange,
    pack,
    unpack_records,
    unpack,
)


@settings(deadline=None)
@given(st.lists(st.text("ab \n\x00é", max_size=60)), st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    block = TokenizedBlock(pa.array(["cut off", *texts])[1:])
    assert [word.decode() for word in block.spelled().to_pylist()] == [
        w for text in texts for w in words_of(text)
    ]
    assert block.spaced().to_pylist() == [
        "".join(f" {word}" for word in words_of(text)).encode() for text in texts
    ]
    windows = [
        tuple(w[i : i + width])
        for w in map(words_of, texts)
        for i in range(len(w) - width + 1)
    ]
    hashes = window_hashes(block.hashes(), width)[block.windows(width)[1]].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * 40,
        *("a" * i + "b" + "a" * (39 - i) for i in range(40)),
        *("\0" * n for n in range(1, 20)),
    ]
    assert len(set(TokenizedBlock(pa.array(words)).hashes())) == len(words)


def test_blocks_preserve_all_rows_without_splitting_them():
    texts = ["x" * size for size in (0, 4, 4, 100, 0, 3, 9)]
    block_texts = [
        block["text"].to_pylist()
        for block in blocks([pa.record_batch({"text": texts})], size=8)
    ]
    assert sum(block_texts, []) == texts and len(block_texts) > 2


@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_pack_unpack_round_trip(values):
    columns = [values, sorted(values), [7] * len(values)]
    assert [
        column.tolist()
        for column in unpack(pack([np.array(column, np.int64) for column in columns]))
    ] == columns


def test_multi_hop_exchange_routes_records_to_their_shard(spark):
    exchange = Exchange(shards=23, fan_out=3)

    def send(batches):
        for batch in batches:
            packets = exchange.send(batch["id"].to_numpy() % 23, batch["id"].to_numpy())
            if len(packets) > 3:
                raise AssertionError("more packets than the fan-out")
            yield packets

    def collect_shard_ids(key, packets):
        return pa.table(
            {"shard": [key[0]], "ids": [np.sort(unpack_records(packets)[1])]}
        )

    grouped_packets = exchange.deliver(
        spark.range(0, 500, 1, 4).mapInArrow(send, PACKETS_SCHEMA)
    )
    result_df = grouped_packets.applyInArrow(
        collect_shard_ids, "shard long, ids array<long>"
    )
    assert collect_sorted_tuples(result_df) == [
        (shard, list(range(shard, 500, 23))) for shard in range(23)
    ]


def test_null_and_duplicate_ids_get_unique_keys_in_document_order(documents):
    keyed_rows = collect_sorted_tuples(
        Corpus(documents((5, "x"), *AMBIGUOUS_ID_DOCUMENTS, (0, "y"))).rows,
        "key",
        "doc_id",
    )
    assert [doc_id for _, doc_id in keyed_rows] == [0, 1, 1, 1, 5, None, None]
    assert len({key for key, _ in keyed_rows}) == 7


def test_invalid_utf8_is_read_as_replacement_character(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_tuples(Corpus(invalid_utf8_df).rows, "text") == [
        ("a\ufffdb",)
    ]


@pytest.mark.parametrize("shard_bytes", [900, 15])
def test_frequent_and_rare_word_counts_are_exact_with_one_or_two_hops(
    documents, shard_bytes
):
    rows = [(n, generate_text(n, 20) + " hot" * 20) for n in range(60)]
    corpus = Corpus(documents(*rows))
    counts = HashCounts(
        corpus,
        lambda texts: (TokenizedBlock(texts).hashes(), TokenizedBlock(texts).counts),
        shard_bytes=shard_bytes,
    )
    expected_counts = Counter(word for _, text in rows for word in text.split())
    assert (counts.distinct, counts.total, counts.rare[0]) == (
        len(expected_counts),
        2400,
        list(expected_counts.values()).count(1),
    )
    assert sorted(counts.frequent()) == sorted(
        count for count in expected_counts.values() if count >= 16
    )
    sums_df = counts.sum_per_document(lambda keys, key_counts: [key_counts], ["found"])
    assert collect_sorted_tuples(sums_df) == [
        (n, sum(expected_counts[word] for word in text.split()), len(text.split()))
        for n, text in rows
    ]


@pytest.mark.parametrize("kind", [np.int64, np.uint64])
@pytest.mark.parametrize("size, highest", [(0, 9), (5000, 9), (5000, 2**64)])
def test_sort_hashes_is_stable_even_when_only_low_bits_differ(kind, size, highest):
    hashes = np.tile(
        np.random.default_rng(0).integers(highest, size=size, dtype=np.uint64), 2
    ).view(kind)
    sorted_hashes, order = sort_hashes(hashes)
    assert (order == np.argsort(hashes, kind="stable")).all() and (
        sorted_hashes == hashes[order]
    ).all()
    assert np.array_equal(fast_divmod(hashes, 7), np.divmod(hashes, 7))
