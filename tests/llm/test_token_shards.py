"""Tests for wavelet matrices against NumPy arrays, and for token shard files against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import AMBIGUOUS_ID_DOCUMENTS, EDGE_CASE_DOCUMENTS, generate_text
from tests.rows import collect_sorted_tuples
from vitaweave.llm.token_shards import TokenShard, TokenShards
from vitaweave.llm.wavelet import WaveletMatrix

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((n * 37 % 101, generate_text(n, 5 * n)) for n in range(60)),
]


@pytest.mark.parametrize(
    "length, symbols",
    [(1, 1), (511, 2), (512, 256), (1024, 5), (5000, 300), (200_000, 90_000)],
)
def test_access_count_and_occurrences_match_linear_scan(length, symbols):
    tokens = np.random.default_rng(length).permutation(np.arange(length) % symbols) * 3
    matrix = WaveletMatrix.from_bytes(**WaveletMatrix.build(tokens).to_bytes())
    assert (matrix.to_array() == tokens).all() and (
        matrix.access(np.arange(length)) == tokens
    ).all()
    for token in [*tokens[:10], tokens.max(), 1, 10**6]:
        positions = np.flatnonzero(tokens == token).tolist()
        assert matrix.occurrences(token).tolist() == positions
        assert matrix.occurrences(token, np.s_[1:3]).tolist() == positions[1:3]
        assert (
            matrix.count(token, length // 3, length // 2)
            == (tokens[length // 3 : length // 2] == token).sum()
        )
    with pytest.raises(IndexError):
        matrix.access([length])


@pytest.fixture(scope="module")
def shards(documents, tmp_path_factory) -> TokenShards:
    return TokenShards.write(
        documents(*ROWS),
        str(tmp_path_factory.mktemp("tokens")),
        end_id=2,
        shard_tokens=1500,
    )


@pytest.fixture(scope="module")
def encoded(library) -> dict[int, list[int]]:
    return {
        doc_id: [*library.encode(text or "").ids, 2] for doc_id, text in sorted(ROWS)
    }


def test_documents_are_read_back_in_id_order(shards, encoded):
    offsets = np.cumsum([0, *map(len, encoded.values())])
    expected = [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), offset in zip(encoded.items(), offsets)
    ]
    assert collect_sorted_tuples(shards.documents()) == expected


def test_shards_open_independently_and_concatenate_in_manifest_order(shards, encoded):
    files = collect_sorted_tuples(shards.manifest(), "start", "file_name")
    token_arrays = [
        TokenShard.open(f"{shards.folder}/shards/{name}").tokens.to_array()
        for _, name in files
    ]
    assert len(files) > 8 and np.concatenate(token_arrays).tolist() == sum(
        encoded.values(), []
    )


def test_counts_and_occurrences_cover_all_shards(shards, encoded):
    token = encoded[37][1]
    positions = [
        (doc_id, i)
        for doc_id, ids in encoded.items()
        for i, token_id in enumerate(ids)
        if token_id == token
    ]
    assert collect_sorted_tuples(shards.occurrences(token)) == positions
    assert collect_sorted_tuples(shards.count(2, token, token, 99_999)) == [
        (2, len(ROWS)),
        (token, len(positions)),
        (99_999, 0),
    ]


def test_preserves_duplicate_ids_and_orders_null_ids_last(documents, tmp_path):
    actual_df = TokenShards.write(
        documents(*AMBIGUOUS_ID_DOCUMENTS), str(tmp_path), end_id=2
    ).documents()
    assert [
        doc_id for _, doc_id in collect_sorted_tuples(actual_df, "start", "doc_id")
    ] == [1, 1, 1, None, None]


def test_empty_input_returns_no_rows(documents, tmp_path):
    assert (
        collect_sorted_tuples(
            TokenShards.write(documents(), str(tmp_path), end_id=2).documents()
        )
        == []
    )
