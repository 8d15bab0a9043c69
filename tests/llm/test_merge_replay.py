"""Tests for pre-tokenization, BPE merge replay and decoding, using tiktoken as the reference."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import AMBIGUOUS_ID_DOCUMENTS, EDGE_CASE_DOCUMENTS, generate_text
from tests.rows import collect_sorted_tuples
from vitaweave.llm import queries
from vitaweave.llm.merge_replay import MergeReplay, ReplayCodec
from vitaweave.llm.ranked_tokens import (
    SPLIT_PATTERN,
    Merges,
    character_kinds,
    read_ranks,
    split_words,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
ROWS = [
    *((doc_id, generate_text(doc_id, 200)) for doc_id in range(2, 40)),
    *EDGE_CASE_DOCUMENTS,
    *AMBIGUOUS_ID_DOCUMENTS,
]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_replay(replay: MergeReplay, texts: list[str]) -> list[list[int]]:
    words, offsets = split_words(pa.array(texts, pa.string()), replay.kinds)
    ids = replay.encode(words).to_pylist()
    return [
        np.frombuffer(b"".join(ids[start:end]), np.int32).tolist()
        for start, end in pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    return make_tiktoken_encoding(read_ranks())


@pytest.fixture(scope="module")
def codec(spark) -> ReplayCodec:
    return ReplayCodec(spark)


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(st.text("''  \n\t\xa0 \x1cstrevlmdS1٣.é漢😀́", max_size=12), max_size=4)
)
def test_split_words_matches_regex(texts):
    words, offsets = split_words(pa.array(texts, pa.string()), character_kinds())
    actual = [
        words[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_encoding_matches_tiktoken_across_unicode_planes(encoding):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x33000, 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{char}s {char}1{char}'t" for char in characters[i::50])
        for i in range(50)
    ]
    replay = MergeReplay(Merges.of(read_ranks()), character_kinds())
    assert encode_with_replay(replay, texts) == encoding.encode_ordinary_batch(texts)


@pytest.mark.parametrize("seed", range(40))
def test_encoding_matches_tiktoken_for_random_ranks(seed):
    """Use synthetic ranks that ignore training order: tokens can outrank their parts or be unreachable by merging."""
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(10 + 8 * seed)}
    )
    rng.shuffle(tokens)
    if seed % 2:
        tokens.sort(key=len)
    ranks = SINGLE_BYTE_RANKS | {token: 300 + 2 * i for i, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("aabbc ", k=rng.randint(0, 40))) for _ in range(200)
    ] + ["a" * 101, "ab" * 60]
    replay = MergeReplay(Merges.of(ranks), character_kinds())
    assert encode_with_replay(replay, texts) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("shared_words", [0, 50, 100_000])
def test_codec_matches_tiktoken_for_any_broadcast_size(
    spark, documents, encoding, shared_words
):
    codec = ReplayCodec(spark, shared_words=shared_words)
    encoded_df = codec.encode(documents(*ROWS))
    expected = [(doc_id, encoding.encode_ordinary(text or "")) for doc_id, text in ROWS]
    assert sorted(collect_sorted_tuples(encoded_df), key=repr) == sorted(
        expected, key=repr
    )
    assert Counter(collect_sorted_tuples(codec.decode(encoded_df))) == Counter(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_word_table_has_one_row_per_distinct_word(codec, documents, encoding):
    counts = Counter(
        word for _, text in ROWS for word in regex.findall(SPLIT_PATTERN, text or "")
    )
    expected = sorted(
        (word, count, encoding.encode_ordinary(word)) for word, count in counts.items()
    )
    assert collect_sorted_tuples(codec.word_table(documents(*ROWS))) == expected


def test_empty_input_returns_no_rows(codec, documents):
    assert (
        collect_sorted_tuples(codec.round_trip(documents()))
        == collect_sorted_tuples(codec.word_table(documents()))
        == []
    )


def test_decode_replaces_invalid_utf8_and_rejects_unknown_ids(codec, frame):
    partial_utf8_id = read_ranks()[b"\xe6"]
    decoded_df = codec.decode(
        frame("doc_id long, ids array<int>", (1, None), (2, []), (3, [partial_utf8_id]))
    )
    assert collect_sorted_tuples(decoded_df) == [(1, ""), (2, ""), (3, "�")]
    replay = MergeReplay(Merges.of(SINGLE_BYTE_RANKS | {b"ab": 300}), character_kinds())
    for unknown_id in (-1, 299, 301, None):
        with pytest.raises(ValueError, match=f"lacks the id {unknown_id}"):
            replay.decode(pa.array([[97, unknown_id]]))


def test_rejects_ranks_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        Merges.of({b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, data_root, encoding):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")),
        "doc_id",
        "text",
    ):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(content).hexdigest()
                    for content in (ids, text.encode())
                ),
            )
        )
    assert (
        collect_sorted_tuples(
            queries.merge_replay_round_trip(spark, str(data_root / "sf0.01"))
        )
        == expected
    )
