"""Tests that compare the backtracking BPE encoder and the decoder with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import AMBIGUOUS_ID_DOCUMENTS, EDGE_CASE_DOCUMENTS
from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.llm.bpe import BacktrackingEncoder, BpeCodec
from vitaweave.llm.tokenizing import library_encoder, read_tokenizer

FRAGMENTS = [*"aest '.,\n\t1éüQ漢€\u00a0\u2003\u3000\x85\x1c😀\u0558<|"]
FRAGMENTS += ["  ", "'ll", "'re", "the", "<|endoftext|>", "===", "00"]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def encoders():
    return BacktrackingEncoder(read_tokenizer()), library_encoder(read_tokenizer())


@settings(max_examples=1000, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_backtracking_and_chunked_encoders_match_library(encoders, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [encoders[0].encode(text) for text in texts] == expected
    ids, offsets = encoders[1].encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encoding_of_concatenated_random_tokens_matches_library(encoders, library):
    rng = random.Random(0)
    for _ in range(5000):
        word = library.decode(rng.choices(range(50_256), k=3)).replace(" ", "")
        assert encoders[0].encode(word) == library.encode(word).ids


@pytest.mark.parametrize("seed", range(20))
def test_merge_lists_with_unreachable_tokens_match_library(seed):
    rng = random.Random(seed)
    spec = json.loads(read_tokenizer())
    vocabulary, merges = {"a": 0, "b": 1}, []
    while len(merges) < 25:
        pair = rng.choices([token for token in vocabulary if len(token) < 5], k=2)
        if "".join(pair) not in vocabulary:
            vocabulary["".join(pair)] = len(vocabulary)
            merges.append(pair)
    tokenizer_json = json.dumps(
        spec
        | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": vocabulary, "merges": merges},
        }
    )
    encoder = BacktrackingEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for text in ("".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(200)):
        assert encoder.encode(text) == reference.encode(text).ids


def test_edge_case_documents_round_trip(spark, documents, frame, library):
    rows = [*EDGE_CASE_DOCUMENTS, *AMBIGUOUS_ID_DOCUMENTS]
    codec = BpeCodec(spark)
    encoded_df = codec.encode(documents(*rows))
    expected_ids = [(doc_id, library.encode(text or "").ids) for doc_id, text in rows]
    assert collect_sorted_tuples(encoded_df) == collect_sorted_tuples(
        frame("doc_id long, ids array<int>", *expected_ids)
    )
    expected_texts = collect_sorted_tuples(
        documents(*rows).fillna({"text": ""}), "doc_id", "text"
    )
    assert (
        collect_sorted_tuples(codec.decode(encoded_df))
        == expected_texts
        == collect_sorted_tuples(codec.round_trip(documents(*rows)), "doc_id", "text")
    )


def test_decoding_invalid_ids_matches_library(spark, frame, library):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [
        (1, None),
        (2, []),
        (3, [64, None, -1, 99_999, 2**40, 65]),
        (4, [*partial_char_ids, 64, 50_256]),
    ]
    decoded_df = BpeCodec(spark).decode(frame("doc_id long, ids array<long>", *rows))
    assert collect_sorted_tuples(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "ab"),
        (4, library.decode(rows[3][1], skip_special_tokens=False)),
    ]


def test_empty_input_returns_no_rows_without_shuffle(spark, frame):
    encoded_df = BpeCodec(spark).encode(frame("doc_id long, text string"))
    assert collect_sorted_tuples(encoded_df) == [] and "Exchange" not in physical_plan(
        encoded_df
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="no normalizer"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
