"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair
of tokens, so the encoder never needs to replay the merges on a text. It takes the longest matching
token, then falls back to shorter tokens or backtracks when an adjacent pair is incompatible.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col

from vitaweave.llm.arrays import (
    BLOCK_BYTES,
    Batches,
    to_binary_array,
    blocks,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from vitaweave.llm.corpus import WorkerCache, texts
from vitaweave.llm.tokenizing import (
    BlockEncoder,
    read_tokenizer,
    token_bytes,
    word_splitter,
)

# Size of the pair compatibility cache (a prime). It is filled lazily because there are billions of possible pairs.
PAIR_CACHE_SIZE = 524_287


class BacktrackingEncoder:
    """An exact BPE encoder built from the contents of a byte-level ``tokenizer.json``."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocabulary = spec["model"]["vocab"]
        self._size = max(vocabulary.values()) + 1
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._words = word_splitter()

        self._rank_of_pair: dict[int, int] = {}
        self._made_at, self._parts = [-1] * self._size, [None] * self._size
        self._tabled_pair = array("q", [-1]) * PAIR_CACHE_SIZE
        self._verdict = bytearray(PAIR_CACHE_SIZE)
        reachable = {
            token_str: token
            for token_str, token in vocabulary.items()
            if len(token_str) == 1
        }
        for rank, merge in enumerate(spec["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if (
                first in reachable
                and second in reachable
                and self._stay_apart(left, right)
            ):
                reachable[first + second], self._made_at[token], self._parts[token] = (
                    token,
                    rank,
                    (left, right),
                )
            self._rank_of_pair[left * self._size + right] = rank

        self._matcher = ahocorasick.Automaton()
        self._length, self._next_shorter = [0] * self._size, [None] * self._size
        for token_str, token in reachable.items():
            self._matcher.add_word(token_str, (len(token_str) - 1, token))
            prefixes = (token_str[:end] for end in range(len(token_str) - 1, 0, -1))
            self._length[token] = len(token_str)
            self._next_shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
        self._matcher.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids. Literal occurrences of added tokens, such as end-of-text, map to their ids."""
        ids = []
        for part in self._around_added(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word in self._words(part):
                    ids += self._encode_word(word)
        return ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Runs in linear time because dead-end positions are never revisited."""
        longest_match = [None] * len(word)
        for end, (distance_to_start, token) in self._matcher.iter(word):
            longest_match[end - distance_to_start] = token
        length = self._length
        next_shorter = self._next_shorter
        is_compatible = self._compatible
        tokens = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while True:
            end = pos + length[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(word):
                    return tokens
                pos, token = end, longest_match[end]
                continue
            while next_shorter[token] is None:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= length[token]
            token = next_shorter[token]

    def _compatible(self, left: int, right: int) -> bool:
        pair_key = left * self._size + right
        if self._tabled_pair[slot := pair_key % PAIR_CACHE_SIZE] != pair_key:
            self._tabled_pair[slot], self._verdict[slot] = pair_key, self._stay_apart(
                left, right
            )
        return self._verdict[slot] == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated text of two tokens as exactly those two tokens.

        Their merges are undone in reverse order. The pair is incompatible if, at any step, the two parts at the
        boundary have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._rank_of_pair.get(left * self._size + right, math.inf) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._parts[left][1]
            elif self._made_at[right] >= 0:
                rank_limit = self._made_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class OffsetDecoder:
    """A decoder backed by a single buffer of all token bytes and an offset table indexed by token id."""

    def __init__(self, content: str):
        tokens = [*token_bytes(content), b""]
        self._unknown = len(tokens) - 1
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = lengths_to_offsets(np.array([len(token) for token in tokens]))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids`` to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        raw_bytes = to_binary_array(
            self._bytes[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        return pa.array(
            [text.decode(errors="replace") for text in raw_bytes.to_pylist()],
            pa.string(),
        )


def _block_encoder(content: str) -> BlockEncoder:
    encoder = BacktrackingEncoder(content)
    return BlockEncoder(
        content,
        lambda pieces: [token for piece in pieces for token in encoder.encode(piece)],
    )


class BpeCodec:
    """Encodes and decodes DataFrames of documents using a local ``tokenizer.json``, without a shuffle.

    Null and empty texts produce no ids. See :mod:`vitaweave.llm.corpus` for other edge cases.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        content = read_tokenizer(tokenizer_path)
        self._encoder = WorkerCache(spark, _block_encoder, content)
        self._decoder = WorkerCache(spark, OffsetDecoder, content)

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Return ``doc_id, ids`` for each document.

        If ``verify`` is set, add a ``lossless`` column indicating whether the ids decode to the original text.
        """

        def build_columns(text: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> dict:
            verification_columns = (
                {"lossless": pc.equal(self._decoder.get().decode(ids, offsets), text)}
                if verify
                else {}
            )
            return {"ids": to_list_array(ids, offsets), **verification_columns}

        return self._encoded(
            docs,
            build_columns,
            "ids array<int>, lossless boolean" if verify else "ids array<int>",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``ids`` packed as little-endian 32-bit integers, and the decoded ``text``."""

        def build_columns(_: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> dict:
            return {
                "ids": to_binary_array(ids, offsets),
                "text": self._decoder.get().decode(ids, offsets),
            }

        return self._encoded(docs, build_columns, "ids binary, text string")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``doc_id, ids`` rows to ``doc_id, text``. Null lists, null ids and unknown ids contribute no text."""

        def decode_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for block in pa.table(batch).to_batches(max_chunksize=256):
                    text = self._decoder.get().decode(*flatten_lists(block["ids"]))
                    yield pa.record_batch({"doc_id": block["doc_id"], "text": text})

        ids = array_compact(col("ids").try_cast("array<int>")).alias("ids")
        return encoded_df.select(col("doc_id").cast("long"), ids).mapInArrow(
            decode_blocks, "doc_id long, text string"
        )

    def _encoded(
        self, docs: DataFrame, build_columns: Callable[..., dict], schema: str
    ) -> DataFrame:
        def encode_blocks(batches: Batches) -> Batches:
            for block in blocks(batches, size=BLOCK_BYTES // 2):
                encoded = self._encoder.get().encode(block["text"])
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        **build_columns(block["text"], *encoded),
                    }
                )

        return texts(docs).mapInArrow(encode_blocks, f"doc_id long, {schema}")
