"""Load byte-level BPE vocabularies from rank files and pre-tokenize text into the words that merges apply to."""

from __future__ import annotations

import base64
import os
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from vitaweave.llm.arrays import to_binary_array, flatten_bytes

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization regex, which matches one word at a time, and the contractions it lists.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. A token's rank is also its id.

    Defaults to the multilingual rank file in the ``TOKENIZER_DIR`` directory.
    """
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


@dataclass(frozen=True)
class Merges:
    """The merge rules implied by a rank file, in rank order: ``left`` and ``right`` merge into ``merged``.

    ``tokens`` maps each id to its bytes. ``whole_only`` holds the ids that are unreachable by merging,
    which are emitted only when a whole word matches the token exactly.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    whole_only: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Merges:
        """Derive merge rules from ranks. A token always forms from the two parts that its own bytes merge into."""
        if len(set(ranks.values())) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "Every single byte needs a rank, and no two tokens may share one."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        parts_by_rank = {
            rank: _split_into_merge_parts(token, ranks)
            for rank, token in sorted(tokens_by_rank.items())
            if len(token) > 1
        }
        merges = [
            (*map(ranks.get, pair), rank)
            for rank, pair in parts_by_rank.items()
            if len(pair) == 2
        ]
        return cls(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            *np.array(merges, np.int32).reshape(-1, 3).T.copy(),
            np.array(
                [rank for rank, parts in parts_by_rank.items() if len(parts) > 2],
                np.int32,
            ),
        )


def _split_into_merge_parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, sys.maxsize), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == sys.maxsize:
            break
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table that classifies each code point as a letter, a number, whitespace or other.

    Character classes vary by Unicode version, so they are derived from tiktoken's own regex engine.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            np.frombuffer(
                bytes(matcher.encode_ordinary(all_chars)).decode().encode("utf-32-le"),
                "<u4",
            )
        ] = char_class
    return char_classes


def split_words(
    texts: pa.Array, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts by ``SPLIT_PATTERN``, returning all words as bytes and the offsets of each text's words.

    The pattern looks at most one character ahead, so all matches can be found by comparing adjacent characters.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = _classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_word_start = is_text_boundary.copy()
    is_word_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of each whitespace run. If it is an ASCII space, attach it to the next word.
    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_word_start[last_whitespace[data[last_whitespace] == 0x20] + 1] = False
    for _ in range(3):
        last_whitespace -= data[last_whitespace] >> 6 == 2
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == byte]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    word_offsets = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    byte_classes = char_classes[:256][data]
    lead_positions = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for length in (2, 3, 4):
        starts = lead_positions[lengths == length]
        code_points = (data[starts] & (0x7F >> length)).astype(np.int32)
        for i in range(1, length):
            code_points = code_points << 6 | data[starts + i] & 0x3F
        for i in range(length):
            byte_classes[starts + i] = char_classes[code_points]
    return byte_classes
