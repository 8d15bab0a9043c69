"""Load byte-level BPE tokenizers and batch-encode text, with a cache so that frequent words are merged only once."""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vitaweave.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    span_hashes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Per-worker cache limits (about 60 MB). Uncached pieces are re-encoded in each block that contains them.
MAX_CACHED_PIECES = 1 << 20
MAX_CACHED_PIECE_BYTES = 32

_PIECES_PER_CALL = 128
# Byte-level vocabularies map these bytes to the same code point, and all other bytes to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    0x100 + i: byte
    for i, byte in enumerate(sorted(set(range(0x100)).difference(_VISIBLE_BYTES)))
}
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a ``tokenizer.json``, defaulting to the 50k byte-level BPE in ``TOKENIZER_DIR``.

    Raises ``ValueError`` unless it is a plain byte-level BPE, which lets text be encoded piece by piece.
    """
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "no dropout, affixes or skipped merges": not any(
            map(model.get, unsupported_options)
        ),
        "no normalizer": not spec["normalizer"],
        "byte-level splitting": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no prefix space": not pre_tokenizer.get("add_prefix_space"),
        "added tokens that match as they stand": not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        ),
    }
    if not all(requirements.values()):
        raise ValueError(
            f"The tokenizer must have {', '.join(name for name, met in requirements.items() if not met)}."
        )
    return content


def token_bytes(content: str) -> list[bytes]:
    """Return the bytes of each token, indexed by id. Unused ids map to empty bytes."""
    spec = json.loads(content)
    bytes_by_id = {
        token_id: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        for token, token_id in spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def build_split_table(tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs between which text can be split without changing its encoding.

    A split is safe if no token contains the pair and pre-tokenization does not look across it. The
    latter holds before a run of whitespace, and between a letter and anything but the rest of a contraction.
    """
    is_space, is_letter = (
        np.isin(range(256), list(chars.encode()))
        for chars in (whitespace, ascii_letters)
    )
    is_continuation = np.arange(256) >> 6 == 2
    split_table = np.outer(~is_space, is_space) | np.outer(is_letter, ~is_continuation)
    split_table |= np.outer(
        is_continuation, ~is_continuation & (np.arange(256) != ord("'"))
    )
    for pair in {
        pair for token in (*tokens, b"re", b"ve", b"ll") for pair in pairwise(token)
    }:
        split_table[pair] = False
    return split_table


def piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, split_table: np.ndarray
) -> np.ndarray:
    """Return offsets that split texts into word and subword pieces, which repeat far more often than whole words."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class BlockEncoder:
    """Caching encoder for blocks of text. Cache misses go to ``encode_pieces``, which returns a flat list of ids."""

    def __init__(self, content: str, encode_pieces: Callable[[list[str]], list[int]]):
        self._encode_pieces = encode_pieces
        tokens = token_bytes(content)
        self._token_lengths = np.array([len(token) for token in tokens])
        self._cuttable = build_split_table(tokens)
        # Array-backed hash table, a quarter the size of a dict. Entries are never evicted; 0 marks an empty slot.
        self._entry_in_slot = np.zeros(4 * MAX_CACHED_PIECES, np.int32)
        self._pieces = self._ids = pa.array([b""])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 32-bit token ids of all texts and the offsets of each text."""
        data, offsets = flatten_bytes(texts)
        piece_bounds = piece_offsets(data, offsets, self._cuttable)
        piece_dictionary = pc.dictionary_encode(to_binary_array(data, piece_bounds))
        ids, id_offsets = flatten_bytes(
            self._ids_of(piece_dictionary.dictionary).take(piece_dictionary.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(piece_bounds, offsets)] // 4,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct piece, encoding cache misses and caching those that fit."""
        data, offsets = flatten_bytes(pieces)
        slots = span_hashes(data, offsets[:-1], offsets[1:]) % len(self._entry_in_slot)
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), pieces)
        misses = np.flatnonzero(is_miss)
        new_ids = self._encoded(pieces.take(misses))
        is_cacheable = (entries[misses] == 0) & (
            np.diff(offsets)[misses] <= MAX_CACHED_PIECE_BYTES
        )
        if len(
            to_cache := np.flatnonzero(is_cacheable)[
                : MAX_CACHED_PIECES - len(self._pieces)
            ]
        ):
            self._entry_in_slot[slots[misses[to_cache]]] = len(
                self._pieces
            ) + np.arange(len(to_cache))
            self._pieces = pa.concat_arrays(
                [self._pieces, pieces.take(misses[to_cache])]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches, using token byte lengths to find where each piece's ids end."""
        ids = array("i")
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces.slice(start, _PIECES_PER_CALL).view(pa.string())
            ids.fromlist(
                self._encode_pieces(batch.to_numpy(zero_copy_only=False).tolist())
            )
        ids = np.frombuffer(ids, np.int32)
        return to_binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), flatten_bytes(pieces)[1]
            ),
        )


def word_splitter() -> Callable[[str], list[str]]:
    """Return a pre-tokenizer that splits text into words for BPE, mapping each byte to its vocabulary character.

    The definition of a letter depends on the Unicode version, so anything other than a single word of
    Latin letters is delegated to the tokenizers library.
    """
    is_single_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    byte_to_code_point = {
        byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
    }
    charmap = "".join(chr(byte_to_code_point.get(byte, byte)) for byte in range(0x100))

    def split_words(text: str) -> list[str]:
        return (
            [charmap_decode(text.encode(), "strict", charmap)[0]]
            if is_single_word(text)
            else [w for w, _ in pre_tokenize(text)]
        )

    return split_words


def library_encoder(content: str) -> BlockEncoder:
    """Create an encoder that delegates BPE merges to the tokenizers library and adds no special tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    full_tokenizer = Tokenizer.from_str(content)
    full_tokenizer.no_truncation()
    full_tokenizer.no_padding()
    added_tokens = [
        token.content for token in full_tokenizer.get_added_tokens_decoder().values()
    ]
    bpe_tokenizer = Tokenizer(full_tokenizer.model)
    split_words = word_splitter()

    def encode_pieces(pieces: list[str]) -> list[int]:
        tokenizer = (
            full_tokenizer
            if any(map("".join(pieces).__contains__, added_tokens))
            else bpe_tokenizer
        )
        inputs = (
            pieces
            if tokenizer is full_tokenizer
            else [word for piece in pieces for word in split_words(piece)]
        )
        return tokenizer.encode_batch_fast(
            [inputs], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    return BlockEncoder(content, encode_pieces)
