"""Mark tokens that duplicate an earlier passage, so that a model can count each passage once.

A token is marked as copied if its n-gram lies within a window of ``max(PASSAGE_WORDS, n)`` words that
also occurs earlier, in the same document or a previous one. The start and end of a text count as words.
This covers exact duplicates, the unchanged spans of near-duplicates, quotations and boilerplate.
The first occurrence of an n-gram is never marked.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from vitaweave.llm.arrays import (
    Batches,
    TokenizedBlock,
    to_binary_array,
    blocks,
    fast_divmod,
    flatten_bytes,
    lengths_to_offsets,
    concat_in_batches,
    concat_ranges,
    run_bounds,
    sort_hashes,
    window_hashes,
)
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.exchange import PACKETS_SCHEMA, Exchange, Records, unpack_records
from vitaweave.session import session_settings, staging

PASSAGE_WORDS = 5
# Sentinel inserted before the first word of a text and after its last.
BOUNDARY_HASH = 0

# Number of rounds used to compare passages and shuffle texts. Only one round's shuffle is on disk at a time.
_SHUFFLE_ROUNDS = 2
# Copy masks use one bit per word. They are broadcast up to this size; above it, they are stored with the texts.
_BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 32


def hash_words_with_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with one ``BOUNDARY_HASH`` around and between the texts, and each text's token count."""
    words = TokenizedBlock(texts)
    return np.insert(words.hashes(), words.bounds, BOUNDARY_HASH), words.counts + 1


def mark_copied_passages(
    corpus: Corpus, order: int, shard_bytes: int, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``text, copied`` for every document, backed by tables materialized with ``keep``.

    Use :func:`original_token_mask` to decode the ``copied`` bitmask.
    """
    masks_df = _build_copy_masks(
        corpus, order, Exchange(corpus.shards(shard_bytes)), keep
    )
    mask_bytes = masks_df.agg(
        zeroifnull(F.sum(octet_length("copied") + _ROW_BYTES))
    ).first()[0]
    if mask_bytes <= _BROADCAST_BYTES:
        return corpus.rows.join(broadcast(masks_df), "key", "left").select(
            "text", "copied"
        )
    round_dfs = (
        corpus.rows.filter(pmod(xxhash64("key"), lit(_SHUFFLE_ROUNDS)) == i)
        for i in range(_SHUFFLE_ROUNDS)
    )
    with session_settings(
        corpus.spark, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        stored_dfs = [
            keep(df.join(masks_df, "key", "left").select("text", "copied"))
            for df in round_dfs
        ]
    return reduce(DataFrame.union, stored_dfs)


def original_token_mask(copied: pa.Array, token_counts: np.ndarray) -> np.ndarray:
    """Return 0 for each copied token and 1 for each original one, given the token count of each text."""
    data, offsets = flatten_bytes(copied.fill_null(b""))
    set_bits = np.flatnonzero(np.unpackbits(data))
    is_original = np.ones(token_counts.sum(), np.int8)
    shifts = (lengths_to_offsets(token_counts) - 8 * offsets)[:-1]
    is_original[
        set_bits + shifts.repeat(np.diff(np.searchsorted(set_bits, 8 * offsets)))
    ] = 0
    return is_original


def _reorder_records(records: Records, order: np.ndarray) -> Records:
    return [column.take(order) for column in records]


def _build_copy_masks(
    corpus: Corpus,
    order: int,
    exchange: Exchange,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``key, copied`` for the documents that contain a duplicate passage."""
    passage_words = max(PASSAGE_WORDS, order)
    passage_tokens = passage_words - 1

    def extract_passages(round_id: int, block: pa.RecordBatch) -> Records:
        words, token_counts = hash_words_with_boundaries(block["text"])
        starts = lengths_to_offsets(token_counts)[:-1]
        counts = np.maximum(token_counts - passage_tokens + 1, 0)
        window_starts = concat_ranges(starts, counts)
        hashes, round_ids = fast_divmod(
            window_hashes(words, passage_words).take(window_starts), _SHUFFLE_ROUNDS
        )
        idx = np.flatnonzero(round_ids == round_id)
        per_doc = np.diff(np.searchsorted(idx, lengths_to_offsets(counts)))
        return [
            hashes.take(idx),
            block["key"].to_numpy().repeat(per_doc),
            window_starts.take(idx) - starts.repeat(per_doc),
        ]

    def send_passages(round_id: int, batches: Batches) -> Batches:
        """Emit a record per passage: whether it is the first occurrence in its batch, hash, document key, position."""
        for passages in concat_in_batches(
            (extract_passages(round_id, block) for block in blocks(batches)),
            _SHUFFLE_ROUNDS,
        ):
            hashes, doc_keys, positions = passages
            if (doc_keys[1:] < doc_keys[:-1]).any():
                hashes, doc_keys, positions = _reorder_records(
                    passages, np.argsort(doc_keys, kind="stable")
                )
            hashes, sort_idx = sort_hashes(hashes)
            run_starts = run_bounds(hashes)[:-1]
            first_idx, (quotients, shards) = sort_idx.take(run_starts), fast_divmod(
                hashes.take(run_starts), exchange.shards
            )
            yield exchange.send(
                shards,
                np.ones_like(first_idx),
                quotients,
                *_reorder_records([doc_keys, positions], first_idx),
            )
            # The rest are known duplicates. Partition them by document so that a common passage doesn't cause skew.
            doc_keys = np.delete(doc_keys, first_idx)
            positions = np.delete(positions, first_idx)
            zeros = 0 * doc_keys
            yield exchange.send(
                exchange.shard_of_document(doc_keys), zeros, zeros, doc_keys, positions
            )

    def find_duplicates(packets: pa.Table) -> pa.Table:
        shard, is_local_first, hashes, doc_keys, positions = unpack_records(packets)
        candidates = np.flatnonzero(is_local_first)
        hashes, idx = sort_hashes(hashes.take(candidates))
        equals_prev = np.pad(hashes[1:] == hashes[:-1], 1)
        hashes, idx = _reorder_records(
            [hashes, idx], np.flatnonzero(equals_prev[1:] | equals_prev[:-1])
        )
        runs, candidate_docs = run_bounds(hashes), doc_keys.take(
            idx := candidates.take(idx)
        )
        later_idx = idx[
            candidate_docs
            != np.minimum.reduceat(candidate_docs, runs[:-1]).repeat(np.diff(runs))
        ]
        duplicates = np.append(later_idx, np.flatnonzero(is_local_first == 0))
        idx = duplicates[np.argsort(doc_keys[duplicates])]
        records = (
            exchange.shard_of_document(doc_keys[idx]),
            doc_keys[idx],
            positions[idx],
        )
        return pa.table(exchange.send(*records, sender=int(shard[0])))

    def build_bitmasks(packets: pa.Table) -> pa.Table:
        _, doc_keys, positions = unpack_records(packets)
        encoded = pa.array(doc_keys).dictionary_encode()
        doc_idx = encoded.indices.to_numpy()
        mask_sizes = np.zeros(len(encoded.dictionary), np.int64)
        np.maximum.at(mask_sizes, doc_idx, (positions + passage_tokens + 7) // 8)
        offsets = lengths_to_offsets(mask_sizes)
        bits = np.zeros(8 * offsets[-1], bool)
        starts = 8 * offsets[doc_idx] + positions
        for step in range(passage_tokens):
            # The n-grams of a passage's first tokens begin before the passage, unless it is at the start of the text.
            bits[(starts if step >= order - 2 else starts[positions == 0]) + step] = (
                True
            )
        return pa.table(
            {
                "key": encoded.dictionary,
                "copied": to_binary_array(np.packbits(bits), offsets),
            }
        )

    def run_round(round_id: int) -> DataFrame:
        packets_df = corpus.rows.select("key", "text").mapInArrow(
            partial(send_passages, round_id), PACKETS_SCHEMA
        )
        return exchange.deliver(packets_df).applyInArrow(
            find_duplicates, PACKETS_SCHEMA
        )

    with staging(corpus.spark) as stage_temp:
        duplicates = exchange.deliver(
            reduce(
                DataFrame.union,
                (stage_temp(run_round(i)) for i in range(_SHUFFLE_ROUNDS)),
            )
        )
        return keep(duplicates.applyInArrow(build_bitmasks, "key long, copied binary"))
