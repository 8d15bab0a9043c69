"""Byte-level BPE encoding that replays the merges, in training order, over a corpus' distinct words.

All words are stored in one linked list of tokens, and an inverted index tracks the positions of each
pair. Merges are applied in rank order, each only at its indexed positions, and only the two neighbours
of a merged token are looked up and reindexed. The cost therefore scales with the bytes of the distinct words.

Merges never cross word boundaries, so words can be partitioned arbitrarily. Spark counts them over the
whole corpus, and those found in the most blocks are encoded once and broadcast. Any other word is encoded
in the block that contains it, which is cheaper than a shuffle join on words. Both paths give the same ids.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, make_valid_utf8

from vitaweave.llm.arrays import (
    Batches,
    to_binary_array,
    blocks,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from vitaweave.llm.corpus import WorkerCache, texts
from vitaweave.llm.ranked_tokens import Merges, character_kinds, read_ranks, split_words

# Maximum number of broadcast words, and maximum bytes (and so ids) per word. Keeps the broadcast under 45 MB.
SHARED_WORDS = 1 << 18
SHARED_WORD_BYTES = 32
# A replay iterates over all merges regardless of input size, so buffer about this many bytes of text for each one.
REPLAY_BYTES = 8 << 20

_STEPS_PER_BUCKET = 64


class PairIndex:
    """Inverted index of token pair positions, keyed by the step at which each pair merges.

    With one list per step, nearly every earlier step would append to each list. Entries for distant
    steps are instead buffered, bucketed, and split into per-step lists only as the replay approaches them.
    """

    def __init__(self):
        self._lists: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._distant: list[np.ndarray] = []
        self._shelves: dict[int, list[np.ndarray]] = defaultdict(list)
        self._horizon = 0

    def add(self, entries: np.ndarray) -> None:
        """Add ``(step, merge, position)`` rows to the index."""
        within_horizon = entries[:, 0] < self._horizon
        self._distant.append(entries[~within_horizon])
        for step, step_entries in _group_by_step(entries[within_horizon], 1):
            if step not in self._lists:
                heapq.heappush(self._due, step)
            self._lists.setdefault(step, []).append(step_entries)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the earliest pending step and its entries until the index is empty."""
        while self._due or self._open_shelf():
            step = heapq.heappop(self._due)
            yield step, np.concatenate(self._lists.pop(step))

    def _open_shelf(self) -> bool:
        for bucket, entries in _group_by_step(
            np.concatenate(self._distant), _STEPS_PER_BUCKET
        ):
            self._shelves[bucket].append(entries)
        self._distant = []
        if self._shelves:
            bucket = min(self._shelves)
            self._horizon = (bucket + 1) * _STEPS_PER_BUCKET
            self.add(np.concatenate(self._shelves.pop(bucket)))
        return bool(self._due)


def _group_by_step(
    entries: np.ndarray, steps_per_group: int
) -> Iterator[tuple[int, np.ndarray]]:
    group_ids = entries[:, 0] // steps_per_group
    order = np.argsort(group_ids)
    group_ids, entries = group_ids[order], entries.take(order, axis=0)
    bounds = run_bounds(group_ids).tolist()
    return zip(
        group_ids[bounds[:-1]].tolist(),
        (entries[start:end] for start, end in pairwise(bounds)),
    )


class MergeReplay:
    """BPE encoder and decoder for one vocabulary, with the character classes used to split texts into words."""

    def __init__(self, merges: Merges, kinds: np.ndarray):
        self.merges, self.kinds = merges, kinds
        self._pairs = pd.Index(_pair_keys(merges.left, merges.right))
        self._step_of, self._single_steps = _plan_merge_steps(merges)

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each non-empty word as token ids, packed into a binary value of 32-bit integers."""
        data, offsets = flatten_bytes(words)
        size = len(data)
        merges = self.merges
        index = PairIndex()
        # A token is stored at the position of its first byte. Other positions hold -1, as does the word boundary sentinel.
        tokens = np.append(merges.byte_ids[data], np.int32(-1))
        next_pos = np.arange(1, size + 2, dtype=np.int32)
        prev_pos = np.arange(-1, size, dtype=np.int32)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[size] = size

        def index_pairs(positions: np.ndarray) -> None:
            merge_ids = self._pairs.get_indexer(
                _pair_keys(tokens[positions], tokens[next_pos[positions]])
            ).astype(np.int32)
            positions = positions[merge_ids >= 0]
            merge_ids = merge_ids[merge_ids >= 0]
            index.add(np.column_stack([self._step_of[merge_ids], merge_ids, positions]))

        whole_word_idx = (
            pc.index_in(words, merges.tokens.take(merges.whole_only))
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(whole_word_idx >= 0)
        tokens[concat_ranges(offsets[matched], np.diff(offsets)[matched])] = -1
        tokens[offsets[matched]] = merges.whole_only[whole_word_idx[matched]]

        index_pairs(np.arange(size, dtype=np.int32))
        for step, entries in index.drain():
            _, merge_id, pos = entries.T
            is_valid = (tokens[pos] == merges.left[merge_id]) & (
                tokens[next_pos[pos]] == merges.right[merge_id]
            )
            entries = entries.take(
                np.flatnonzero(is_valid)[np.argsort(pos[is_valid])], axis=0
            )
            if step in self._single_steps:
                selected = run_bounds(np.searchsorted(offsets, entries[:, 2], "right"))[
                    :-1
                ]
                index.add(np.delete(entries, selected, axis=0))
            else:
                selected = _drop_overlaps(entries[:, 2], next_pos)
            _, merge_id, pos = entries[selected].T
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos], next_pos[pos] = (
                merges.merged[merge_id],
                -1,
                next_pos[right_pos],
            )
            prev_pos[next_pos[pos]] = pos
            left_neighbours = prev_pos[pos]
            left_neighbours[1:][left_neighbours[1:] == pos[:-1]] = size
            index_pairs(np.concatenate([left_neighbours, pos]))
        token_positions = np.flatnonzero(tokens >= 0)
        return to_binary_array(
            tokens[token_positions], np.searchsorted(token_positions, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A null list is treated as empty; a null or unknown id raises ``ValueError``."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.merges.tokens
        pieces = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        if pieces.null_count:
            raise ValueError(
                f"The vocabulary lacks the id {ids.flatten().filter(pieces.is_null())[0]}."
            )
        data, byte_offsets = flatten_bytes(pieces)
        return to_binary_array(
            data,
            byte_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _plan_merge_steps(merges: Merges) -> tuple[np.ndarray, set[int]]:
    """Return the step of each merge, and the steps that must merge only one position per word at a time.

    Consecutive merges share a step as long as none can overlap another or depends on its output. If a
    merged token is an input to a lower-ranked merge, the replay returns to that merge before continuing.
    """
    out_of_order = {
        *merges.left[merges.left > merges.merged],
        *merges.right[merges.right > merges.merged],
    }
    merge_steps = []
    single_steps = set()
    step = 0
    left_ids = set()
    right_ids = set()
    merged_ids = set()
    for left, right, merged in zip(
        merges.left.tolist(), merges.right.tolist(), merges.merged.tolist()
    ):
        has_conflict = (
            left in right_ids
            or right in left_ids
            or left in merged_ids
            or right in merged_ids
        )
        if has_conflict or merged in out_of_order or step in single_steps:
            step = step + 1
            left_ids = set()
            right_ids = set()
            merged_ids = set()
        if merged in out_of_order:
            single_steps.add(step)
        merge_steps.append(step)
        left_ids.add(left)
        right_ids.add(right)
        merged_ids.add(merged)
    return np.array(merge_steps, np.int32), single_steps


def _drop_overlaps(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray | slice:
    """Return an indexer into sorted ``positions`` that keeps every other overlapping pair (as in ``aaaa``), leftmost first."""
    overlaps_next = next_pos[positions[:-1]] == positions[1:]
    if not overlaps_next.any():
        return np.s_[:]
    indices = np.arange(len(positions))
    return (
        indices
        - np.maximum.accumulate(np.where(np.append(False, overlaps_next), 0, indices))
    ) % 2 == 0


class ReplayCodec:
    """Encodes and decodes documents using a rank file, matching tiktoken without special tokens.

    A null text yields no ids, and words may be of any length. See :mod:`vitaweave.llm.corpus` for other
    edge cases. Documents are read twice unless ``shared_words``, the maximum number of broadcast words, is 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        shared_words: int = SHARED_WORDS,
    ):
        self._replay = WorkerCache.copy_of(
            spark, MergeReplay(Merges.of(read_ranks(path)), character_kinds())
        )
        self._shared_words = shared_words

    def word_table(self, docs_df: DataFrame) -> DataFrame:
        """Return ``word, count, ids`` for every distinct word in the corpus, encoding each word once."""
        return self._with_ids(
            self._word_counts(docs_df).drop("blocks"), _unpack_id_lists, "array<int>"
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id, ids`` for every document."""
        return self._encoded(
            docs_df, lambda ids: {"ids": _unpack_id_lists(ids)}, "ids array<int>"
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id, ids, decoded``: the ids as little-endian 32-bit integers, and the bytes they decode to."""
        replay = self._replay

        def with_decoded(ids: pa.Array) -> dict[str, pa.Array]:
            return {"ids": ids, "decoded": replay.get().decode(_unpack_id_lists(ids))}

        return self._encoded(docs_df, with_decoded, "ids binary, decoded binary")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``doc_id, ids`` rows to ``doc_id, text``. A null list gives empty text, and invalid UTF-8 becomes U+FFFD."""
        replay = self._replay
        decoded = arrow_udf(lambda ids: replay.get().decode(ids), "binary")(
            col("ids").cast("array<long>")
        )
        return encoded_df.select(
            "doc_id", make_valid_utf8(decoded.cast("string")).alias("text")
        )

    def _word_counts(self, docs_df: DataFrame) -> DataFrame:
        """Return ``word, count, blocks``. Counts are pre-aggregated per block, so frequent words cause no skew."""
        replay = self._replay

        def count_words(batches: Batches) -> Batches:
            for block in blocks(batches):
                words, counts = pc.value_counts(
                    split_words(block["text"], replay.get().kinds)[0]
                ).flatten()
                yield pa.record_batch(
                    {"word": words.view(pa.string()), "count": counts}
                )

        block_counts_df = (
            texts(docs_df)
            .select("text")
            .mapInArrow(count_words, "word string, count long")
        )
        return block_counts_df.groupBy("word").agg(
            F.sum("count").alias("count"), count("*").alias("blocks")
        )

    def _with_ids(
        self,
        words_df: DataFrame,
        format_ids: Callable[[pa.Array], pa.Array],
        ids_type: str,
    ) -> DataFrame:
        replay = self._replay

        def encode_words(batches: Batches) -> Batches:
            for group in _group_batches(
                blocks(batches, "word"), "word", REPLAY_BYTES // 4
            ):
                batch = pa.concat_batches(group)
                yield batch.append_column(
                    "ids",
                    format_ids(replay.get().encode(batch["word"].cast(pa.binary()))),
                )

        return words_df.mapInArrow(
            encode_words, f"{words_df.schema.toNullable().toDDL()}, ids {ids_type}"
        )

    def _widespread_words(self, docs_df: DataFrame) -> list[pa.Array]:
        """Return the words that occur in the most blocks, and their ids."""
        repeated_df = self._word_counts(docs_df).filter(
            f"blocks > 1 AND octet_length(word) <= {SHARED_WORD_BYTES}"
        )
        top_words_df = (
            repeated_df.orderBy(desc("blocks"), "word")
            .limit(self._shared_words)
            .select("word")
        )
        table = self._with_ids(
            top_words_df.repartition("word"), lambda ids: ids, "binary"
        ).toArrow()
        return [column.cast(pa.binary()).combine_chunks() for column in table.columns]

    def _encoded(
        self,
        docs_df: DataFrame,
        build_columns: Callable[[pa.Array], dict[str, pa.Array]],
        columns_ddl: str,
    ) -> DataFrame:
        replay = self._replay
        broadcast_words = docs_df.sparkSession.sparkContext.broadcast(
            self._widespread_words(docs_df)
        )

        def encode_blocks(batches: Batches) -> Batches:
            known_words, known_ids = broadcast_words.value
            for group in _group_batches(blocks(batches), "text", REPLAY_BYTES):
                words, bounds = zip(
                    *(split_words(block["text"], replay.get().kinds) for block in group)
                )
                # Put the broadcast words first so that their dictionary indices line up with known_ids.
                dict_array = pa.concat_arrays([known_words, *words]).dictionary_encode()
                ids_by_word = pa.concat_arrays(
                    [
                        known_ids,
                        replay.get().encode(dict_array.dictionary[len(known_words) :]),
                    ]
                )
                start = len(known_words)
                for block, word_bounds in zip(group, bounds):
                    ids, offsets = flatten_bytes(
                        ids_by_word.take(
                            dict_array.indices.slice(start, word_bounds[-1])
                        )
                    )
                    start += word_bounds[-1]
                    yield pa.record_batch(
                        {
                            "doc_id": block["doc_id"],
                            **build_columns(to_binary_array(ids, offsets[word_bounds])),
                        }
                    )

        return texts(docs_df).mapInArrow(encode_blocks, f"doc_id long, {columns_ddl}")


def _unpack_id_lists(packed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed)
    return to_list_array(data.view(np.int32), offsets // 4)


def _group_batches(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches up to ``max_bytes`` of ``column`` data. An oversized batch forms its own group."""
    group, group_bytes = [], 0
    for batch in batches:
        if group and group_bytes + batch[column].nbytes > max_bytes:
            yield group
            group, group_bytes = [], 0
        group.append(batch)
        group_bytes += batch[column].nbytes
    if group:
        yield group
