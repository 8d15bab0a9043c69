"""Substring deduplication: remove passages that already occurred in the same document or an earlier one.

Text is split into words on ASCII whitespace, and words are compared exactly. A ``min_words``-word
window is a duplicate if its suffix shares a node of that depth in the corpus suffix tree with an
earlier suffix. Duplicate windows at consecutive positions are merged into a maximal repeat, which is
removed as one span.

Each suffix is shuffled to its subtree along with its words, which inflates the data. Most of the text
is therefore prefiltered by checksum: a suffix with a unique checksum cannot share a node of that
depth. Checksums are only used to select candidates, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from vitaweave.llm.arrays import (
    Batches,
    TokenizedBlock,
    to_binary_array,
    blocks,
    find_consecutive_runs,
    span_coverage_mask,
    flatten_lists,
    to_list_array,
    duplicate_mask,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    segment_sums,
    window_hashes,
)
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.exchange import PACKETS_SCHEMA, Exchange, unpack_records
from vitaweave.llm.suffix_trees import GROUP_WORDS, repeated_suffixes
from vitaweave.session import stage

MIN_WORDS = 20

# Sentinel sent instead of a checksum for a suffix whose hash is duplicated within its own block.
_DUPLICATE_MARKER = 0
# Longer segments are split into overlapping ones, so a huge document's suffixes are not all sent to one task.
_SUFFIXES_PER_SEGMENT = 1 << 14


def repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``doc_id, start, end`` for each maximal duplicate span, as 0-based word offsets with an exclusive end."""
    corpus = Corpus(docs)
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        col("start") > coalesce(F.max("end").over(preceding_rows), lit(-1)),
        col("start"),
    )
    span_start = F.max("opens").over(Window.partitionBy("key").orderBy("start"))
    repeats_df = (
        _find_repeats(corpus, min_words, group_words)
        .withColumn("opens", new_span_start)
        .withColumn("start", span_start)
    )
    spans_df = repeats_df.groupBy("key", "start").agg(F.max("end").alias("end"))
    return spans_df.join(corpus.rows, "key").select("doc_id", "start", "end")


def cut_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text`` for every document, with duplicate spans removed.

    The first occurrence is kept. Duplicates are detected on the original input, not on the text left
    after removal. Each word is removed with its trailing whitespace, and all other bytes are preserved.
    Null text becomes an empty string. See :mod:`vitaweave.llm.corpus` for other edge cases.
    """
    corpus = Corpus(docs)
    deduped_df = _remove_spans(
        corpus.rows.drop("row"), _find_repeats(corpus, min_words, group_words)
    )
    return deduped_df.select("doc_id", "n_words", "n_removed", "text")


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Deduplicate text as in :func:`cut_repeats`, preserving all input columns and null text.

    Documents that consist entirely of duplicate spans are dropped.
    """
    corpus = Corpus(docs)
    row_without_text = col("row").withField("text", when(isnotnull("row.text"), ""))
    deduped_df = _remove_spans(
        corpus.rows.withColumn("row", row_without_text),
        _find_repeats(corpus, min_words, group_words),
    )
    restored_row = col("row").withField("text", concat("row.text", "text"))
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(restored_row.alias("row"))
        .select("row.*")
    )


def _find_repeats(corpus: Corpus, min_words: int, group_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    segments_df = _extract_segments(
        corpus.rows, stage(_find_candidate_segments(corpus, min_words, group_words))
    )
    return repeated_suffixes(stage(segments_df), min_words, group_words)


def _find_candidate_segments(
    corpus: Corpus, min_words: int, group_words: int
) -> DataFrame:
    """Return ``key, starts, ends`` for each document's segments in which every window has a non-unique checksum."""
    exchange = Exchange(corpus.shards(8 * group_words))

    def emit_checksums(batches: Batches) -> Batches:
        for block in blocks(batches):
            words = TokenizedBlock(block["text"])
            row_indices, window_starts = words.windows(min_words)
            hashes = window_hashes(words.hashes(), min_words)[window_starts]
            keys = block["key"].to_numpy()[row_indices]
            starts = window_starts - words.bounds[row_indices]
            distinct, duplicates = _distinct_and_duplicate_positions(hashes)
            shard_ids = (hashes[distinct] >> 32) % exchange.shards
            checksums = hashes[distinct] & 0xFFFFFFFF
            yield exchange.send(shard_ids, checksums, keys[distinct], starts[distinct])
            markers = np.full(len(duplicates), _DUPLICATE_MARKER)
            yield exchange.send(
                exchange.shard_of_document(keys[duplicates]),
                markers,
                keys[duplicates],
                starts[duplicates],
            )

    def emit_candidates(packets: pa.Table) -> pa.Table:
        shard_ids, checksums, keys, starts = unpack_records(packets)
        is_candidate = (checksums == _DUPLICATE_MARKER) | duplicate_mask(checksums)
        keys = keys[is_candidate]
        starts = starts[is_candidate]
        return pa.table(
            exchange.send(
                exchange.shard_of_document(keys), keys, starts, sender=int(shard_ids[0])
            )
        )

    def merge_into_segments(packets: pa.Table) -> pa.Table:
        _, keys, starts = unpack_records(packets)
        encoded_keys = pc.dictionary_encode(keys)
        positions = np.sort(
            encoded_keys.indices.to_numpy().astype(np.int64) << 32 | starts
        )
        positions = positions[run_bounds(positions)[:-1]]
        run_starts, lengths = find_consecutive_runs(
            positions // _SUFFIXES_PER_SEGMENT, positions
        )
        doc_indices, starts = np.divmod(positions[run_starts], 1 << 32)
        doc_offsets = run_bounds(doc_indices)
        spans = {"starts": starts, "ends": starts + lengths + min_words - 1}
        return pa.table(
            {"key": encoded_keys.dictionary}
            | {
                name: to_list_array(values, doc_offsets)
                for name, values in spans.items()
            }
        )

    grouped_checksums = exchange.deliver(
        corpus.rows.select("key", "text").mapInArrow(emit_checksums, PACKETS_SCHEMA)
    )
    grouped_candidates = exchange.deliver(
        grouped_checksums.applyInArrow(emit_candidates, PACKETS_SCHEMA)
    )
    return grouped_candidates.applyInArrow(
        merge_into_segments, "key long, starts array<long>, ends array<long>"
    )


def _distinct_and_duplicate_positions(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash and all indices of duplicated hashes, both in ascending order."""
    order = np.argsort(hashes)
    bounds = run_bounds(hashes[order])
    is_representative, is_duplicate = np.zeros((2, len(hashes)), bool)
    is_representative[order[bounds[:-1]]] = True
    is_duplicate[order] = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    return np.flatnonzero(is_representative), np.flatnonzero(is_duplicate)


def _extract_segments(docs_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return ``key, start, text`` for each candidate segment."""

    def slice_segments(batches: Batches) -> Batches:
        for block in blocks(batches):
            words = TokenizedBlock(block["text"])
            (row_indices, starts, ends), data = (
                _spans(block, words),
                words.data.tobytes(),
            )
            texts = [
                data[low:high]
                for low, high in zip(
                    words.starts[starts].tolist(), words.ends[ends - 1].tolist()
                )
            ]
            location_columns = {
                "key": block["key"].take(row_indices),
                "start": starts - words.bounds[row_indices],
            }
            yield pa.record_batch(
                location_columns | {"text": pa.array(texts, pa.binary())}
            )

    return (
        docs_df.select("key", "text")
        .join(candidates_df, "key")
        .mapInArrow(slice_segments, "key long, start long, text binary")
    )


def _spans(
    block: pa.RecordBatch, words: TokenizedBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten ``starts`` and ``ends`` into each span's row index and block-relative start and end word offsets."""
    (starts, offsets), (ends, _) = flatten_lists(block["starts"]), flatten_lists(
        block["ends"]
    )
    row_indices = np.repeat(np.arange(len(block)), np.diff(offsets))
    return (
        row_indices,
        starts + words.bounds[row_indices],
        ends + words.bounds[row_indices],
    )


def _remove_spans(docs_df: DataFrame, repeats_df: DataFrame) -> DataFrame:
    """Remove the duplicate spans from ``text`` and add the ``n_words`` and ``n_removed`` columns."""
    columns = docs_df.columns

    def remove_from_batches(batches: Batches) -> Batches:
        for block in blocks(batches):
            words = TokenizedBlock(block["text"])
            is_removed = span_coverage_mask(
                len(words.starts), *_spans(block, words)[1:]
            )
            counts = {
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.bounds),
            }
            yield pa.record_batch(
                {name: block[name] for name in columns}
                | {"text": _remove_words(words, is_removed)}
                | counts
            )

    spans_df = repeats_df.groupBy("key").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    schema = (
        StructType(list(docs_df.schema)).add("n_words", "long").add("n_removed", "long")
    )
    return docs_df.join(stage(spans_df), "key", "left").mapInArrow(
        remove_from_batches, schema
    )


def _remove_words(words: TokenizedBlock, is_removed: np.ndarray) -> pa.Array:
    """Return the texts with each masked word deleted, up to the next word or the end of its text."""
    byte_ends = np.minimum(
        np.append(words.starts[1:], len(words.data)),
        np.repeat(words.offsets[1:], words.counts),
    )
    lengths = (byte_ends - words.starts) * is_removed
    data = np.delete(
        words.data, concat_ranges(words.starts[is_removed], lengths[is_removed])
    )
    return to_binary_array(
        data, words.offsets - lengths_to_offsets(lengths)[words.bounds]
    ).cast(pa.string())
