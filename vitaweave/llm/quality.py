"""Filter out documents that are too short, too repetitive, or outside the perplexity band for their language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, ltrim, size, split

from vitaweave.llm.arrays import (
    Batches,
    TokenizedBlock,
    blocks,
    combine_hashes,
    span_coverage_mask,
    duplicate_mask,
    segment_sums,
    window_hashes,
)
from vitaweave.llm.bands import PerplexityBands, language_key, with_bands
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.kneser_ney import ORDER, log_perplexities
from vitaweave.session import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    docs: DataFrame, bands: PerplexityBands = PerplexityBands(), order: int = ORDER
) -> DataFrame:
    """Compute the quality signals and filter decision for each document. Requires a ``lang`` column.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``SYMBOLS``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts
      words in five-word windows that occur more than once in the text.
    - ``base_failed``: the document has fewer than ten words, or more than 20% of them are repeated.
    - ``perplexity`` comes from a Kneser-Ney model of order ``order`` trained on all documents, counting
      each repeated passage once. ``lowest`` and ``highest`` are the bounds of its band, computed from
      all documents in the same language that pass the base rules, or null if there are none.
    - ``kept``: the document passes the base rules and its perplexity is within the band.

    Null and empty texts have no words and fail. A null language is treated as a separate language. See
    :mod:`vitaweave.llm.corpus` for other edge cases.
    """
    return _apply_quality_rules(Corpus(docs), bands, order).drop("key")


def filter_quality(
    docs: DataFrame, bands: PerplexityBands = PerplexityBands(), order: int = ORDER
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with all their columns."""
    corpus = Corpus(docs)
    return corpus.without(_apply_quality_rules(corpus, bands, order).filter("NOT kept"))


def _apply_quality_rules(
    corpus: Corpus, bands: PerplexityBands, order: int
) -> DataFrame:
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    perplexities_df = log_perplexities(corpus, order)
    signals_df = stage(
        _compute_signals(corpus)
        .withColumn("base_failed", base_failed)
        .join(perplexities_df, "key")
    )
    within_band = col("log_perplexity").between(col("lowest"), col("highest"))
    return with_bands(signals_df, ~col("base_failed"), bands).select(
        "key",
        "doc_id",
        *_SIGNALS,
        "base_failed",
        (~col("base_failed") & within_band).alias("kept"),
        F.pow(10.0, "log_perplexity").alias("perplexity"),
        F.pow(10.0, "lowest").alias("lowest"),
        F.pow(10.0, "highest").alias("highest"),
    )


def _compute_signals(corpus: Corpus) -> DataFrame:
    language = language_key(col("row.lang")).alias("language")
    lines = F.filter(
        split("text", "\n"), lambda line: ltrim(line, lit(" \t\v\f\r")) != ""
    )
    n_dup_lines = (
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines")
    )
    docs_df = corpus.rows.withColumn("lines", lines).select(
        "key", "doc_id", language, n_dup_lines, "text"
    )
    counts_schema = "n_words long, word_chars long, n_symbols long, n_repeat_words long"
    return docs_df.mapInArrow(
        _count_signals,
        f"key long, doc_id long, language string, n_dup_lines long, {counts_schema}",
    )


def _count_signals(batches: Batches) -> Batches:
    for block in blocks(batches):
        words = TokenizedBlock(block["text"])
        text_indices, window_starts = words.windows(REPEAT_WINDOW)
        repeat_starts = window_starts[
            duplicate_mask(
                combine_hashes(
                    window_hashes(words.hashes(), REPEAT_WINDOW)[window_starts],
                    text_indices.view(np.uint64),
                )
            )
        ]
        continuation_bytes = _count_per_segment(
            (words.data & 0xC0) == 0x80, words.offsets
        )
        signals = {
            "n_words": words.counts,
            "word_chars": segment_sums(words.ends - words.starts, words.bounds)
            - continuation_bytes,
            "n_symbols": _count_per_segment(
                np.any([words.data == symbol for symbol in SYMBOLS], axis=0),
                words.offsets,
            ),
            "n_repeat_words": _count_per_segment(
                span_coverage_mask(
                    len(words.starts), repeat_starts, repeat_starts + REPEAT_WINDOW
                ),
                words.bounds,
            ),
        }
        yield pa.record_batch(
            {name: block[name] for name in block.column_names[:-1]} | signals
        )


def _count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
