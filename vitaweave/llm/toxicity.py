"""Toxicity scoring with a string-kernel support vector machine (SVM).

A single insult makes a text toxic regardless of its length, so a sentence takes the maximum score of
its words, and a text the maximum of its sentences. The SVM is trained on labelled sentences, each
represented by one word, as in multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002):
a toxic sentence by the word most associated with the label, and a clean one by its highest-scoring
word under the current model. When a label covers a longer text, every sentence of a clean text is
treated as clean, and the highest-scoring sentence of a toxic text as toxic.

Tokenization normalizes case, accents and inserted punctuation or spaces ("I.d.í.o.t", "i d i o t").
The kernel tolerates inserted, missing and swapped letters. It is also applied to windows that span
spaces ("id iot"), wherever the letters around each space could occur inside an insult.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, exp, xxhash64

from vitaweave.llm.arrays import (
    Batches,
    TokenizedBlock,
    to_binary_array,
    blocks,
    combine_hashes,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from vitaweave.llm.corpus import texts, sanitize_text
from vitaweave.llm.seams import WordBoundaries
from vitaweave.llm.string_kernel import KernelSVM, SubsequenceKernel
from vitaweave.session import stage

# Longer words are split into overlapping windows of this many letters.
MAX_WORD_LENGTH = 16
# Prefix lengths used to measure how strongly a word is associated with the toxic label.
STEM_LENGTHS = (4, 5, 6, 7, MAX_WORD_LENGTH)
# Sigmoid slope: a margin of 1 maps to a score of 0.98.
_STEEPNESS = 4
# Minimum fraction of toxic texts among those containing a stem for it to count as a definite insult.
_HIGH_CONFIDENCE_THRESHOLD = 0.92
# Minimum fraction for a word to also be matched across spaces. Below it, such matches are mostly false positives.
_LIKELY_THRESHOLD = 0.7

_SPACE, _LINE_END, _STOP, _OTHER = 0, 1, 2, 3
_ALPHANUMERIC = string.ascii_lowercase + string.digits
_SPARE_SYMBOLS = [
    code
    for code in range(_OTHER + 1, 128)
    if chr(code) not in _ALPHANUMERIC + string.whitespace
]

WordScorer = Callable[[pa.Array], np.ndarray]


def _normalize_code_point(code_point: int) -> int:
    """Map a code point to a lowercase, unaccented letter or digit, or to its separator class.

    Letters and digits from other scripts are mapped onto unused ASCII codes.
    """
    char = unicodedata.normalize("NFKD", chr(code_point)).lower()[0]
    if char.isalnum():
        return (
            ord(char)
            if char in _ALPHANUMERIC
            else _SPARE_SYMBOLS[ord(char) % len(_SPARE_SYMBOLS)]
        )
    return (
        _LINE_END
        if char == "\n"
        else _SPACE if char.isspace() else _STOP if char in ".!?" else _OTHER
    )


class Sentences:
    """A block of texts tokenized into words: token ``i`` is ``distinct[word[i]]``, in ``sentence[i]`` of ``text[i]``.

    Letter runs separated only by punctuation, and consecutive single letters, are emitted both separately
    and concatenated. So are words of a sentence that are separated only by the given ``boundaries``.
    """

    def __init__(self, block: pa.Array, boundaries: WordBoundaries = WordBoundaries()):
        data, offsets = flatten_bytes(block)
        code_points = np.frombuffer(
            np.insert(data, offsets, 0x0A).tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        symbol_table = np.bincount(code_points)
        symbol_table[symbol_table > 0] = [
            _normalize_code_point(code_point)
            for code_point in np.flatnonzero(symbol_table)
        ]
        symbols = symbol_table.astype(np.uint8).take(code_points)
        is_letter = symbols > _OTHER
        starts, ends = (
            (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
        )

        def preceded_by(separators: np.ndarray) -> np.ndarray:
            return np.diff(np.cumsum(separators, dtype=np.int32)[starts], prepend=0) > 0

        starts_sentence = preceded_by(
            (symbols == _LINE_END)
            | ((symbols == _SPACE) & (np.roll(symbols, 1) == _STOP))
        )
        is_single = ends - starts == 1
        joins_previous = ~preceded_by(symbols == _LINE_END) & (
            ~preceded_by(symbols == _SPACE) | (is_single & np.roll(is_single, 1))
        )
        group_bounds = np.flatnonzero(np.append(~joins_previous, True))
        is_multi_run = np.diff(group_bounds) > 1
        runs = np.arange(len(starts))
        run_offsets = lengths_to_offsets(ends - starts)
        letters = symbols[is_letter]
        windows = boundaries.windows(letters, run_offsets, ~starts_sentence[1:])
        first_run, end_run = np.hstack(
            [
                (runs, runs + 1),
                (group_bounds[:-1][is_multi_run], group_bounds[1:][is_multi_run]),
                *windows,
            ]
        )
        source_index, words = _split_long_words(
            letters, run_offsets[first_run], run_offsets[end_run]
        )

        encoded = pc.dictionary_encode(words)
        text_starts = lengths_to_offsets(pc.utf8_length(block).to_numpy() + 1)
        self.texts = len(block)
        self.distinct = encoded.dictionary
        self.word = encoded.indices.to_numpy()
        self.sentence = np.cumsum(starts_sentence)[first_run[source_index]]
        self.text = np.repeat(
            np.arange(self.texts), np.diff(np.searchsorted(starts, text_starts))
        )[first_run[source_index]]

    def worst_per_text(self, scorer: WordScorer) -> np.ndarray:
        """Return the maximum word score of each text, or negative infinity for a text with no words."""
        max_scores = np.full(self.texts, -np.inf)
        np.maximum.at(
            max_scores, self.text, scorer(self.distinct).astype(float)[self.word]
        )
        return max_scores


def _split_long_words(
    letters: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split words into half-overlapping windows of at most ``MAX_WORD_LENGTH`` letters.

    Returns the index of each window's source word, and the windows themselves.
    """
    step = MAX_WORD_LENGTH // 2
    counts = np.maximum((ends - starts - 1) // step, 1)
    source_index = np.repeat(np.arange(len(starts)), counts)
    starts = starts[source_index] + concat_ranges(0, counts) * step
    lengths = np.minimum(ends[source_index] - starts, MAX_WORD_LENGTH)
    return source_index, to_binary_array(
        letters[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the SVM.

    Training uses at most ``max_rows`` labelled rows, half per label, sampled by a hash of their ID.
    Each of the ``passes`` over the clean rows adds the ``words_per_pass`` highest-scoring words as hard
    negatives. Up to half of the ``landmarks`` are toxic words, and the high-confidence ones are augmented
    with up to ``strays`` inserted symbols. The costs are the penalties on margin violations.
    """

    max_rows: int = 8000
    passes: int = 4
    words_per_pass: int = 1000
    landmarks: int = 512
    strays: int = 2
    toxic_cost: float = 30.0
    clean_cost: float = 6.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that uses the text as its only input."""

    machine: KernelSVM
    seams: WordBoundaries

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on sentences or longer texts, given ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

        Null labels and IDs are ignored, and conflicting labels resolve to 1. If there are no toxic
        examples, every text scores below 0.5.
        """
        sample = stage(_sample_labelled_docs(docs, labels, training.max_rows))
        scorer = _fit_stem_scorer(sample, len(STEM_LENGTHS) * training.max_rows)
        toxic_words = _most_toxic_words(
            sample.filter("toxic = 1"), scorer, training.max_rows
        )
        clean_counts = {}
        boundaries = WordBoundaries.of(
            (word.spelled for word in toxic_words if word.value >= _LIKELY_THRESHOLD),
            MAX_WORD_LENGTH,
        )
        for _ in range(training.passes):
            hard_negatives = _most_toxic_words(
                sample.filter("toxic = 0"), scorer, training.words_per_pass, boundaries
            )
            clean_counts |= {word.spelled: word.sentences for word in hard_negatives}
            svm = _fit_svm(toxic_words, clean_counts, scorer, training)
            scorer = svm.margins
        return cls(svm, boundaries)

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1, where 0.5 or more is toxic. Null, empty and other texts without letters score 0."""

        @arrow_udf("double")
        def max_margin(column: pa.Array) -> pa.Array:
            chunks = (
                Sentences(block["text"], self.seams)
                for block in blocks([pa.record_batch({"text": column})])
            )
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            chunk.worst_per_text(self.machine.margins)
                            for chunk in chunks
                        ),
                    ]
                )
            )

        # Mark the UDF nondeterministic so that filtering on the score doesn't evaluate it twice.
        return 1 / (
            1 + exp(-_STEEPNESS * max_margin.asNondeterministic()(sanitize_text(text)))
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, predicted`` for every row, without a shuffle. See :mod:`vitaweave.llm.corpus`."""
        scored = docs.select(col("doc_id").cast("long"), self.score().alias("score"))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Keep the documents that score below 0.5, preserving all columns."""
        return docs.filter(self.score() < 0.5)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample ``doc_id, toxic, text`` rows. The sampled IDs are broadcast, as there are at most ``max_rows``."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    shuffled = doc_labels.join(docs.select("doc_id").distinct(), "doc_id").orderBy(
        xxhash64("doc_id")
    )
    toxic, clean = (
        shuffled.filter(col("toxic") == label).limit(max_rows // 2) for label in (1, 0)
    )
    sampled = texts(docs).join(broadcast(toxic.union(clean)), "doc_id")
    return sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _fit_stem_scorer(sample: DataFrame, max_stems: int) -> WordScorer:
    """Fit a scorer that rates a word by its most toxic stem: one found in many toxic texts and few clean ones."""

    def extract_stems(words: pa.Array) -> list[pa.Array]:
        return [pc.binary_slice(words, 0, length) for length in STEM_LENGTHS]

    def count_stems(batches: Batches) -> Batches:
        for block in blocks(batches):
            tokens = Sentences(block["text"])
            stems = pc.dictionary_encode(
                pa.concat_arrays(extract_stems(tokens.distinct))
            )
            token_stems = stems.indices.to_numpy().reshape(len(STEM_LENGTHS), -1)[
                :, tokens.word
            ]
            pairs = np.sort(
                token_stems * np.int64(tokens.texts) + tokens.text, axis=None
            )
            stem_ids, text_ids = np.divmod(pairs[run_bounds(pairs)[:-1]], tokens.texts)
            toxic_counts = np.bincount(
                stem_ids, block["toxic"].to_numpy()[text_ids]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "stem": stems.dictionary,
                    "texts": np.bincount(stem_ids),
                    "toxic": toxic_counts,
                }
            )

    by_stem = sample.mapInArrow(
        count_stems, "stem binary, texts long, toxic long"
    ).groupBy("stem")
    toxic_shares = by_stem.agg((F.sum("toxic") / (F.sum("texts") + 3)).alias("share"))
    top_stems = toxic_shares.orderBy(desc("share"), "stem").limit(max_stems).toArrow()

    def score(words: pa.Array) -> np.ndarray:
        stem_shares = (
            top_stems["share"].take(
                pc.index_in(stems, top_stems["stem"].combine_chunks())
            )
            for stems in extract_stems(words)
        )
        return np.max([share.fill_null(0).to_numpy() for share in stem_shares], axis=0)

    return score


def _most_toxic_words(
    df: DataFrame,
    scorer: WordScorer,
    limit: int,
    boundaries: WordBoundaries = WordBoundaries(),
) -> list[Row]:
    """Return ``spelled, value, sentences`` for the highest-scoring representative words.

    Each clean sentence, and each toxic text as a whole, is represented by its highest-scoring word.
    """

    def select_representatives(batches: Batches) -> Batches:
        for block in blocks(batches):
            tokens = Sentences(block["text"], boundaries)
            scores = scorer(tokens.distinct).astype(float).round(4)
            # Break ties with a per-document hash so that the same word doesn't win every tie.
            tiebreakers = combine_hashes(
                TokenizedBlock(tokens.distinct).hashes()[tokens.word],
                splitmix64(block["doc_id"].to_numpy())[tokens.text],
            )
            jittered_scores = scores[tokens.word] + tiebreakers * 2.0**-80
            example_ids = np.where(
                block["toxic"].to_numpy()[tokens.text],
                tokens.text,
                tokens.texts + tokens.sentence,
            )
            max_scores, top_words = np.full(
                (2, example_ids.max(initial=0) + 1), -np.inf
            )
            np.maximum.at(max_scores, example_ids, jittered_scores)
            is_max = jittered_scores == max_scores[example_ids]
            top_words[example_ids[is_max]] = tokens.word[is_max]
            word_ids, sentence_counts = np.unique(
                top_words[top_words >= 0].astype(np.int64), return_counts=True
            )
            yield pa.record_batch(
                [tokens.distinct.take(word_ids), scores[word_ids], sentence_counts],
                ["spelled", "value", "count"],
            )

    examples = df.mapInArrow(
        select_representatives, "spelled binary, value double, count long"
    )
    words = examples.groupBy("spelled").agg(
        F.max("value").alias("value"), F.sum("count").alias("sentences")
    )
    return words.orderBy(desc("value"), "spelled").take(limit)


def _noisy_variants(word: bytes, num_insertions: int) -> list[bytes]:
    """Return every variant of the word with ``num_insertions`` noise symbols inserted between its letters."""
    cut_combinations = combinations_with_replacement(
        range(1, len(word)), num_insertions
    )
    return [
        bytes([_OTHER]).join(
            word[start:end] for start, end in zip((0, *cuts), (*cuts, None))
        )
        for cuts in cut_combinations
    ]


def _fit_svm(
    toxic_words: list[Row],
    clean_counts: dict[bytes, int],
    scorer: WordScorer,
    training: TrainingConfig,
) -> KernelSVM:
    """Fit the SVM, weighting each word by the square root of its sentence count.

    Toxic words with weak evidence are down-weighted. High-confidence toxic landmarks are augmented with
    noise symbols at every position, which widens their margins. Augmenting the others would cause false
    positives on similar clean words. The total weight of a word's variants never exceeds the word's own,
    so that they don't outweigh rarer insults.
    """
    clean_counts = clean_counts or {b"a": 1}
    toxic_costs = {
        word.spelled: training.toxic_cost * math.sqrt(word.sentences) * word.value**2
        for word in toxic_words
    }
    toxic_landmarks = sorted(toxic_costs, key=toxic_costs.get, reverse=True)[
        : training.landmarks // 2
    ]
    hard_negatives = [
        word
        for _, word in sorted(zip(-scorer(pa.array(list(clean_counts))), clean_counts))
    ]
    high_confidence = sorted(
        {
            word.spelled
            for word in toxic_words
            if word.value >= _HIGH_CONFIDENCE_THRESHOLD
        }.intersection(toxic_landmarks)
    )
    augmented = [
        (word, _noisy_variants(word, count + 1))
        for word in high_confidence
        for count in range(training.strays)
    ]
    words, labels, costs = zip(
        *((word, 1, cost) for word, cost in toxic_costs.items()),
        *(
            (variant, 1, toxic_costs[word] / training.strays / (len(variants) + 1))
            for word, variants in augmented
            for variant in variants
        ),
        *(
            (word, -1, training.clean_cost * math.sqrt(sentence_count))
            for word, sentence_count in clean_counts.items()
        ),
    )
    landmarks = pa.array([*toxic_landmarks, *hard_negatives][: training.landmarks])
    return KernelSVM.fit(
        training.kernel, landmarks, pa.array(words), np.array(labels), np.array(costs)
    )
