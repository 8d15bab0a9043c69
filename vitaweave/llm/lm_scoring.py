"""Train a self-attention language model on a corpus and score documents with it.

Texts are split into words, ASCII-lowercased, and encoded as subwords by a fixed tokenizer. Training
covers every token of every training document using iterative parameter mixing (McDonald, Hall and
Mann, 2010): in each round, tasks train the current model on their own shards, and Spark averages their
parameter updates. Only the model, whose size is fixed by the vocabulary, is broadcast or collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from vitaweave.llm.arrays import (
    Batches,
    TokenizedBlock,
    to_binary_array,
    blocks,
    flatten_bytes,
)
from vitaweave.llm.attention import AttentionConfig, AttentionModel
from vitaweave.llm.corpus import Corpus, WorkerCache
from vitaweave.llm.counts import HashCounts
from vitaweave.llm.exchange import VECTOR_SLICES_SCHEMA, sum_vectors, vector_slices
from vitaweave.llm.tokenizing import library_encoder, read_tokenizer, token_bytes
from vitaweave.session import stage

# Fixed-point scale factors. Floats are summed as scaled integers so that results don't depend on summation order.
_WEIGHT_SCALE = 1 << 20
_LOG_SCALE = 1 << 32
_END_KEY = 0


@dataclass(frozen=True)
class TrainingSchedule:
    """Training schedule: each epoch spreads shards of up to about ``shard_tokens`` tokens over ``turns`` rounds."""

    epochs: int = 1
    turns: int = 4
    shard_tokens: int = 1 << 20
    rate: float = 0.06


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    config: AttentionConfig = AttentionConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Train on the documents that don't match ``held_out``, a condition on ``doc_id``, and score all documents.

    ``score`` is the model's log10 probability of the document's ``n_subwords`` tokens, including the end
    token. ``base_score`` is a baseline: the log10 probability under a word unigram model with add-half
    smoothing. It covers ``n_tokens`` tokens (the words plus one end token), of which ``n_known`` occur
    among the ``train_tokens``.

    A null or empty text consists of just the end token. Without training documents, all subwords are
    about equally likely. See :mod:`vitaweave.llm.corpus` for other edge cases.
    """
    corpus = Corpus(docs_df)
    held_out = held_out.eqNullSafe(True)
    tokenized = TokenizedCorpus(corpus, tokenizer)
    scores_df = stage(tokenized.score(tokenized.train(~held_out, config, schedule)))
    baseline_df = _word_frequency_scores(corpus, ~held_out)
    columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
    return scores_df.join(baseline_df, "key").select(
        "doc_id", held_out.alias("held_out"), *columns
    )


class TokenizedCorpus:
    """A corpus encoded as subword ids, staged once and reused for training and scoring."""

    def __init__(self, corpus: Corpus, tokenizer: str | None = None):
        tokenizer_content = read_tokenizer(tokenizer)
        encoder = WorkerCache(corpus.spark, library_encoder, tokenizer_content)
        # Reserve a dedicated id for the end token, which no input text can produce.
        self._spellings = [*token_bytes(tokenizer_content), b""]
        self._id_type = id_dtype = np.min_scalar_type(len(self._spellings))

        def encode(batches: Batches) -> Batches:
            for block in blocks(batches):
                ids, offsets = encoder.get().encode(
                    TokenizedBlock(block["text"], fold_case=True).spaced()
                )
                yield block.drop_columns("text").append_column(
                    "ids", to_binary_array(ids.astype(id_dtype), offsets)
                )

        texts_df = corpus.rows.select("key", "doc_id", "text")
        self._rows = stage(
            texts_df.mapInArrow(encode, "key long, doc_id long, ids binary")
        )

    def train(
        self, train_filter: Column, config: AttentionConfig, schedule: TrainingSchedule
    ) -> AttentionModel:
        """Train a model on the documents matching ``train_filter``. The result is independent of partitioning."""
        train_df = self._rows.filter(train_filter).select("key", "ids")
        counts = self._token_counts(train_df)
        model = AttentionModel.untrained(
            config, self._spellings, counts, end_id=len(counts) - 1
        )
        num_shards = schedule.turns * max(
            math.ceil(counts.sum() / schedule.shard_tokens / schedule.turns), 1
        )
        for epoch, round_idx in np.ndindex(schedule.epochs, schedule.turns):
            sharded_df = train_df.withColumn(
                "shard", pmod(xxhash64("key", lit(epoch)), lit(num_shards))
            )
            round_df = sharded_df.filter(col("shard") % schedule.turns == round_idx)
            model = self._mixed(
                model, round_df, schedule.rate, max(counts.sum() / num_shards, 1)
            )
        return model

    def score(self, model: AttentionModel) -> DataFrame:
        """Return ``key, doc_id, n_subwords, score``, using a model trained on any corpus with the same tokenizer."""
        cached_model = WorkerCache.copy_of(self._rows.sparkSession, model)
        id_dtype = self._id_type

        def score_blocks(batches: Batches) -> Batches:
            for block in blocks(batches, "ids"):
                ids, offsets = _unpack_ids(block["ids"], id_dtype)
                score_cols = {
                    "n_subwords": np.diff(offsets) + 1,
                    "score": cached_model.get().score(ids, offsets),
                }
                yield pa.record_batch(
                    {"key": block["key"], "doc_id": block["doc_id"], **score_cols}
                )

        return self._rows.mapInArrow(
            score_blocks, "key long, doc_id long, n_subwords long, score double"
        )

    def _token_counts(self, df: DataFrame) -> np.ndarray:
        vocab_size = len(self._spellings)
        id_dtype = self._id_type

        def count_tokens(batches: Batches) -> Batches:
            counts = np.zeros(vocab_size, np.int64)
            for block in blocks(batches, "ids"):
                counts += np.bincount(
                    _unpack_ids(block["ids"], id_dtype)[0], minlength=vocab_size
                )
                counts[-1] += len(block)
            yield vector_slices(counts)

        return sum_vectors(
            df.select("ids").mapInArrow(count_tokens, VECTOR_SLICES_SCHEMA), vocab_size
        )

    def _mixed(
        self,
        model: AttentionModel,
        df: DataFrame,
        learning_rate: float,
        avg_shard_tokens: float,
    ) -> AttentionModel:
        """Train on each shard of ``df`` and return the model with the token-weighted mean update applied."""
        cached_model = WorkerCache.copy_of(self._rows.sparkSession, model)
        id_dtype = self._id_type

        def train_shard(shard: pa.Table) -> pa.Table:
            ids, offsets = _unpack_ids(
                shard.sort_by("key")["ids"].combine_chunks(), id_dtype
            )
            update = cached_model.get().learn(
                ids, offsets, learning_rate, seed=shard["shard"][0].as_py()
            )
            weight = (len(ids) + len(shard)) / avg_shard_tokens * _WEIGHT_SCALE
            return pa.table(
                vector_slices(np.rint(np.append(update, 1) * weight).astype(np.int64))
            )

        updates_df = df.groupBy("shard").applyInArrow(train_shard, VECTOR_SLICES_SCHEMA)
        sums = sum_vectors(
            updates_df, sum(values.size for values in model.weights.values()) + 1
        )
        return model.changed_by(sums[:-1] / max(sums[-1], 1))


def _unpack_ids(ids: pa.Array, id_dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(ids)
    return data.view(id_dtype), offsets // id_dtype.itemsize


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedBlock(texts, fold_case=True)
    return np.insert(words.hashes(), words.bounds[1:], _END_KEY), words.counts + 1


def _word_frequency_scores(corpus: Corpus, train_filter: Column) -> DataFrame:
    def compute_word_stats(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        log_counts = np.rint(np.log10(counts + 0.5) * _LOG_SCALE).astype(np.int64)
        return [(counts > 0).view(np.int8), log_counts]

    word_counts = HashCounts(corpus, _word_keys, train_filter)
    sums_df = word_counts.sum_per_document(
        compute_word_stats, ["n_known", "steps"]
    ).withColumnRenamed("keys", "n_tokens")
    base_score = col("steps") / _LOG_SCALE - col("n_tokens") * math.log10(
        word_counts.total + (word_counts.distinct + 1) / 2
    )
    return sums_df.withColumns(
        {"train_tokens": lit(word_counts.total).cast("long"), "base_score": base_score}
    )
