"""Sharded storage for a tokenized corpus that serves as both training data and a token index.

Token ids are concatenated into one stream in document order, with an end-of-document id after each
document. The stream is split into shards at document boundaries. Each shard is a compressed Parquet
file in ``shards/`` with a single record holding the wavelet matrix, document ids and document end
offsets. Spark commits the files, so a lost executor cannot leave a partial file behind. ``manifest/``
records the start offset of each shard in the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from vitaweave.llm.arrays import (
    Batches,
    to_binary_array,
    blocks,
    flatten_lists,
    to_list_array,
)
from vitaweave.llm.corpus import WorkerCache, document_order, texts
from vitaweave.llm.tokenizing import library_encoder, read_tokenizer
from vitaweave.llm.wavelet import WaveletMatrix
from vitaweave.operators.ranking import with_running_aggregates

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int64()),
        "length": pa.int64(),
        "alphabet": pa.binary(),
        "planes": pa.binary(),
        "ones_before": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenShard:
    """A single shard. Document ``i`` spans ``tokens`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def open(cls, path: str) -> TokenShard:
        """Read a shard file without Spark, e.g. from a training job's data loader."""
        (shard,) = _decode_shards(pq.read_table(path).to_batches())
        return shard


def _decode_shards(batches: Batches) -> Iterator[TokenShard]:
    for record in (record for batch in batches for record in batch.to_struct_array()):
        matrix_fields = (
            record[name].as_py()
            for name in ("length", "alphabet", "planes", "ones_before")
        )
        offsets = np.append(0, record["doc_ends"].values)
        yield TokenShard(
            record["shard"].as_py(),
            record["doc_ids"].values,
            offsets,
            WaveletMatrix.from_bytes(*matrix_fields),
        )


def _encode_shard(shard_id: int, documents: pa.Table) -> pa.RecordBatch:
    ids, offsets = flatten_lists(documents["ids"].combine_chunks())
    metadata = {
        "shard": shard_id,
        "doc_ids": documents["doc_id"].to_pylist(),
        "doc_ends": offsets[1:],
    }
    return pa.RecordBatch.from_pylist(
        [metadata | WaveletMatrix.build(ids).to_bytes()], _SHARD_SCHEMA
    )


def _split_into_shards(
    encoded_tables: Iterator[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    buffer = None
    for documents in encoded_tables:
        buffer = pa.concat_tables([buffer, documents]) if buffer else documents
        while (
            buffer
            and (doc_ends := np.cumsum(pc.list_value_length(buffer["ids"])))[-1]
            >= shard_tokens
        ):
            num_rows = np.searchsorted(doc_ends, shard_tokens) + 1
            yield buffer.slice(0, num_rows)
            buffer = buffer.slice(num_rows)
    if buffer:
        yield buffer


class TokenShards:
    """Writes and queries a folder of token shards."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int,
        tokenizer: str | None = None,
        shard_tokens: int = 1 << 21,
    ) -> TokenShards:
        """Tokenize documents into a new folder. A shard ends with the document that brings it to ``shard_tokens``.

        Null or empty text is encoded as just ``end_id``, and empty input produces no shards. See
        :mod:`vitaweave.llm.corpus` for how null and duplicate document ids are ordered.
        """
        if end_id < 0 or shard_tokens < 1:
            raise ValueError(
                "end_id must not be negative, and shard_tokens must be positive."
            )
        shards = cls(docs.sparkSession, folder)
        encoder = WorkerCache(shards.spark, library_encoder, read_tokenizer(tokenizer))

        def encode_block(block: pa.RecordBatch) -> pa.Table:
            ids, offsets = encoder.get().encode(block["text"])
            terminated_ids = to_list_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )
            return pa.table({"doc_id": block["doc_id"], "ids": terminated_ids})

        def build_shards(batches: Batches) -> Batches:
            shard_tables = _split_into_shards(
                map(encode_block, blocks(batches)), shard_tokens
            )
            for shard_id, documents in enumerate(
                shard_tables, TaskContext.get().partitionId() << 32
            ):
                yield _encode_shard(shard_id, documents)

        records_df = (
            texts(docs)
            .orderBy(*document_order())
            .mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
        )
        records_df.write.options(maxRecordsPerFile=1, compression="zstd").parquet(
            f"{folder}/shards"
        )
        sizes_df = shards._records().select("shard", "length", "_metadata.file_name")
        with_running_aggregates(
            sizes_df, [], ["shard"], sums={"start": col("length")}
        ).write.parquet(f"{folder}/manifest")
        return shards

    def manifest(self) -> DataFrame:
        """Return ``shard, length, file_name, start`` for each shard file."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self, *columns: Column | str) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` and the given ``columns`` for each document.

        ``columns`` may reference ``ids``, the token ids packed as little-endian 32-bit integers. They
        are evaluated as the files are read, so the ids are shuffled only if they are selected.
        """

        def split_documents(shard: TokenShard) -> dict:
            ids = to_binary_array(shard.tokens.to_array(), shard.offsets)
            offsets = shard.offsets
            return {
                "doc_id": shard.doc_ids,
                "at": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }

        docs_df = self._per_shard(
            split_documents, "doc_id long, at long, n_tokens long, ids binary"
        )
        projected_df = docs_df.select(
            "shard",
            "at",
            "doc_id",
            struct("n_tokens", *columns or ["ids"]).alias("chosen"),
        )
        joined_df = projected_df.join(self.manifest(), "shard")
        return joined_df.select(
            "doc_id", (col("start") + col("at")).alias("start"), "chosen.*"
        )

    def count(self, *tokens: int) -> DataFrame:
        """Return ``token, count`` across all shards, using only wavelet matrix rank queries."""

        def count_tokens(shard: TokenShard) -> dict:
            unique_tokens = np.unique(np.array(tokens, np.int64))
            return {
                "token": unique_tokens,
                "count": np.array(
                    [shard.tokens.count(token) for token in unique_tokens], np.int64
                ),
            }

        return (
            self._per_shard(count_tokens, "token long, count long")
            .groupBy("token")
            .agg(F.sum("count").alias("count"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return ``doc_id`` and in-document ``position`` for each occurrence of a token, using only select queries."""

        def find_occurrences(shard: TokenShard) -> dict:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "position": positions - shard.offsets[doc_indices],
            }

        return self._per_shard(find_occurrences, "doc_id long, position long").drop(
            "shard"
        )

    def _records(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{self.folder}/shards"
        )

    def _per_shard(
        self, shard_fn: Callable[[TokenShard], dict], schema: str
    ) -> DataFrame:
        def map_shards(batches: Batches) -> Batches:
            for shard in _decode_shards(batches):
                rows = pa.record_batch(shard_fn(shard))
                yield rows.append_column("shard", pa.repeat(shard.number, len(rows)))

        return self._records().mapInArrow(map_shards, f"{schema}, shard long")
