"""Shuffle one small record per word without the overhead of one Spark row per word.

Each task packs the records destined for a shard into a compressed binary packet, Spark groups
the packets by shard, and the receiving task unpacks them. This takes three to six bytes per record,
compared with about twenty for a row.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from vitaweave.llm.arrays import splitmix64, run_bounds

PACKETS_SCHEMA = "shard long, lane long, packet binary"
VECTOR_SLICES_SCHEMA = "first long, packet binary"

_SLICE_LENGTH = 1 << 15
_COLUMN_HEADER_FORMAT = "<?Q"
_ARRAY_HEADER_FORMAT = "<IB"

Records = list[np.ndarray]


def pack(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress non-empty columns of 64-bit integers.

    Sorted columns use delta and run-length encoding; all others are stored as offsets from their minimum.
    Each byte plane is compressed separately, so near-constant bytes take almost no space.
    """
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj()
    chunks = []
    for column in columns:
        is_sorted = column[0] <= column[-1] and not (column[1:] < column[:-1]).any()
        base = (column[0] if is_sorted else column.min()).view(np.uint64)
        arrays = (
            _delta_run_length_encode(column.view(np.uint64))
            if is_sorted
            else [column.view(np.uint64) - base]
        )
        chunks.append(
            stream.compress(struct.pack(_COLUMN_HEADER_FORMAT, is_sorted, base))
        )
        for array in arrays:
            byte_width = (int(array.max()).bit_length() + 7) // 8
            chunks.append(
                stream.compress(
                    struct.pack(_ARRAY_HEADER_FORMAT, len(array), byte_width)
                )
            )
            for plane in array.view(np.uint8).reshape(-1, 8).T[:byte_width]:
                chunks += [
                    stream.compress(plane.copy()),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
    return b"".join([*chunks, stream.flush()])


def _delta_run_length_encode(column: np.ndarray) -> list[np.ndarray]:
    if column[0] == column[-1]:
        return [np.zeros(1, np.int64), np.array([len(column) - 1])]
    bounds = run_bounds(column)
    deltas = column.take(bounds[:-1])
    deltas[1:], deltas[0] = deltas[1:] - deltas[:-1], 0
    return [deltas, bounds[1:] - bounds[:-1] - 1]


def unpack(
    packet: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> list[np.ndarray]:
    """Decompress a packet written by :func:`pack` into columns of signed integers."""
    reader = pa.BufferReader(
        (decompressor or zstandard.ZstdDecompressor())
        .decompressobj()
        .decompress(packet)
    )

    def read_array() -> np.ndarray:
        length, byte_width = struct.unpack(
            _ARRAY_HEADER_FORMAT, reader.read(struct.calcsize(_ARRAY_HEADER_FORMAT))
        )
        array = np.zeros(length, np.int64)
        for byte_index in range(byte_width):
            array.view(np.uint8)[byte_index::8] = np.frombuffer(
                reader.read(length), np.uint8
            )
        return array

    columns = []
    while header := reader.read(struct.calcsize(_COLUMN_HEADER_FORMAT)):
        is_sorted, base = struct.unpack(_COLUMN_HEADER_FORMAT, header)
        values = read_array().cumsum() if is_sorted else read_array()
        values += np.uint64(base).view(np.int64)
        columns.append(
            values.repeat(repeats + 1)
            if is_sorted and (repeats := read_array()).any()
            else values
        )
    return columns


def iter_packets(rows: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Yield the unpacked columns of each row's ``packet``."""
    decompressor = zstandard.ZstdDecompressor()
    return (unpack(packet.as_py(), decompressor) for packet in rows["packet"])


def unpack_records(rows: pa.Table) -> Records:
    """Unpack and concatenate all packets, returning the shard column followed by the payload columns."""
    return [np.concatenate(chunks) for chunks in zip(*iter_packets(rows))]


@dataclass(frozen=True)
class Exchange:
    """A shuffle that routes packed records from tasks to numbered shards.

    Sending directly to millions of shards would produce single-record packets. With more than ``fan_out``
    shards, records are therefore shuffled in several hops, as in radix partitioning, and repacked after each.
    """

    shards: int
    fan_out: int = 512

    def shard_of_document(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard for each document key. Adjacent keys usually share a shard, which compresses well."""
        return (splitmix64(keys >> 6) % self.shards).view(np.int64)

    def send(
        self, shard_ids: np.ndarray, *columns: np.ndarray, sender: int | None = None
    ) -> pa.RecordBatch:
        """Pack records into ``PACKETS_SCHEMA`` rows, preserving their order within each shard.

        ``sender`` defaults to the task's partition ID and determines the ``lane`` that salts intermediate
        hops, so routing is deterministic across task retries.
        """
        sender = TaskContext.get().partitionId() if sender is None else sender
        return _build_packets(
            [shard_ids.view(np.int64), *columns], sender, self._spans()[0]
        )

    def deliver(
        self, packets: DataFrame, combine: Callable[[Records], Records] = list
    ) -> GroupedData:
        """Shuffle ``PACKETS_SCHEMA`` rows and group them by shard. ``combine`` may merge records between hops."""
        for span in self._spans()[1:]:
            packets = _forward(packets, span, combine)
        return packets.groupBy("shard")

    def _spans(self) -> list[int]:
        """Return the number of shards that share a destination at each hop."""
        num_hops = 1
        while self.fan_out**num_hops < self.shards:
            num_hops += 1
        return [
            math.ceil(self.shards ** (1 / num_hops)) ** hop
            for hop in reversed(range(num_hops))
        ]


def _build_packets(records: Records, sender: int, span: int) -> pa.RecordBatch:
    targets = records[0] // span
    order = np.argsort(targets.astype(np.uint16), kind="stable")
    targets = targets.take(order)
    bounds = run_bounds(targets)
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        pack([column.take(order[start:end]) for column in records], compressor)
        for start, end in pairwise(bounds)
    ]
    lanes = np.full(len(packets), sender % span)
    return pa.record_batch(
        {
            "shard": targets[bounds[:-1]],
            "lane": lanes,
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _forward(
    packets: DataFrame, span: int, combine: Callable[[Records], Records]
) -> DataFrame:
    def repack(rows: pa.Table) -> pa.Table:
        return pa.table(
            _build_packets(combine(unpack_records(rows)), rows["lane"][0].as_py(), span)
        )

    return packets.groupBy("shard", "lane").applyInArrow(repack, PACKETS_SCHEMA)


def vector_slices(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's partial sum, an integer vector, into packed ``VECTOR_SLICES_SCHEMA`` rows."""
    offsets = np.arange(0, len(vector), _SLICE_LENGTH)
    packets = [pack([vector[offset : offset + _SLICE_LENGTH]]) for offset in offsets]
    return pa.record_batch({"first": offsets, "packet": pa.array(packets, pa.binary())})


def sum_vectors(slices: DataFrame, length: int) -> np.ndarray:
    """Sum ``VECTOR_SLICES_SCHEMA`` rows on the executors and collect the resulting vector to the driver."""

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset, total = None, 0
        for batch in batches:
            offset = batch["first"][0]
            total = total + sum(values for (values,) in iter_packets(batch))
        yield pa.record_batch({"first": [offset], "packet": [pack([total])]})

    sums = (
        slices.groupBy("first").applyInArrow(sum_slices, VECTOR_SLICES_SCHEMA).toArrow()
    )
    vector = np.zeros(length, np.int64)
    for offset, (values,) in zip(sums["first"].to_pylist(), iter_packets(sums)):
        vector[offset : offset + len(values)] = values
    return vector
