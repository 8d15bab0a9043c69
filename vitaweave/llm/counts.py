"""Exact corpus-wide counts of hashed tokens, stored as sorted hash arrays.

The counts grow with the corpus, so they are staged in shared storage as one pair of sorted key and
count arrays per shard. Document tokens are shuffled to their shard and looked up by binary search.
Only the frequent keys, which would cause shard skew, are broadcast and looked up map-side.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit, pmod, shiftright, zeroifnull

from vitaweave.llm.arrays import (
    Batches,
    blocks,
    fast_divmod,
    lengths_to_offsets,
    run_bounds,
    sort_hashes,
    segment_sums,
)
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.exchange import (
    PACKETS_SCHEMA,
    Exchange,
    Records,
    iter_packets,
    pack,
    unpack_records,
)
from vitaweave.session import stage

# Maps texts to their 64-bit token keys and the token count of each text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Maps token keys and their corpus counts to one or more integer value arrays.
ValueMapper = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

TEXT_BYTES_PER_SHARD = 16 << 20
# A frequent key must account for more than 1 / MAX_FREQUENT_KEYS of all tokens, which caps the number of such keys.
MAX_FREQUENT_KEYS = 1 << 21
MIN_FREQUENT_COUNT = 16


class HashLookup(ABC):
    """Sharded lookup from token key to integer. ``table`` has a row per ``shard``, with keys and values in ``packet``."""

    table: DataFrame

    def __init__(self, corpus: Corpus, key_extractor: KeyExtractor, shard_bytes: int):
        self._corpus = corpus
        self._keys_of = key_extractor
        # Use an odd shard count so that every bit of a key affects its shard.
        self._shards = corpus.shards(shard_bytes) | 1

    @abstractmethod
    def frequent(self) -> pd.Series:
        """Return the values of the frequent keys, indexed by key."""

    def sum_per_document(
        self, value_mapper: ValueMapper, names: Sequence[str], num_rounds: int = 1
    ) -> DataFrame:
        """Return each document's ``key``, its summed token values as ``names``, and its token count as ``keys``.

        Values are integers so that the sums don't depend on summation order. Documents are processed
        in ``num_rounds`` rounds, and only one round's shuffle is on disk at a time.
        """
        key_extractor = self._keys_of
        exchange = Exchange(self._shards)
        frequent = self._corpus.spark.sparkContext.broadcast(self.frequent())

        def send_requests(batches: Batches) -> Batches:
            """Emit records of document key, lookup request flag, requested key, and partial sums."""
            values = value_mapper(
                frequent.value.index.to_numpy(), frequent.value.to_numpy()
            )
            # Missing keys get index -1, which selects the appended 0.
            values = [np.pad(column, (0, 1)) for column in values]
            for block in blocks(batches):
                (keys, token_counts), doc_keys = (
                    key_extractor(block["text"]),
                    block["key"].to_numpy(),
                )
                idx = frequent.value.index.get_indexer(keys := keys.view(np.int64))
                sums = [
                    segment_sums(column.take(idx), lengths_to_offsets(token_counts))
                    for column in values
                ] + [token_counts]
                yield exchange.send(
                    exchange.shard_of_document(doc_keys),
                    doc_keys,
                    0 * doc_keys,
                    0 * doc_keys,
                    *sums,
                )
                rare_idx = np.flatnonzero(idx < 0)
                rare_keys, order = sort_hashes(keys.take(rare_idx))
                (quotients, shard), rare_idx, zeros = (
                    fast_divmod(rare_keys, exchange.shards),
                    rare_idx.take(order),
                    0 * rare_idx,
                )
                yield exchange.send(
                    shard,
                    doc_keys.repeat(token_counts)[rare_idx],
                    zeros + 1,
                    quotients,
                    *[zeros] * len(sums),
                )

        def resolve_requests(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            if not len(requests):
                return requests
            stored_keys, counts = next(
                iter_packets(shard_table), np.zeros((2, 1), np.int64)
            )
            parts = []
            for shard, doc_keys, is_request, quotients, *sums in iter_packets(requests):
                request_idx = np.flatnonzero(is_request)
                keys = quotients[request_idx] * exchange.shards + shard[0]
                idx = np.minimum(
                    np.searchsorted(stored_keys, keys), len(stored_keys) - 1
                )
                for column, values in zip(
                    sums,
                    value_mapper(
                        keys, np.where(stored_keys[idx] == keys, counts[idx], 0)
                    ),
                ):
                    column[request_idx] = values
                output_idx = np.flatnonzero(np.any(sums, axis=0) | (is_request == 0))
                parts.append([column.take(output_idx) for column in (doc_keys, *sums)])
            doc_keys, *sums = _sum_by_key(parts)
            return pa.table(
                exchange.send(
                    exchange.shard_of_document(doc_keys),
                    doc_keys,
                    *sums,
                    sender=int(shard[0]),
                )
            )

        def sum_responses(responses: pa.Table) -> pa.Table:
            return pa.table(
                _sum_by_key([unpack_records(responses)[1:]]), ["key", *names, "keys"]
            )

        def run_round(round_id: int) -> DataFrame:
            rows = self._corpus.rows.filter(
                pmod(shiftright("key", 10), lit(num_rounds)) == round_id
            )
            requests = exchange.deliver(
                rows.select("key", "text").mapInArrow(send_requests, PACKETS_SCHEMA)
            )
            lookup_shards = self.table.select("shard", "packet").groupBy("shard")
            responses = exchange.deliver(
                requests.cogroup(lookup_shards).applyInArrow(
                    resolve_requests, PACKETS_SCHEMA
                )
            )
            return stage(
                responses.applyInArrow(
                    sum_responses,
                    ", ".join(f"{name} long" for name in ("key", *names, "keys")),
                )
            )

        return reduce(DataFrame.union, map(run_round, range(num_rounds)))


class HashCounts(HashLookup):
    """Occurrence counts of each key in the documents matching ``condition`` (all documents by default).

    ``table`` has a row per shard: the keys and counts in ``packet``, the ``distinct`` key count, the
    ``total`` token count, and in ``rare`` the number of keys that occur exactly 1, 2, 3 and 4 times.
    """

    def __init__(
        self,
        corpus: Corpus,
        key_extractor: KeyExtractor,
        condition: Column | None = None,
        shard_bytes: int = TEXT_BYTES_PER_SHARD,
    ):
        super().__init__(corpus, key_extractor, shard_bytes)
        exchange = Exchange(self._shards)

        def count_blocks(batches: Batches) -> Batches:
            for block in blocks(batches):
                keys, counts = np.unique(
                    key_extractor(block["text"])[0].view(np.int64), return_counts=True
                )
                quotients, shard = np.divmod(keys, exchange.shards)
                yield exchange.send(shard, quotients, counts)

        def merge_counts(packets: pa.Table) -> pa.Table:
            shard, quotients, counts = _aggregate_counts(unpack_records(packets))
            keys = quotients * exchange.shards + shard
            stats = {
                "distinct": len(keys),
                "total": counts.sum(),
                "rare": np.bincount(counts[counts < 5], None, 5)[1:],
            }
            return pa.Table.from_pylist(
                [{"shard": shard[0], "packet": pack([keys, counts]), **stats}]
            )

        rows = corpus.rows if condition is None else corpus.rows.filter(condition)
        by_shard = exchange.deliver(
            rows.select("text").mapInArrow(count_blocks, PACKETS_SCHEMA),
            combine=_aggregate_counts,
        )
        schema = (
            "shard long, packet binary, distinct long, total long, rare array<long>"
        )
        self.table = stage(by_shard.applyInArrow(merge_counts, schema))
        stat_cols = ("distinct", "total", *(F.col("rare")[i] for i in range(4)))
        self.distinct, self.total, *self.rare = self.table.agg(
            *(zeroifnull(F.sum(col)) for col in stat_cols)
        ).first()

    def frequent(self) -> pd.Series:
        """Return the counts of the frequent keys, indexed by key."""
        min_count = max(self.total // MAX_FREQUENT_KEYS + 1, MIN_FREQUENT_COUNT)

        def filter_frequent(batches: Batches) -> Batches:
            for keys, counts in (
                columns for batch in batches for columns in iter_packets(batch)
            ):
                yield pa.record_batch(
                    {
                        "key": keys[counts >= min_count],
                        "count": counts[counts >= min_count],
                    }
                )

        frequent_table = (
            self.table.select("packet")
            .mapInArrow(filter_frequent, "key long, count long")
            .toArrow()
        )
        return pd.Series(
            frequent_table["count"].to_numpy(), frequent_table["key"].to_numpy()
        )


class HashValues(HashLookup):
    """Lookup of precomputed integer values by key, defaulting to 0 for missing keys.

    ``rows`` has one row per ``key``, with its ``value`` and, in ``seen``, its count among all ``total`` tokens.
    """

    def __init__(
        self,
        corpus: Corpus,
        key_extractor: KeyExtractor,
        rows: DataFrame,
        total: int,
        shard_bytes: int,
    ):
        super().__init__(corpus, key_extractor, shard_bytes)
        min_count = max(total // MAX_FREQUENT_KEYS + 1, MIN_FREQUENT_COUNT)

        def pack_shard(shard: pa.Table) -> pa.Table:
            keys, values, counts = (
                shard[name].to_numpy() for name in ("key", "value", "seen")
            )
            order = np.argsort(keys)
            is_frequent = counts >= min_count
            columns = {
                "packet": [pack([keys[order], values[order]])],
                "keys": [keys[is_frequent]],
                "values": [values[is_frequent]],
            }
            return pa.table({"shard": shard["shard"][:1], **columns})

        by_shard = rows.withColumn("shard", pmod("key", lit(self._shards))).groupBy(
            "shard"
        )
        self.table = stage(
            by_shard.applyInArrow(
                pack_shard,
                "shard long, packet binary, keys array<long>, values array<long>",
            )
        )

    def frequent(self) -> pd.Series:
        """Return the values of the frequent keys, indexed by key."""
        frequent_table = self.table.select(
            inline(arrays_zip("keys", "values"))
        ).toArrow()
        return pd.Series(
            frequent_table["values"].to_numpy(), frequent_table["keys"].to_numpy()
        )


def _aggregate_counts(records: Records) -> Records:
    """Sort ``(shard, key quotient, count)`` records and sum the counts of each key."""
    order = np.lexsort(records[1::-1])
    shard, quotients, counts = (column[order] for column in records)
    runs = run_bounds(shard, quotients)
    return [shard[runs[:-1]], quotients[runs[:-1]], segment_sums(counts, runs)]


def _sum_by_key(parts: list[Records]) -> Records:
    """Concatenate the parts, group by the first column and sum the others. The result is sorted by key."""
    names = [str(i) for i in range(len(parts[0]))]
    table = pa.table([pa.chunked_array(chunks) for chunks in zip(*parts)], names)
    sums = (
        table.group_by("0", use_threads=False)
        .aggregate([(name, "sum") for name in names[1:]])
        .sort_by("0")
    )
    return [
        sums[name].to_numpy().view(np.int64)
        for name in ("0", *(f"{name}_sum" for name in names[1:]))
    ]
