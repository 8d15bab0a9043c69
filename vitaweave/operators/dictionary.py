"""Dictionary-encode terms as integer ids, so that vectors are stored and shuffled without strings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from vitaweave.operators.ranking import number_rows, top_rows
from vitaweave.session import materialize


@dataclass(frozen=True)
class TermDictionary:
    """A mapping from terms to ids, held in ``entries`` as ``term, total, postings, term_id``.

    Ids start at 1 and are ordered by descending total, then by term. In a :meth:`continued` dictionary,
    that order holds only for the most frequent terms.
    ``tail_total`` is the highest total among the terms too rare to be broadcast, or 0 if there are none.
    """

    entries: DataFrame
    tail_total: int

    @classmethod
    def of(cls, statistics: DataFrame, broadcast_terms: int) -> TermDictionary:
        """Build a dictionary from materialized term statistics, broadcasting at most ``broadcast_terms`` terms."""
        order = [-col("total"), "term"]
        tail_total = _tail_total(statistics, broadcast_terms)
        if not tail_total:
            return cls(top_rows(statistics, order, broadcast_terms, "term_id"), 0)
        numbered = number_rows(
            statistics.withColumn("all", lit(0)), ["all"], order, "term_id"
        )
        return cls(
            materialize(
                numbered.select(*statistics.columns, col("term_id").cast("int"))
            ),
            tail_total,
        )

    @classmethod
    def continued(
        cls, statistics: DataFrame, top_n: int, broadcast_terms: int
    ) -> TermDictionary:
        """Build a dictionary from materialized statistics, preserving each term's ``former_id`` where possible.

        The ``top_n`` most frequent terms take the first ids. Displaced terms and new terms are appended
        after the highest id, so at most ``2 * top_n`` existing terms change their id.
        """
        top_terms = materialize(
            top_rows(
                statistics.select("term", "total"),
                [-col("total"), "term"],
                top_n,
                "rank",
            )
        )
        top_count = top_terms.count()
        max_id = max(
            statistics.agg(zeroifnull(F.max("former_id"))).first()[0], top_count
        )
        term_id = coalesce("rank", when(col("former_id") > top_count, col("former_id")))
        joined = statistics.join(
            broadcast(top_terms.drop("total")), "term", "left"
        ).withColumn("term_id", term_id)
        pending = number_rows(
            joined.filter("term_id IS NULL").withColumn("all", lit(0)),
            ["all"],
            ["term"],
            "place",
        )
        entries = joined.filter("term_id IS NOT NULL").select(
            *statistics.columns, "term_id"
        )
        appended = pending.select(
            *statistics.columns, (col("place") + max_id).cast("int").alias("term_id")
        )
        return cls(
            materialize(entries.unionByName(appended)),
            _tail_total(statistics, broadcast_terms),
        )

    @property
    def common(self) -> DataFrame:
        """The entries for frequent terms, with a broadcast hint."""
        return broadcast(self.entries.filter(col("total") > self.tail_total))

    def pack(self, counts: DataFrame, key: str) -> DataFrame:
        """Encode ``key, term, term_count`` as one row per key, with ascending ids in ``terms`` and their ``counts``.

        Frequent terms use a broadcast join. Only rare terms use a shuffle join, so it has no hot keys.
        """
        entry = struct("term_id", col("term_count").cast("int").alias("count"))
        grouped = counts.join(
            self.common.select("term", "term_id"), "term", "left"
        ).groupBy(key)
        matched = collect_list(when(isnotnull("term_id"), entry)).alias("entries")
        if self.tail_total:
            unmatched = collect_list(
                when(isnull("term_id"), struct("term", "term_count"))
            ).alias("waiting")
            partially_encoded = materialize(grouped.agg(matched, unmatched))
            rare_terms = partially_encoded.select(key, inline("waiting")).join(
                self.entries.hint("merge"), "term"
            )
            rare_entries = rare_terms.groupBy(key).agg(matched)
            combined = (
                partially_encoded.drop("waiting").unionByName(rare_entries).groupBy(key)
            )
            packed = combined.agg(flatten(collect_list("entries")).alias("entries"))
        else:
            packed = grouped.agg(matched)
        ordered = packed.withColumn("entries", sort_array("entries"))
        return ordered.selectExpr(
            key, "entries.term_id AS terms", "entries.count AS counts"
        )


def _tail_total(statistics: DataFrame, broadcast_terms: int) -> int:
    first_tail_row = (
        statistics.select("total")
        .orderBy(desc("total"))
        .offset(broadcast_terms)
        .first()
    )
    return first_tail_row.total if first_tail_row else 0
