"""TF-IDF over tables of documents.

Documents are frames of a key column and ``text``. Vectors come in two shapes: *long*, one row per
document and term, which stores and joins well, and *packed*, one row per document, for searching.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vitaweave.functions.text import join_fields, count_sorted_terms, terms
from vitaweave.operators.ranking import number_rows, top_rows
from vitaweave.sources.schemas import require_columns

MATCH_FIELDS = ("title", "description", "required_skills")
MATCH_VOCABULARY_SIZE = 200
FEATURE_FIELDS = ("title", "description")
FEATURE_VOCABULARY_SIZE = 100


def build_posting_documents(
    postings: DataFrame, fields: tuple[str, ...] = MATCH_FIELDS, key: str = "row_pos"
) -> DataFrame:
    """Postings as documents whose text is ``fields`` joined by spaces.

    They are partitioned by key, which spreads the work of even a single listings file over all
    cores and spares each later step per posting its shuffle.
    """
    require_columns(postings, [key, *fields], "The postings table")
    return postings.select(key, join_fields(*fields).alias("text")).repartition(key)


def remove_stop_words(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The rows whose ``term`` is not an ``entry`` of ``stop_words``."""
    return rows.join(
        stop_words.selectExpr("entry AS term"), "term", "left_anti"
    ).select(*rows.columns)


def explode_term_counts(documents: DataFrame, key: str) -> DataFrame:
    """``key, term, term_count``, and for each document one row with a null term, so that none gets lost.

    Terms are counted inside their document's row. Grouping the tokens instead would need a hash
    table with an entry for every document and term.
    """
    ordered = documents.select(key, sort_array(terms("text")).alias("ordered"))
    return ordered.select(
        key, inline(array_append(count_sorted_terms(col("ordered")), None))
    )


def count_terms(documents: DataFrame, key: str, stop_words: DataFrame) -> DataFrame:
    """``key, term, term_count`` for all terms but the stop words."""
    return remove_stop_words(explode_term_counts(documents, key), stop_words).filter(
        "term IS NOT NULL"
    )


def compute_term_statistics(counts: DataFrame) -> DataFrame:
    """``term, total, postings``: how often each term occurs, and in how many documents."""
    return counts.groupBy("term").agg(
        F.sum("term_count").alias("total"), count("*").alias("postings")
    )


def select_top_terms(statistics: DataFrame, size: int) -> DataFrame:
    """The ``size`` terms with the highest total, ties by term, numbered in ``term_rank``."""
    if size < 1:
        raise ValueError(f"The vocabulary size must be positive, not {size}")
    return top_rows(statistics, [-col("total"), "term"], size, "term_rank")


def smooth_idf(documents: Column | int, holding: Column) -> Column:
    """Inverse document frequency, smoothed as if one more document held every term; never below 1."""
    return log((1 + documents) / (1 + holding)) + 1


@dataclass(frozen=True)
class TfidfModel:
    """A vocabulary, ``term, term_rank, total, postings, idf``, and the stop words it was fitted with.

    A vocabulary that was cut to a fixed size is broadcast, unlike one of ``all_terms``.
    """

    vocabulary: DataFrame
    stop_words: DataFrame
    all_terms: bool = False

    @classmethod
    def fit(
        cls, documents: DataFrame, key: str, stop_words: DataFrame, size: int
    ) -> TfidfModel:
        """Keep the ``size`` commonest terms of ``documents``. Empty documents count as documents."""
        common = select_top_terms(
            compute_term_statistics(count_terms(documents, key, stop_words)), size
        )
        idf = smooth_idf(documents.select(count("*")).scalar(), col("postings"))
        return cls(
            common.select("term", "term_rank", "total", "postings", idf.alias("idf")),
            stop_words,
        )

    @classmethod
    def fit_all(
        cls, documents: DataFrame, key: str, stop_words: DataFrame, slots: int | None
    ) -> TfidfModel:
        """Keep every term. Its rank is a hash from 1 to ``slots``, or without slots a number of its own."""
        idf = smooth_idf(documents.select(count("*")).scalar(), col("postings")).alias(
            "idf"
        )
        statistics = compute_term_statistics(count_terms(documents, key, stop_words))
        if slots:
            placed = statistics.withColumn(
                "term_rank", pmod(xxhash64("term"), lit(slots)) + 1
            )
        else:
            placed = number_rows(
                statistics.withColumn("all", lit(0)), ["all"], ["term"], "term_rank"
            )
        vocabulary = placed.select(
            "term", col("term_rank").cast("int"), "total", "postings", idf
        )
        return cls(vocabulary, stop_words, all_terms=True)

    def packed(self, documents: DataFrame, key: str) -> DataFrame:
        """``key, terms, weights`` for every document: its unit vector, with terms given by ascending rank."""
        return self._weighted(documents, key).selectExpr(
            key, "entries.term_rank AS terms", "weights"
        )

    def transform(self, documents: DataFrame, key: str) -> DataFrame:
        """Unit vectors as ``key, term, term_rank, term_count, weight``. A zero vector has no rows."""
        return self._weighted(documents, key).selectExpr(
            key,
            "inline(arrays_zip(entries.term, entries.term_rank, entries.term_count, weights))"
            " AS (term, term_rank, term_count, weight)",
        )

    def _weighted(self, documents: DataFrame, key: str) -> DataFrame:
        vocabulary = self.vocabulary if self.all_terms else broadcast(self.vocabulary)
        looked_up = explode_term_counts(documents, key).join(vocabulary, "term", "left")
        entry = struct(
            "term_rank",
            "term",
            "term_count",
            (col("term_count") * col("idf")).alias("raw"),
        )
        return (
            looked_up.filter("term_rank IS NOT NULL OR term IS NULL")
            .groupBy(key)
            .agg(
                sort_array(collect_list(when(isnotnull("term"), entry))).alias(
                    "entries"
                )
            )
            .withColumn(
                "square",
                expr("aggregate(entries.raw, 0D, (total, raw) -> total + raw * raw)"),
            )
            # A column used only once would be inlined into the lambda, and so be summed anew for each term.
            .withColumn(
                "weights",
                expr(
                    "if(square = 0, array(), transform(entries.raw, raw -> raw / sqrt(square)))"
                ),
            )
        )


def pack(vectors: DataFrame, key: str) -> DataFrame:
    """Long vectors as packed ones."""
    entries = vectors.groupBy(key).agg(
        sort_array(collect_list(struct("term_rank", "weight"))).alias("entries")
    )
    return entries.selectExpr(
        key, "entries.term_rank AS terms", "entries.weight AS weights"
    )


def filter_nonzero_vectors(packed: DataFrame) -> DataFrame:
    """The packed vectors that hold any term."""
    return packed.filter("size(terms) > 0")
