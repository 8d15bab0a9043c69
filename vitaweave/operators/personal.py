"""Per-CV TF-IDF models, each fitted on all postings plus that one CV.

Fitting from scratch would recount the postings for every CV. However, adding one document changes
little: it increments the counts of its own terms, and each of those that enters the vocabulary evicts
the lowest-ranked term. So the postings are counted once to build a *base* model, and each CV's model
is stored as a delta against it. The results are exact.

Models and vectors reference terms by their ID in the postings' dictionary, so searches never shuffle strings.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    from_json,
    get,
    greatest,
    length,
    lit,
    reverse,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from vitaweave.operators import kernels
from vitaweave.operators.dictionary import TermDictionary
from vitaweave.operators.screening import Screen
from vitaweave.operators.skew import hot_keys, salted_join
from vitaweave.operators.tfidf import (
    MATCH_VOCABULARY_SIZE,
    select_top_terms,
    count_terms,
    build_posting_documents,
    smooth_idf,
    explode_term_counts,
    compute_term_statistics,
    remove_stop_words,
)
from vitaweave.session import run_concurrently, materialize

# Maximum number of terms whose statistics are broadcast.
BROADCAST_TERMS = 50_000

# A posting's term counts divided by the norm of its base vector, i.e. its unit vector without the IDF factors.
POSTING_WEIGHTS = "transform(counts, count -> count / sqrt(greatest(base_square, 1)))"

# A candidate term for a CV's vocabulary. An ascending sort puts the most frequent term first.
_CANDIDATE_TERM_SCHEMA = "struct<minus_total:bigint,term:string,term_id:int,count:bigint,idf:double,base_idf:double>"


@dataclass(frozen=True)
class PostingIndex:
    """Posting statistics needed to fit per-CV models. ``texts`` is set only if the index was built in this run."""

    dictionary: TermDictionary
    stop_words: DataFrame
    base_terms: list[Row]
    documents: int
    vocabulary_size: int
    texts: DataFrame | None = None

    @classmethod
    def build(
        cls,
        postings: DataFrame,
        stop_words: DataFrame,
        size: int = MATCH_VOCABULARY_SIZE,
    ) -> PostingIndex:
        """Build the index by counting the postings' terms once and assigning term IDs."""
        spark = postings.sparkSession
        texts = build_posting_documents(postings)
        compute_statistics = partial(
            materialize,
            compute_term_statistics(count_terms(texts, "row_pos", stop_words)),
        )
        statistics, posting_count = run_concurrently(
            spark, compute_statistics, postings.count
        )
        build_dictionary = partial(TermDictionary.of, statistics, BROADCAST_TERMS)
        dictionary, base_terms = run_concurrently(
            spark,
            build_dictionary,
            partial(_base_terms, statistics, posting_count + 1, size),
        )
        return cls(dictionary, stop_words, base_terms, posting_count + 1, size, texts)

    @classmethod
    def of(
        cls,
        dictionary: TermDictionary,
        stop_words: DataFrame,
        documents: int,
        size: int,
    ) -> PostingIndex:
        """Create an index from a stored dictionary. It can fit CV models but has no :attr:`vectors`."""
        return cls(
            dictionary,
            stop_words,
            _base_terms(dictionary.entries, documents, size),
            documents,
            size,
        )

    @cached_property
    def vectors(self) -> DataFrame:
        """One row per posting: ``row_pos``, the parallel arrays ``terms`` and ``counts``, and ``base_square``.

        ``base_square`` is the squared L2 norm of the posting's vector under the base model.
        """
        counts = remove_stop_words(
            explode_term_counts(self.texts, "row_pos"), self.stop_words
        )
        return materialize(
            self.with_base_square(self.dictionary.pack(counts, "row_pos"))
        )

    def with_base_square(self, packed: DataFrame) -> DataFrame:
        """Add ``base_square``, the squared L2 norm under the base model, to rows of ``terms`` and ``counts``."""
        squares = zip_with(
            "terms", "counts", lambda term, count: (count * self.base_idf(term)) ** 2
        )
        return packed.withColumn(
            "base_square",
            aggregate(squares, lit(0.0), lambda acc, square: acc + square),
        )

    def base_idf(self, term_id: Column) -> Column:
        """Return a term's IDF under the base model, or 0 if out of vocabulary. Base terms have the lowest IDs."""
        return zeroifnull(get(reverse(self._base()["idf"]), term_id - 1))

    def fit(self, cvs: DataFrame) -> DataFrame:
        """Fit one model per ``cv_id, text`` row, returning ``cv_id, cv_length`` and five parallel arrays.

        ``terms`` holds the IDs of the terms that differ from the base model, alongside their ``spellings``, the
        CV's ``counts``, the model's ``idfs`` and the ``base_idfs``. Out-of-vocabulary terms have an IDF of 0, and
        terms found in no posting have ID 0. ``cv_length`` is the L2 norm of the CV's own vector.
        """
        # Each new term can evict one term: either one of the CV's own or the lowest-ranked base term not in the CV.
        base = self._base()
        new_term_count = F.size("own") - F.size(array_remove("own.base_idf", 0.0))
        evictable_terms = F.slice(
            array_except(base["term"], "own.term"), 1, new_term_count
        )
        base_candidates = transform(
            evictable_terms,
            lambda term: element_at(
                base, array_position(base["term"], term).cast("int")
            ),
        )
        ranked = self._own_contenders(cvs).select(
            "cv_id",
            sort_array(concat("own", base_candidates)).alias("ranked"),
            greatest(
                new_term_count + (len(self.base_terms) - self.vocabulary_size), lit(0)
            ).alias("surplus"),
        )

        def zero_idf_if_evicted(candidate: Column, position: Column) -> Column:
            in_vocabulary = position < F.size("ranked") - col("surplus")
            return when(in_vocabulary, candidate).otherwise(
                candidate.withField("idf", lit(0.0))
            )

        changes = F.filter(
            transform("ranked", zero_idf_if_evicted),
            lambda term: term["idf"] != term["base_idf"],
        )
        return ranked.withColumn("changes", changes).selectExpr(
            "cv_id",
            "changes.term_id AS terms",
            "changes.term AS spellings",
            "changes.count AS counts",
            "changes.idf AS idfs",
            "changes.base_idf AS base_idfs",
            "sqrt(aggregate(changes, 0D, (square, term) -> square + pow(term.count * term.idf, 2))) AS cv_length",
        )

    def vocabularies(self, models: DataFrame) -> DataFrame:
        """Expand the deltas returned by :meth:`fit` into full vocabularies of ``cv_id, term, cv_count, idf``."""
        unchanged = F.filter(
            self._base(),
            lambda base_term: ~array_contains("terms", base_term["term_id"]),
        )
        expanded = models.withColumn("unchanged", unchanged).selectExpr(
            "cv_id",
            "inline(arrays_zip(spellings || unchanged.term, counts || unchanged.count, idfs || unchanged.idf))"
            " AS (term, cv_count, idf)",
        )
        return expanded.filter("idf > 0")

    def _own_contenders(self, cvs: DataFrame) -> DataFrame:
        """Return ``cv_id, own`` with each CV's candidate terms.

        Only terms whose total reaches that of the lowest-ranked base term can enter the vocabulary.
        """
        cutoff_total, cutoff_term = 0, ""
        if len(self.base_terms) == self.vocabulary_size:
            cutoff_total = self.base_terms[-1].total
            cutoff_term = self.base_terms[-1].term
        term = col("term")
        base_total = zeroifnull("total")
        doc_freq = zeroifnull("postings")
        in_base = (base_total > cutoff_total) | (
            (base_total == cutoff_total) & (term <= cutoff_term)
        )
        total = base_total + col("term_count")
        candidate = struct(
            -total,
            term,
            zeroifnull("term_id"),
            "term_count",
            smooth_idf(self.documents, doc_freq + 1),
            when(in_base, smooth_idf(self.documents, doc_freq)).otherwise(0.0),
        )
        return (
            self._with_statistics(cvs, cutoff_total)
            .filter((total >= cutoff_total) | term.isNull())
            .groupBy("cv_id")
            .agg(
                collect_list(
                    when(term.isNotNull(), candidate.cast(_CANDIDATE_TERM_SCHEMA))
                ).alias("own")
            )
        )

    def _with_statistics(self, cvs: DataFrame, cutoff_total: int) -> DataFrame:
        """Join the CVs' term counts to the posting statistics of every term that can reach ``cutoff_total``.

        A long-tail term can reach the cutoff only in a CV long enough to repeat it many times, at three or more
        characters per occurrence. Only those CVs are shuffle-joined to the full statistics, which are never broadcast.
        """

        def join_statistics(cv_subset: DataFrame, statistics: DataFrame) -> DataFrame:
            return remove_stop_words(
                explode_term_counts(cv_subset, "cv_id"), self.stop_words
            ).join(statistics, "term", "left")

        dictionary = self.dictionary
        if not dictionary.tail_total:
            return join_statistics(cvs, dictionary.common)
        is_long = length("text") + 1 >= 3 * (cutoff_total - dictionary.tail_total)
        short_cv_terms = join_statistics(cvs.filter(~is_long), dictionary.common)
        return short_cv_terms.unionByName(
            join_statistics(cvs.filter(is_long), dictionary.entries.hint("merge"))
        )

    def _base(self) -> Column:
        """Return the base vocabulary as an array literal of candidate structs, lowest-ranked term first."""
        candidates = [
            dict(
                minus_total=-row.total,
                term=row.term,
                term_id=row.term_rank,
                count=0,
                idf=row.idf,
                base_idf=row.idf,
            )
            for row in reversed(self.base_terms)
        ]
        return from_json(
            lit(json.dumps(candidates)), f"array<{_CANDIDATE_TERM_SCHEMA}>"
        )


def _base_terms(statistics: DataFrame, documents: int, size: int) -> list[Row]:
    """Return the ``size`` most frequent terms in rank order. Only these rows are collected to the driver."""
    top_terms = select_top_terms(statistics, size).withColumn(
        "idf", smooth_idf(documents, col("postings"))
    )
    return sorted(top_terms.collect(), key=lambda row: row.term_rank)


def personal_weights(cvs: pa.Table) -> np.ndarray:
    """Return each CV's L2-normalized TF-IDF weights under its own model."""
    # Nonzero counts and IDFs are at least 1, so clamping the norm to 1 only affects all-zero vectors.
    norms = np.maximum(cvs["cv_length"].to_numpy(), 1.0)[
        kernels.parent_indices(cvs["terms"])
    ]
    return (
        kernels.flatten_column(cvs, "counts")
        * kernels.flatten_column(cvs, "idfs")
        / norms
    )


def personal_cosine(cvs: pa.Table, postings: pa.Table) -> kernels.StripeScorer:
    """Build a cosine scorer for CV models against indexed postings. A posting's norm depends on the CV."""
    idfs = kernels.flatten_column(cvs, "idfs")
    job_counts = kernels.flatten_column(postings, "counts")
    products = kernels.inner_products(
        cvs, personal_weights(cvs) * idfs, postings, job_counts
    )
    sq_norm_deltas = kernels.inner_products(
        cvs,
        idfs**2 - kernels.flatten_column(cvs, "base_idfs") ** 2,
        postings,
        job_counts**2,
    )
    base_sq_norms = postings["base_square"].to_numpy()

    def score_stripe(rows: slice) -> np.ndarray:
        norms = sq_norm_deltas(rows)
        norms += base_sq_norms
        np.sqrt(np.maximum(norms, 1.0, out=norms), out=norms)
        return np.divide(products(rows), norms, out=norms)

    return score_stripe


def personal_ceiling(cvs: pa.Table, cells: pa.Table) -> kernels.StripeScorer:
    """Build an upper-bound scorer for CV models against cells, which hold each term's maximum ``POSTING_WEIGHTS``.

    A CV's model reduces a posting's norm only where it lowers an IDF, and the maxima also bound that reduction.
    """
    weights = personal_weights(cvs)
    idfs = kernels.flatten_column(cvs, "idfs")
    max_weights = kernels.flatten_column(cells, "weights")
    products = kernels.inner_products(cvs, weights * idfs, cells, max_weights)
    reductions = kernels.inner_products(
        cvs,
        np.maximum(kernels.flatten_column(cvs, "base_idfs") ** 2 - idfs**2, 0),
        cells,
        max_weights**2,
    )
    norm_bounds = kernels.projected_norms(cvs, weights, cells)

    def score_stripe(rows: slice) -> np.ndarray:
        min_sq_norms = 1 - reductions(rows)
        bounds = norm_bounds(rows)
        return np.minimum(
            bounds,
            products(rows) / np.sqrt(np.maximum(min_sq_norms, 0.01)),
            out=bounds,
            where=min_sq_norms > 0.01,
        )

    return score_stripe


def personal_pair_scorer(
    postings: pa.Table,
) -> Callable[[pa.RecordBatch], kernels.PairScoreFn]:
    """Return a factory that, given a batch of CV models, computes :func:`personal_cosine` for selected pairs only."""
    lookup = kernels.RowLookup(postings, kernels.flatten_column(postings, "counts"))
    base_sq_norms = np.array(postings["base_square"])

    def make_scorer(cvs: pa.RecordBatch) -> kernels.PairScoreFn:
        idfs = kernels.flatten_column(cvs, "idfs")
        pair_products = lookup.products(
            cvs,
            personal_weights(cvs) * idfs,
            idfs**2 - kernels.flatten_column(cvs, "base_idfs") ** 2,
        )

        def score_pairs(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            products, sq_norm_deltas = pair_products(rows, columns)
            return products / np.sqrt(
                np.maximum(base_sq_norms[columns] + sq_norm_deltas, 1.0)
            )

        return score_pairs

    return make_scorer


def _approximate_cosine(cvs: pa.Table, postings: pa.Table) -> kernels.StripeScorer:
    """Approximate :func:`personal_cosine` in single precision, using each posting's base norm for every CV."""
    norms = np.sqrt(np.maximum(postings["base_square"].to_numpy(), 1.0))[
        kernels.parent_indices(postings["terms"])
    ]
    cv_weights = personal_weights(cvs) * kernels.flatten_column(cvs, "idfs")
    job_weights = kernels.flatten_column(postings, "counts") / norms
    return kernels.inner_products(cvs, cv_weights, postings, job_weights, np.float32)


def _norm_error_bounds(cvs: pa.Table) -> np.ndarray:
    """Return each CV's maximum relative IDF change, which bounds the relative error of any posting norm.

    The bound is infinite if the CV adds a term to the vocabulary.
    """
    idfs = kernels.flatten_column(cvs, "idfs")
    base_idfs = kernels.flatten_column(cvs, "base_idfs")
    errors = np.zeros(len(cvs))
    relative_changes = np.divide(
        np.abs(idfs - base_idfs),
        base_idfs,
        out=np.full(len(idfs), np.inf),
        where=base_idfs > 0,
    )
    np.maximum.at(errors, kernels.parent_indices(cvs["terms"]), relative_changes)
    return errors


PERSONAL_SCREEN = Screen(_approximate_cosine, personal_pair_scorer, _norm_error_bounds)


def compare_pairs(
    pairs: DataFrame, models: DataFrame, postings: DataFrame
) -> DataFrame:
    """Add ``shared``, ``lengths`` and ``score`` to the given ``cv_id, row_pos`` pairs.

    ``shared`` lists the vocabulary terms present in both, as ``term, cv_count, job_count, idf``, and
    ``lengths`` is the product of the two vector norms. Columns from all three inputs are preserved.
    ``pairs`` is evaluated more than once.
    """
    hot_key_tasks = (partial(hot_keys, pairs, key) for key in ("row_pos", "cv_id"))
    hot_postings, hot_cvs = run_concurrently(pairs.sparkSession, *hot_key_tasks)
    postings = postings.withColumnsRenamed(
        {"terms": "job_terms", "counts": "job_counts"}
    )
    joined = salted_join(pairs, postings, "row_pos", hot_postings, spread_by="cv_id")
    joined = salted_join(
        joined, models.hint("merge"), "cv_id", hot_cvs, spread_by="row_pos"
    )

    def find_position(term: Column) -> Column:
        return array_position("terms", term).cast("int")

    def build_term_struct(position: Column) -> Column:
        term = element_at("terms", position)
        return struct(
            element_at("spellings", position).alias("term"),
            element_at("counts", position).alias("cv_count"),
            element_at("job_counts", array_position("job_terms", term).cast("int"))
            .cast("long")
            .alias("job_count"),
            element_at("idfs", position).alias("idf"),
            element_at("base_idfs", position).alias("base_idf"),
        )

    def adjust_sq_norm(sq_norm: Column, term: Column) -> Column:
        return sq_norm + term["job_count"] ** 2 * (
            term["idf"] ** 2 - term["base_idf"] ** 2
        )

    changed_terms = transform(
        transform(array_intersect("terms", "job_terms"), find_position),
        build_term_struct,
    )
    job_sq_norm = greatest(
        aggregate("changed", "base_square", adjust_sq_norm), lit(1.0)
    )
    dot_product = aggregate(
        "changed", lit(0.0), lambda acc, term: acc + term_product(term)
    )
    return (
        joined.withColumn("changed", changed_terms)
        .withColumn("lengths", greatest("cv_length", lit(1.0)) * sqrt(job_sq_norm))
        .withColumns(
            {
                "shared": F.filter("changed", lambda term: term["idf"] > 0),
                "score": dot_product / col("lengths"),
            }
        )
        .drop("changed")
    )


def term_product(term: Column) -> Column:
    """Return one shared term's contribution to the inner product of a CV and a posting."""
    return term["cv_count"] * term["job_count"] * term["idf"] ** 2
