"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) of any order, trained on a full corpus.

N-grams are keyed by 64-bit hashes, and their number is unbounded. Most are singletons, whose probability
is the backoff weight of their prefix times the probability of their suffix. The model therefore stores one
value per repeated n-gram, combining its backoff weight as a prefix with its deviation from that
product. A text's score is the sum over all its n-grams. Values are stored in sharded, sorted hash
arrays, and only the frequent ones are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    get,
    isnotnull,
    least,
    lit,
    log10,
    rint,
    struct,
    when,
    zeroifnull,
)

from vitaweave.llm.copied_passages import mark_copied_passages
from vitaweave.llm.corpus import Corpus
from vitaweave.llm.counts import TEXT_BYTES_PER_SHARD, HashValues
from vitaweave.llm.ngrams import NgramTable, count_ngrams, gram_keys
from vitaweave.operators.skew import lookup_join
from vitaweave.session import staging

ORDER = 2

# Log10 probabilities and backoff weights are rounded to multiples of 1 / _QUANTIZATION_STEPS.
_QUANTIZATION_STEPS = 8192
# Document lookups run in this many rounds, so only one round's shuffle data is on disk at a time.
_SHUFFLE_ROUNDS = 2


def estimate_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts 1, 2, 3 and 4.

    Falls back to half the count when the data is too sparse for the standard estimate.
    """
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            count
            - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, 0.5, 1, 1.5])


def log_perplexities(
    corpus: Corpus, order: int = ORDER, shard_bytes: int = TEXT_BYTES_PER_SHARD
) -> DataFrame:
    """Return ``key, log_perplexity``: the negative mean log10 probability of each document's words and end token.

    The model is trained on the documents it scores, so even gibberish has been seen once. Scoring is therefore
    leave-one-out: each token is excluded from the counts, while the discounts and vocabulary stay fixed.
    Duplicate passages are counted only once, since the copies would otherwise make each other look predictable.
    """
    if order < 2:
        raise ValueError(f"The order must be at least 2, not {order}.")
    with staging(corpus.spark) as materialize_values:
        with staging(corpus.spark) as materialize:
            texts = mark_copied_passages(corpus, order, shard_bytes, materialize)
            values, singleton_score, num_positions = _values(
                count_ngrams(texts, order, corpus.shards(shard_bytes), materialize),
                materialize,
            )
            values = materialize_values(values)
        model = HashValues(
            corpus,
            partial(gram_keys, order),
            values,
            order * num_positions,
            shard_bytes,
        )
    sums = model.sum_per_document(
        lambda keys, scores: [scores], ["steps"], _SHUFFLE_ROUNDS
    )
    mean_score = singleton_score + col("steps") / (col("keys") / order - 1)
    return sums.select(
        "key", (mean_score / _QUANTIZATION_STEPS).alias("log_perplexity")
    )


def _values(
    tables: list[NgramTable], materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int, int]:
    """Return ``key, value, seen`` for the stored n-grams, the score of a singleton word, and the number of positions.

    A text's values plus one singleton score per token sum to its negative log10 probability times ``_QUANTIZATION_STEPS``.
    Counts propagate down from the highest order, and probabilities propagate up from the unigrams.
    """
    zero_successor_stats = dict.fromkeys(("total", "n1", "n2", "n3"), lit(0))
    levels = [
        tables[-1].rows.withColumns({"adjusted": col("count"), **zero_successor_stats})
    ]
    for lower_order in reversed(tables[:-1]):
        levels.insert(0, materialize(_with_statistics(lower_order.rows, levels[0])))

    stats = [
        _collect_ngram_stats(level, table.singles)
        for level, table in zip(levels, tables)
    ]
    discounts = [estimate_discounts(level_stats.rare).tolist() for level_stats in stats]
    unigrams, singleton_score = _with_empty_context(levels[0], stats[0], discounts[0])
    scored = [_score_ngrams(unigrams, *discounts[:2])]
    for i in range(1, len(levels)):
        joined_df = _join_lower_order(levels[i], scored[-1], tables[i - 1].is_common)
        is_highest_order = i == len(levels) - 1
        scored.append(
            _score_ngrams(joined_df, discounts[i], discounts[i])
            if is_highest_order
            else materialize(_score_ngrams(joined_df, *discounts[i : i + 2]))
        )
    return (
        reduce(
            DataFrame.union, (level.select("key", "value", "seen") for level in scored)
        ),
        singleton_score,
        stats[0].places,
    )


def _with_statistics(ngrams: DataFrame, higher_order: DataFrame) -> DataFrame:
    """Add each n-gram's ``adjusted`` (continuation) count: the number of distinct words that precede it.

    ``total`` sums the adjusted counts of its successors, and ``n1`` to ``n3`` count how many of those are
    1, 2 and 3+. All initially assume that higher-order n-grams are singletons, then are corrected for the repeated ones.
    """
    count = col("count")
    adjusted = col("adjusted")
    followed = col("followed")
    repeated = higher_order.filter(count > 1)
    is_one, is_two, is_three_plus = (
        (least(adjusted, lit(3)) == n).cast("long") for n in (1, 2, 3)
    )
    successor_deltas = {
        "total": adjusted - count,
        "n1": is_one - count,
        "n2": is_two,
        "n3": is_three_plus,
    }
    partial_counts = [
        ngrams.withColumns({"adjusted": count, "total": followed, "n1": followed}).drop(
            "followed"
        ),
        repeated.groupBy(col("prefix").alias("key")).agg(
            *(F.sum(x).alias(name) for name, x in successor_deltas.items())
        ),
        repeated.groupBy(col("suffix").alias("key")).agg(
            F.sum(1 - count).alias("adjusted")
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    return combined_df.groupBy("key").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:])
    )


def _collect_ngram_stats(ngrams: DataFrame, num_singletons: int) -> Row:
    adjusted = col("adjusted")
    aggregates = {
        "places": F.sum("seen"),
        "total": F.sum(adjusted),
        "kinds": count_if(adjusted > 0),
    }
    count_of_counts = array(
        *(count_if(adjusted == n) + num_singletons * (n == 1) for n in (1, 2, 3, 4))
    ).alias("rare")
    return ngrams.agg(
        count_of_counts,
        *(
            (zeroifnull(expr) + num_singletons).alias(name)
            for name, expr in aggregates.items()
        ),
    ).first()


def _with_empty_context(
    unigrams: DataFrame, stats: Row, discounts: list[float]
) -> tuple[DataFrame, int]:
    """Add the empty ``context`` and a uniform lower-order distribution (``below``), and return the singleton score too."""
    reserved_mass = float(
        np.dot(discounts[1:], [*stats.rare[:2], stats.kinds - sum(stats.rare[:2])])
    )
    uniform_prob = 1 / max(stats.kinds, 1)
    backoff_weight = (
        (reserved_mass - discounts[1]) / (stats.total - 1)
        if stats.rare[0] and stats.total > 1
        else 1
    )
    singleton_score = round(
        math.log10(backoff_weight * uniform_prob) * -_QUANTIZATION_STEPS
    )
    context = _struct(
        total=lit(stats.total), reserved=lit(reserved_mass), steps=lit(singleton_score)
    )
    lower_order = _struct(
        whole=lit(uniform_prob), left_out=lit(uniform_prob), steps=lit(0)
    )
    return (
        unigrams.withColumns({"context": context, "below": lower_order}),
        singleton_score,
    )


def _join_lower_order(
    ngrams: DataFrame, lower_order: DataFrame, is_common: Column
) -> DataFrame:
    """Join each n-gram to its prefix (``context``) and suffix (``below``), shuffling only rows where either is rare."""

    def join_prefix_and_suffix(
        df: DataFrame, lookup_df: DataFrame, join: Callable[..., DataFrame]
    ) -> DataFrame:
        for join_key, stats_col in (("prefix", "context"), ("suffix", "below")):
            df = join(
                df,
                lookup_df.select(col("key").alias(join_key), stats_col),
                join_key,
                "left",
            )
        return df

    broadcast_joined = join_prefix_and_suffix(
        ngrams,
        broadcast(lower_order.filter(is_common)),
        lambda df, *args: df.join(*args),
    )
    is_matched = isnotnull("context") & isnotnull("below")
    shuffle_joined = join_prefix_and_suffix(
        broadcast_joined.filter(~is_matched).select(*ngrams.columns),
        lower_order,
        lookup_join,
    )
    return broadcast_joined.filter(is_matched).unionByName(shuffle_joined)


def _score_ngrams(
    ngrams: DataFrame, discounts: list[float], next_discounts: list[float]
) -> DataFrame:
    """Return ``key, seen, value``, plus the ``context`` and ``below`` structs needed to score the next order."""
    one = lit(1)
    adjusted = col("adjusted")
    context = col("context")
    lower_order = col("below")

    def compute_probability(held_out: int, backoff_prob: Column) -> Column:
        return _interpolated_probability(
            adjusted,
            lit(held_out),
            context["total"],
            context["reserved"],
            discounts,
            backoff_prob,
        )

    # The suffix's continuation count drops only if leaving one out reduces this n-gram's count to zero.
    leave_one_out_prob = compute_probability(
        1, when(adjusted == 1, lower_order["left_out"]).otherwise(lower_order["whole"])
    )
    reserved_mass = sum(next_discounts[n] * col(f"n{n}") for n in (1, 2, 3))
    backoff_weight = _interpolated_probability(
        one, one, col("total"), col("reserved"), next_discounts, one
    )
    scores = {
        "arriving": _quantize_log_probability(col("left_out")),
        "leaving": when(col("n1") > 0, _quantize_log_probability(backoff_weight)),
    }
    scored_df = (
        ngrams.withColumns({"left_out": leave_one_out_prob, "reserved": reserved_mass})
        .withColumns(scores)
        .fillna(0, "leaving")
    )
    # The start-of-text marker is not scored as a token; it only serves as context.
    correction = when(
        adjusted > 0, col("arriving") - context["steps"] - lower_order["steps"]
    ).otherwise(0)
    as_suffix = _struct(
        whole=compute_probability(0, lower_order["whole"]),
        left_out=col("left_out"),
        steps=col("arriving"),
    )
    as_prefix = _struct(
        total=col("total"), reserved=col("reserved"), steps=col("leaving")
    )
    value = correction + col("leaving")
    return scored_df.select(
        "key",
        "seen",
        value.alias("value"),
        as_prefix.alias("context"),
        as_suffix.alias("below"),
    )


def _interpolated_probability(
    count: Column,
    held_out: Column,
    total: Column,
    reserved_mass: Column,
    discounts: list[float],
    backoff_prob: Column,
) -> Column:
    """Return the discounted share of ``count`` in ``total``, plus ``reserved_mass`` distributed by ``backoff_prob``."""

    def get_discount(n: Column) -> Column:
        return get(lit(discounts), least(n, lit(3)).cast("int"))

    remaining = count - held_out
    total = total - held_out
    reserved_mass = reserved_mass - get_discount(count) + get_discount(remaining)
    return when(
        total > 0,
        (remaining - get_discount(remaining) + reserved_mass * backoff_prob) / total,
    ).otherwise(backoff_prob)


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _quantize_log_probability(probability: Column) -> Column:
    return rint(log10(probability) * -_QUANTIZATION_STEPS).cast("long")
