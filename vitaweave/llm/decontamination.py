"""Finding benchmark passages in training documents, also where some words were exchanged.

Texts are read as lower-cased runs of letters and digits. A document overlaps a benchmark item where
13 consecutive words of both are equal but for at most two. Spaced seeds find these places: a mask
says which words of a stretch are hashed and which are ignored, and however two exchanged words fall
in a window, some mask fits into it so as to miss both. Equal hashes are then verified word by word.
A shorter item is compared whole: from 7 words on one may be exchanged, and below that none.

A seed that many windows of the benchmark share, as a question stem does, would pair all of them with
every document that has it. Such a *crowded* seed leads on to finer masks instead, which ignore no more
words than may be exchanged. There a hit is an overlap, so one window per hash is enough.

Everything here is a built-in expression; no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bit_get,
    bit_or,
    broadcast,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from vitaweave.llm.corpus import Corpus, sanitize_text
from vitaweave.operators.skew import lookup_join
from vitaweave.session import stage

# The benchmark's seeds are broadcast only as a bitmap of at most 2 ** _SLOT_BITS words of 64 bits.
_SLOT_BITS = 20
# A seed is crowded if more windows than this have it in the same place.
HOT_SEED_THRESHOLD = 8


def _hashed_positions(mask: str) -> list[int]:
    return [at for at, sign in enumerate(mask) if sign == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and the masks that find it: ``#`` for a hashed word, ``-`` for an ignored one.

    An item shorter than ``window`` is compared whole. From ``short_window`` words on, one of them may be
    exchanged, which the lighter ``short_masks`` allow for. A still shorter item must occur unchanged.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###--#-###", "#-#-###--##")
    short_window: int = 7
    short_masks: tuple[str, ...] = ("##-##",)

    def __post_init__(self):
        if "-" in self.masks[0] or not all(
            mask[0] == mask[-1] == "#" for mask in (*self.masks, *self.short_masks)
        ):
            raise ValueError(
                "The first mask must have no gap, and no mask may start or end with one."
            )
        for width in range(1, self.window + 1):
            placed = [
                {offset + at for at in _hashed_positions(mask)}
                for mask, offset in self.placements(width)
            ]
            for changed in combinations(range(width), self.allowed(width)):
                if not any(words.isdisjoint(changed) for words in placed):
                    raise ValueError(
                        f"The masks would miss a window whose words {changed} were exchanged."
                    )

    def allowed(self, width: int) -> int:
        """How many words may be exchanged in a window of so many."""
        return (
            self.substitutions
            if width == self.window
            else min(self.substitutions, int(width >= self.short_window))
        )

    def placements(self, width: int) -> list[tuple[str, int]]:
        """The masks that find a window of so many words, each with its offsets."""
        if width == self.window:
            masks = self.masks
        elif width >= self.short_window:
            masks, width = self.short_masks, self.short_window
        else:
            masks = ("#" * width,)
        return [
            (mask, offset) for mask in masks for offset in range(width - len(mask) + 1)
        ]

    def fine_masks(self, width: int) -> list[int]:
        """Every choice of the words that may be exchanged in a window of so many, with a bit for each word."""
        choices = (
            chosen
            for size in range(self.allowed(width) + 1)
            for chosen in combinations(range(width), size)
        )
        return [sum(1 << at for at in chosen) for chosen in choices]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """``doc_id, start, end, item_id, substitutions`` for each window of a document that the benchmark holds.

    ``benchmark`` has ``item_id`` and ``text``; null and repeated items do no harm. Positions count
    words from 0, the end excluded. A window names the closest item, and of those the lowest.
    """
    corpus = Corpus(docs)
    found = (
        _verified_windows(corpus, benchmark, seeds)
        .groupBy("key", "start")
        .agg(F.min("match").alias("match"))
    )
    named = found.join(corpus.rows, "key")
    return named.select(
        "doc_id", "start", "match.end", "match.item_id", "match.substitutions"
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """``doc_id, contaminated, n_windows, item_id, substitutions, start, end, width`` for every document.

    The item is that of the closest of the document's :func:`overlaps`, the span reaches from the first
    to the last, and ``width`` counts the words of the widest, so a small one means that only short items
    were found. These are null for a clean document. Null and empty texts are clean, as is everything
    against an empty benchmark. See :mod:`vitaweave.llm.corpus` for other odd rows.
    """
    corpus = Corpus(docs)
    found = (
        _verified_windows(corpus, benchmark, seeds)
        .groupBy("key")
        .agg(
            count_distinct("start").alias("n_windows"),
            F.min("match").alias("match"),
            F.min("start").alias("start"),
            F.max("match.end").alias("end"),
            F.max(col("match.end") - col("start")).alias("width"),
        )
    )
    return corpus.rows.join(found, "key", "left").select(
        "doc_id",
        isnotnull("n_windows").alias("contaminated"),
        zeroifnull("n_windows").alias("n_windows"),
        "match.item_id",
        "match.substitutions",
        "start",
        "end",
        "width",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    least_words: int = 7,
) -> DataFrame:
    """The documents that overlap no benchmark item of ``least_words`` or more, with all their columns.

    A shorter item, such as "Yes.", is mostly a common phrase and would take much of the corpus with
    it. :func:`contamination` reports those too; pass 1 to drop their documents as well.
    """
    corpus = Corpus(docs)
    long_enough = benchmark.filter(F.size(_word_hashes(sanitize_text())) >= least_words)
    return corpus.without(
        _verified_windows(corpus, long_enough, seeds).select("key").distinct()
    )


def find_short_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """``item_id, n_words`` for the items that are found only unchanged or, having no words, not at all.

    Look through these before letting :func:`decontaminate` drop documents for them.
    """
    sizes = benchmark.select(
        "item_id", F.size(_word_hashes(sanitize_text())).alias("n_words")
    )
    return sizes.filter(col("n_words") < min(seeds.short_window, seeds.window))


def candidate_windows(
    corpus: Corpus, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """``key, start, found, window, item_id``: the words of a document beside a benchmark window that shares a seed.

    A seed of a document gives a bounded number of rows, however many windows have it.
    """
    test, crowded = _split_hot_seeds(stage(_test_seeds(benchmark, seeds)))
    masks, crowds = test.agg(
        sort_array(collect_set("mask")), count_if(isnull("window"))
    ).first()
    hits = lookup_join(
        _training_seeds(corpus.rows, test, masks or seeds.masks, seeds.window),
        test,
        "seed",
    )
    start = col("at") - col("offset")
    found = F.slice(
        "around", greatest(start - col("around_start"), lit(0)) + 1, col("width")
    )
    within = hits.filter((start >= 0) & (F.size(found) == col("width")))
    placed = within.select(
        "key", start.alias("start"), found.alias("found"), "window", "item_id"
    )
    if not crowds:
        return placed

    placed = stage(placed)
    by_seed = _with_fine_seeds(crowded, "window", seeds).groupBy("seed")
    fine = stage(
        by_seed.agg(F.min(struct("item_id", "window")).alias("lowest")).select(
            "seed", "lowest.*"
        )
    )
    undecided = _with_fine_seeds(
        placed.filter("window IS NULL").drop("window", "item_id").distinct(),
        "found",
        seeds,
    )
    refined = lookup_join(_prefilter_by_seed(undecided, fine), fine, "seed").drop(
        "seed"
    )
    return placed.filter("window IS NOT NULL").unionByName(refined)


def _verified_windows(
    corpus: Corpus, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """``key, start, match``; a window comes once for each seed that finds it."""
    width = F.size("window")
    differing = F.size(
        array_remove(
            zip_with("found", "window", lambda ours, theirs: ours == theirs), True
        )
    )
    allowed = get(
        lit([seeds.allowed(words) for words in range(seeds.window + 1)]), width
    )
    match = struct(
        differing.alias("substitutions"), "item_id", (col("start") + width).alias("end")
    )
    close = candidate_windows(corpus, benchmark, seeds).filter(differing <= allowed)
    return close.select("key", "start", match.alias("match"))


def _split_hot_seeds(test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The test seeds with each crowd as one row without a ``window``, and the crowds' distinct ``window, item_id``."""
    place = ["seed", "mask", "offset", "width"]
    crowds = (
        test.groupBy(*place)
        .count()
        .filter(col("count") > HOT_SEED_THRESHOLD)
        .drop("count")
    )
    thinned = lookup_join(test, crowds, place, "left_anti").unionByName(
        crowds, allowMissingColumns=True
    )
    return (
        stage(thinned),
        lookup_join(test, crowds, place, "left_semi")
        .select("window", "item_id")
        .distinct(),
    )


def _with_fine_seeds(rows: DataFrame, words: str, seeds: SpacedSeeds) -> DataFrame:
    """A row with a ``seed`` for each way to ignore up to as many of the ``words`` as may be exchanged."""
    gaps = [seeds.fine_masks(width) for width in range(seeds.window + 1)]
    gaps_by_width = from_json(lit(json.dumps(gaps)), "array<array<bigint>>")
    masked = transform(words, lambda word, at: when(bit_get("gaps", at) == 0, word))
    each = rows.withColumn("gaps", explode(get(gaps_by_width, F.size(words))))
    return each.withColumn("seed", xxhash64("gaps", masked)).drop("gaps")


def _test_seeds(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """``seed, mask, offset, width, window, item_id`` for each placement in each distinct window of the benchmark."""
    items = benchmark.select("item_id", _word_hashes(sanitize_text()).alias("words"))
    starts = items.select("*", explode(_window_starts(seeds.window)).alias("at"))
    windows = starts.groupBy(
        F.slice("words", col("at") + 1, seeds.window).alias("words")
    )
    widths = defaultdict(list)
    for width in range(1, seeds.window + 1):
        for placement in seeds.placements(width):
            widths[placement].append(width)
    placed = [
        when(
            F.size("words").isin(fitting),
            struct(
                _seed_hash(mask, lit(at)).alias("seed"),
                lit(mask).alias("mask"),
                lit(at).alias("offset"),
            ),
        )
        for (mask, at), fitting in widths.items()
    ]
    described = F.size("words").alias("width"), col("words").alias("window"), "item_id"
    distinct = windows.agg(F.min("item_id").alias("item_id"))
    return distinct.select(inline(array_compact(array(*placed))), *described)


def _training_seeds(
    rows: DataFrame, test: DataFrame, masks: Sequence[str], window: int
) -> DataFrame:
    """The documents' seeds that may be test seeds, each with the words around it."""
    words = rows.select("key", _word_hashes(col("text")).alias("words"))
    places = words.select(
        "*", explode(_window_starts(min(map(len, masks)))).alias("at")
    )
    hashed = places.select(
        "*",
        explode(array(*(_seed_hash(mask, col("at")) for mask in masks))).alias("seed"),
    )
    first = greatest(col("at") - window, lit(0))
    around = F.slice("words", first + 1, 2 * window)
    return _prefilter_by_seed(hashed, test).select(
        "key", "at", "seed", first.alias("around_start"), around.alias("around")
    )


def _prefilter_by_seed(rows: DataFrame, test: DataFrame) -> DataFrame:
    """The rows whose ``seed`` may be one of the test's. The rest never leave their task."""
    slot = shiftrightunsigned("seed", 64 - _SLOT_BITS).alias("slot")
    bit = expr("shiftleft(1L, CAST(seed & 63 AS INT))")
    bitmap = broadcast(test.groupBy(slot).agg(bit_or(bit).alias("bits")))
    return (
        rows.select("*", slot)
        .join(bitmap, "slot")
        .filter(col("bits").bitwiseAND(bit) != 0)
        .drop("slot", "bits")
    )


def _word_hashes(text: Column) -> Column:
    words = array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    return transform(words, lambda word: xxhash64(word))


def _window_starts(width: int) -> Column:
    """Where so many of the ``words`` start; just 0 if there are fewer."""
    return sequence(lit(0), greatest(F.size("words") - width, lit(0)))


def _seed_hash(mask: str, at: Column) -> Column:
    shape = sum(1 << step for step in _hashed_positions(mask))
    return xxhash64(
        lit(shape), *(get("words", at + step) for step in _hashed_positions(mask))
    )
