"""Robust per-language perplexity bounds that tolerate nearly half of the documents being outliers."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    greatest,
    lit,
    sqrt,
    when,
)

from vitaweave.session import stage

# Histogram bins per unit of log perplexity. This keeps each language's histogram to a few thousand rows.
QUANTIZATION_STEPS = 1000
# Inliers lie within this many half-widths of the midpoint of the shortest half (see PerplexityBands).
INLIER_RANGE_FACTOR = 4


@dataclass(frozen=True)
class PerplexityBands:
    """Limits on how far a document's log perplexity may deviate from the median of its language's inliers.

    Inliers lie around the shortest half, the shortest interval containing over half of the documents
    (Rousseeuw, 1984), so low-quality documents cannot widen the band while they are a minority. The band
    extends ``spreads`` times the spread on each side of the median. The spread is the distance from the
    median to the upper quartile, with a minimum of ``least_spread``. Means over fewer words have higher
    variance, so for documents shorter than ``steady_words`` the band widens like a standard error.

    If most of a language's documents are low quality, set its minimum and maximum perplexity in ``given``.
    """

    spreads: float = 5.0
    least_spread: float = 0.06
    steady_words: int = 200
    given: Mapping[str | None, tuple[float, float]] = field(default_factory=dict)


def language_key(lang: Column) -> Column:
    """Build a non-null string join key, so that documents with a null language still match in joins."""
    return coalesce(concat(lit("="), lang.cast("string")), lit(""))


def with_bands(
    perplexity_df: DataFrame, fit_condition: Column, bands: PerplexityBands
) -> DataFrame:
    """Add the log10 bounds ``lowest`` and ``highest`` to materialized rows of ``language, n_words, log_perplexity``.

    Bounds are estimated from all rows matching ``fit_condition``. A language with no matching rows gets
    null bounds unless it has an override in ``bands.given``.
    """
    bin_col = floor(col("log_perplexity") * QUANTIZATION_STEPS).alias("step")
    histograms = (
        perplexity_df.filter(fit_condition)
        .groupBy("language", bin_col)
        .count()
        .groupBy("language")
    )
    quantiles_df = stage(
        histograms.applyInArrow(
            _inlier_quantiles, "language string, median double, quartile double"
        )
    )
    spread = greatest(col("quartile") - col("median"), lit(bands.least_spread))
    margin = (
        bands.spreads
        * spread
        * sqrt(greatest(bands.steady_words / (col("n_words") + 1), lit(1.0)))
    )
    bounds = {"lowest": col("median") - margin, "highest": col("median") + margin}
    for lang, perplexities in bands.given.items():
        for name, perplexity in zip(bounds, perplexities):
            log_bound = math.log10(perplexity) if perplexity else -math.inf
            bounds[name] = when(
                col("language") == language_key(lit(lang)), log_bound
            ).otherwise(bounds[name])
    return perplexity_df.join(quantiles_df, "language", "left").withColumns(bounds)


def _inlier_quantiles(histogram: pa.Table) -> pa.Table:
    """Return the median and upper quartile of the inliers. Ties for the shortest half go to the lowest interval."""
    bins, counts = (
        histogram.sort_by("step")[name].to_numpy() for name in ("step", "count")
    )
    cum_counts = counts.cumsum()
    end_indices = np.searchsorted(
        cum_counts, cum_counts - counts + cum_counts[-1] // 2 + 1
    )
    lows = bins[end_indices < len(bins)]
    highs = bins[end_indices[end_indices < len(bins)]]
    low, high = (endpoints[np.argmin(highs - lows)] for endpoints in (lows, highs))
    cum_counts = (
        counts * (np.abs(2 * bins - low - high) <= INLIER_RANGE_FACTOR * (high - low))
    ).cumsum()
    median, quartile = (
        bins[np.searchsorted(cum_counts, [cum_counts[-1] / 2, cum_counts[-1] * 3 / 4])]
        / QUANTIZATION_STEPS
    )
    return pa.table(
        {
            "language": histogram["language"][:1],
            "median": [median],
            "quartile": [quartile],
        }
    )
