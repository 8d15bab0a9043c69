"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from vitaweave.operators.skew import lookup_join
from vitaweave.session import stage, staging

# An extra hop costs one join, which is much cheaper than an extra iteration.
_HOPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for edges ``a, b``, where the root is the smallest node in the component.

    Roots are not returned as nodes. Large-star and small-star steps alternate (Kiveris et al., 2014),
    so a long chain takes a logarithmic number of iterations, and a high-degree node's neighbours are
    only ever aggregated with ``min``. Only the final result is retained in the shared folder.
    """
    with staging(edges.sparkSession) as spill:
        links = spill(
            edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
            .filter("high != low")
            .distinct()
        )
        while not _is_star_forest(links):
            links = spill(_large_star(spill(_small_star(links))))
        return stage(links.selectExpr("high AS node", "low AS root"))


def _lowest_neighbours(links: DataFrame, key_alias: str) -> DataFrame:
    return links.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, repeating for ``_HOPS`` hops."""
    min_neighbours = _lowest_neighbours(links, "low")
    for _ in range(_HOPS):
        links = lookup_join(links, min_neighbours, "low", "left").select(
            "high", coalesce("lowest", "low").alias("low")
        )
    return links.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(links, _lowest_neighbours(links, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    not_converged = F.max("has_lower") & (count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .count()
    )
