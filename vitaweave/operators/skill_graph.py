"""Skill co-occurrence in postings: frequent itemsets and PageRank centrality."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    product,
    try_divide,
    when,
    zeroifnull,
)

from vitaweave.functions.skills import skill_set
from vitaweave.operators.skew import lookup_join
from vitaweave.session import materialize

# Up to this many skills, each iteration broadcasts the ranks (24 bytes of data per skill).
MAX_BROADCAST_SKILLS = 1_000_000
_STEPS_PER_CHECKPOINT = 6


def _build_baskets(postings: DataFrame) -> DataFrame:
    """Return each distinct non-empty skill set with the number of ``postings`` that have it."""
    basket_counts = postings.groupBy(skill_set("required_skills").alias("basket")).agg(
        count("*").alias("postings")
    )
    return materialize(basket_counts).filter("size(basket) > 0")


def find_frequent_itemsets(
    postings: DataFrame,
    max_size: int = 4,
    min_postings: int = 3,
    inverse_min_support: int = 200,
) -> DataFrame:
    """Return ``skills, postings, support, lift`` for the frequent itemsets of two to ``max_size`` skills.

    An itemset is frequent if it occurs in at least ``min_postings`` baskets and has a support of at
    least ``1 / inverse_min_support``. Uses Apriori (Agrawal and Srikant, 1994), which extends only
    frequent itemsets, one skill at a time. FP-growth is not used because it can't limit the itemset
    size and would enumerate every subset of a long, heavily duplicated basket.
    """
    baskets = _build_baskets(postings)
    basket_count = baskets.agg(F.sum("postings")).first()[0] or 0
    min_count = max(min_postings, math.ceil(basket_count / inverse_min_support))

    candidates = baskets.selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS skills", "basket AS rest", "postings"
    )
    frequent_by_size = []
    for _ in range(max_size):
        candidates = candidates.select(
            "*", posexplode("rest").alias("at", "skill")
        ).selectExpr(
            "array_append(skills, skill) AS skills",
            "slice(rest, at + 2, size(rest)) AS rest",
            "postings",
        )
        itemset_counts = candidates.groupBy("skills").agg(
            F.sum("postings").alias("postings")
        )
        frequent_by_size.append(
            materialize(itemset_counts.filter(col("postings") >= min_count))
        )
        candidates = candidates.join(frequent_by_size[-1], "skills", "left_semi")
        # Prune skills that are in no frequent itemset of this size, as they can't be in a larger one.
        # Few skills remain: at most ``inverse_min_support`` times the mean basket size.
        frequent_skills = (
            frequent_by_size[-1]
            .select(explode("skills").alias("skill"))
            .agg(collect_set("skill"))
            .scalar()
        )
        candidates = candidates.withColumn(
            "rest", array_intersect("rest", frequent_skills)
        )

    skill_support = frequent_by_size[0].select(
        col("skills")[0].alias("skill"), (col("postings") / basket_count).alias("alone")
    )
    itemset_skills = (
        reduce(DataFrame.unionByName, frequent_by_size[1:])
        .withColumn("skill", explode("skills"))
        .join(skill_support, "skill")
    )
    support = col("postings") / basket_count
    expected_support = product("alone")
    return itemset_skills.groupBy("skills", "postings").agg(
        support.alias("support"), (support / expected_support).alias("lift")
    )


def _build_cooccurrence_edges(baskets: DataFrame) -> DataFrame:
    """Return ``skill, other, weight`` edges in both directions, plus a zero-weight self-loop per skill."""
    basket_skills = baskets.select(
        "basket", "postings", explode("basket").alias("skill")
    )
    skill_pairs = basket_skills.select(
        "skill", "postings", explode("basket").alias("other")
    )
    weight = F.sum(when(col("skill") != col("other"), col("postings")).otherwise(0))
    return skill_pairs.groupBy("skill", "other").agg(weight.alias("weight"))


def centrality(
    postings: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``skill, neighbours, centrality``: PageRank over the skill co-occurrence graph.

    The graph is undirected, so the transition matrix has real eigenvalues and Chebyshev acceleration
    applies (Golub and Varga, 1961). It needs under a third of the plain power method's iterations,
    and their number is known in advance. Each iteration is one join and one pre-aggregated sum.
    """
    edges = materialize(_build_cooccurrence_edges(_build_baskets(postings)))
    degrees = edges.groupBy("skill").agg(
        F.sum("weight").alias("strength"), (count("*") - 1).alias("neighbours")
    )
    nodes = materialize(degrees.withColumn("node", monotonically_increasing_id()))
    node_count, isolated_count = nodes.agg(
        count("*"), count_if(col("neighbours") == 0)
    ).first()
    # The rank redistributed from isolated (dangling) nodes is constant, so it is included in the teleport term.
    teleport = (
        (1 - damping) / (node_count - damping * isolated_count) if node_count else 0.0
    )
    transition_weight = damping * zeroifnull(try_divide("weight", "strength"))
    indexed_edges = edges.join(nodes, "skill").join(
        nodes.selectExpr("skill AS other", "node AS target"), "other"
    )
    links = materialize(
        indexed_edges.select("node", "target", transition_weight.alias("share"))
    )

    def join_ranks(ranks: DataFrame) -> DataFrame:
        if node_count <= MAX_BROADCAST_SKILLS:
            return links.join(broadcast(ranks), "node")
        return lookup_join(links, ranks, "node")

    initial_rank = lit(1 / max(node_count, 1))
    ranks = nodes.select(
        "node", initial_rank.alias("rank"), initial_rank.alias("earlier")
    )
    propagated_rank = teleport + F.sum(col("share") * col("rank"))
    current_rank, previous_rank = (
        F.sum(when(expr("node = target"), col(name))) for name in ("rank", "earlier")
    )
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    omega = 1.0
    for step in range(
        1, math.ceil(math.log(tolerance) / math.log(convergence_rate)) + 1
    ):
        ranks = (
            join_ranks(ranks)
            .groupBy(col("target").alias("node"))
            .agg(
                (omega * propagated_rank + (1 - omega) * previous_rank).alias("rank"),
                current_rank.alias("earlier"),
            )
        )
        omega = 1 / (1 - damping**2 * (0.5 if step == 1 else omega / 4))
        if step % _STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    return nodes.join(ranks, "node").selectExpr(
        "skill", "neighbours", "rank AS centrality"
    )
