"""Test the skew-handling and graph operators against plain Python reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.operators import (
    applications,
    assignment,
    ranking,
    reposts,
    skew,
    skill_graph,
)
from vitaweave.operators.components import connected_components
from vitaweave.session import session_settings


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for a, b in edges:
        merged = {roots[a], roots[b]}
        roots = {
            node: min(merged) if root in merged else root
            for node, root in roots.items()
        }
    return roots


def test_running_aggregates_span_range_partitions_of_skewed_group(
    frame, many_partitions
):
    rng = random.Random(0)
    rows = [(0 if n % 3 else n % 20, n, rng.randrange(1000)) for n in range(600)]
    value = col("value")
    result = ranking.with_running_aggregates(
        frame("key int, position int, value int", *rows),
        ["key"],
        [desc("position")],
        sums={"sum": value},
        maxima={"max": value},
        totals={"total": value},
    )
    expected = []
    for key, position, _ in rows:
        preceding = [v for k, p, v in rows if k == key and p > position]
        expected.append(
            (
                position,
                sum(preceding),
                max(preceding, default=None),
                sum(v for k, _, v in rows if k == key),
            )
        )
    assert collect_sorted_tuples(result, "position", "sum", "max", "total") == expected


def test_medians_are_exact_for_odd_and_even_counts(frame, many_partitions):
    rng = random.Random(1)
    groups = {
        key: [float(rng.randrange(40)) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 300, 301])
    }
    df = frame(
        "key int, value double",
        *((key, value) for key, values in groups.items() for value in values),
    )
    expected = [
        (key, len(v), pytest.approx(statistics.mean(v)), statistics.median(v))
        for key, v in groups.items()
    ]
    assert (
        collect_sorted_tuples(ranking.mean_and_median(df, ["key"], "value")) == expected
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(frame, many_partitions):
    fact_df = frame(
        "key long, other long",
        *((n if n % 3 else -1, n) for n in range(600)),
        (None, 600),
    )
    dim_df = frame("key long, name string", (-1, "hot"), (1, "cold"), (9999, "unused"))
    salt_counts = skew.hot_keys(fact_df, "key", rows_per_salt=10)
    joined = skew.salted_join(
        fact_df, dim_df, "key", salt_counts, spread_by="other"
    ).withColumn("task", spark_partition_id())
    assert salt_counts == {-1: 20}
    assert collect_sorted_tuples(joined, "other", "name") == collect_sorted_tuples(
        fact_df.join(dim_df, "key"), "other", "name"
    )
    assert max(Counter(collect_sorted_tuples(joined, "task")).values()) < 100


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, many_partitions):
    aqe_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id < 15000, 0, id) AS key", "id"
    )
    joined = skew.lookup_join(df, df.groupBy("key").count(), "key")
    with session_settings(
        spark,
        {f"spark.sql.adaptive.{name}": value for name, value in aqe_settings.items()},
    ):
        assert len(joined.collect()) == 30_000
    assert "skew=true" in physical_plan(joined)


def test_connected_components_handles_long_chain_star_and_cycles(frame):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((450, n) for n in range(400, 500)),
        (600, 600),
        (701, 700),
        (700, 701),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_tuples(connected_components(frame("a long, b long", *edges)))
        == expected
    )


@pytest.mark.parametrize("block_rows", [8, 2048])
def test_repost_groups_match_brute_force(frame, block_rows):
    rng = random.Random(3)
    vectors = []
    for _ in range(150):
        counts = Counter(rng.choices(range(1, 13), k=rng.randrange(1, 7)))
        vectors.append(
            {
                term: counts[term] / math.hypot(*counts.values())
                for term in sorted(counts)
            }
        )
    posting_keys = [
        (
            rng.choice([None, rng.randrange(300)]),
            rng.choice(["Big", "Big", "big", None]),
        )
        for _ in vectors
    ]

    def is_repost(a, b):
        same_job, same_company = (
            x is not None and x == y for x, y in zip(posting_keys[a], posting_keys[b])
        )
        cosine = sum(
            weight * vectors[b].get(term, 0) for term, weight in vectors[a].items()
        )
        return same_job or (same_company and round(cosine, 9) >= 0.9)

    roots = reference_connected_components(
        range(150), [pair for pair in combinations(range(150), 2) if is_repost(*pair)]
    )
    postings = frame(
        "row_pos long, job_id long, company_name string",
        *((n, *keys) for n, keys in enumerate(posting_keys)),
    )
    vector_rows = [
        (n, list(vector), list(vector.values())) for n, vector in enumerate(vectors)
    ]
    groups = reposts.repost_groups(
        postings,
        frame("row_pos long, terms array<int>, weights array<double>", *vector_rows),
        block_rows=block_rows,
    )
    assert collect_sorted_tuples(groups, "row_pos", "group_row_pos") == sorted(
        roots.items()
    )


def test_candidate_pair_fraction_decreases_with_company_size(frame):
    def candidate_pair_fraction(size: int) -> float:
        sampled_terms = (
            sorted(random.Random(n).sample(range(1, 101), 9)) for n in range(size)
        )
        rows = ((n, "Big", terms, [1 / 3] * 9) for n, terms in enumerate(sampled_terms))
        vectors_df = frame(
            "row_pos long, company_name string, terms array<int>, weights array<double>",
            *rows,
        )
        return (
            reposts.candidate_buckets(vectors_df, 0.9, 100)
            .agg(F.sum(col("size") - 1))
            .first()[0]
            / size**2
        )

    assert candidate_pair_fraction(5000) * 5 < candidate_pair_fraction(400) < 0.2


def test_centrality_matches_closed_form_pagerank(frame):
    raw_skills = ["a;b;c", "a;b", "a;b;A", "c;d", "x;y", "y;z", "alone", "apart", None]
    skill_sets = [set(value.lower().split(";")) for value in raw_skills if value]
    skills = sorted(set().union(*skill_sets))
    adjacency = np.zeros((len(skills), len(skills)))
    for skill_set in skill_sets:
        for src, dst in permutations(skill_set, 2):
            adjacency[skills.index(src), skills.index(dst)] += 1
    transition = np.array(
        [
            row / row.sum() if row.any() else np.full(len(skills), 1 / len(skills))
            for row in adjacency
        ]
    )
    ranks = np.linalg.solve(
        np.eye(len(skills)) - 0.85 * transition.T,
        np.full(len(skills), 0.15 / len(skills)),
    )

    result = skill_graph.centrality(frame("required_skills string", *zip(raw_skills)))
    expected = zip(
        skills,
        np.count_nonzero(adjacency, axis=1),
        (pytest.approx(rank, rel=1e-7) for rank in ranks),
    )
    assert collect_sorted_tuples(result) == list(expected)


def test_stable_assignment_matches_sequential_greedy(frame):
    rng = random.Random(4)
    pairs = {
        (rng.randrange(40), rng.choice([0, rng.randrange(12)])): rng.randrange(6) / 5
        for _ in range(200)
    }
    expected, assigned_counts = {}, Counter()
    for (cv_id, job_id), score in sorted(
        pairs.items(), key=lambda item: (item[1], item[0]), reverse=True
    ):
        if score > 0 and cv_id not in expected and assigned_counts[job_id] < 2:
            assigned_counts[job_id] += 1
            expected[cv_id] = (cv_id, job_id, assigned_counts[job_id], score)
    scores = frame(
        "cv_id long, job_id long, score double",
        *((*pair, score) for pair, score in pairs.items()),
    )
    assert collect_sorted_tuples(
        assignment.stable_assignment(scores, places=2)
    ) == sorted(expected.values())


def test_quantiles_are_observed_scores_within_rank_tolerance(frame):
    scores = {
        1: [0.5],
        2: [0.0, 0.0, 0.9],
        3: sorted(random.Random(5).sample(range(100_000), 30_000)),
    }
    df = frame(
        "job_id long, score double",
        *((job, float(s)) for job, values in scores.items() for s in values),
    )
    for job_id, applicant_count, *quantiles in collect_sorted_tuples(
        applications.score_quantiles(df.repartition(5))
    ):
        assert applicant_count == len(scores[job_id]) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                abs(scores[job_id].index(quantile) + 1 - probability * applicant_count)
                <= 0.01 * applicant_count + 1
            )


def test_auc_counts_ties_as_half_and_requires_both_classes(frame):
    rows = [
        (True, 0.9, 1.0),
        (True, 0.5, 1.0),
        (False, 0.5 + 1e-12, None),
        (False, 0.1, None),
        (None, 1.0, 1.0),
    ]
    labeled_df = frame("shortlisted boolean, a double, b double, c double", *rows)
    result = applications.auc_by_measure(labeled_df, ["a", "b", "c"])
    assert collect_sorted_tuples(result) == [
        ("a", 2, 2, 0.875),
        ("b", 2, 0, None),
        ("c", 0, 0, None),
    ]
