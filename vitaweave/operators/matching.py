"""Top-k shortlists: the best postings for each CV, the best CVs for each posting, and similar postings.

All searches are exact. Ties are broken in favour of the later posting or the later CV.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)

from vitaweave.functions.requirements import experience_factor
from vitaweave.operators import kernels
from vitaweave.operators.cells import CellBound
from vitaweave.operators.personal import (
    PERSONAL_SCREEN,
    POSTING_WEIGHTS,
    compare_pairs,
    personal_ceiling,
    personal_cosine,
    personal_pair_scorer,
    term_product,
)
from vitaweave.operators.ranking import top_per_group
from vitaweave.operators.screening import COSINE_SCREEN
from vitaweave.operators.search import TopKSearch, top_partners
from vitaweave.operators.skew import lookup_join
from vitaweave.session import materialize, materialize_all

SHORTLIST_LENGTH = 5
# Number of hash buckets in the inverted skill index.
SKILL_CELLS = 4_096

_postings_for_cvs = partial(
    top_partners, query_key="cv_id", item_order=["row_pos"], rank="match_rank"
)


def best_postings(
    models: DataFrame, postings: DataFrame, k: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return ``cv_id, match_rank, row_pos, score`` for the top ``k`` indexed postings under each CV's own model."""
    queries = models.drop("spellings")
    upper_bound = CellBound(POSTING_WEIGHTS, personal_ceiling)
    matches = _postings_for_cvs(
        queries,
        postings,
        personal_cosine,
        k,
        ceiling=upper_bound,
        screen=PERSONAL_SCREEN,
    )
    return matches.select("cv_id", "match_rank", "row_pos", "score")


def with_posting_details(
    matches: DataFrame, postings: DataFrame, *detail_cols: str
) -> DataFrame:
    """Join the given posting columns onto the matches, placing them before ``score``."""
    enriched = matches.join(postings.select("row_pos", *detail_cols), "row_pos")
    return enriched.select("cv_id", "match_rank", "row_pos", *detail_cols, "score")


def best_postings_for_experience(
    models: DataFrame,
    postings: DataFrame,
    years: DataFrame,
    requirements: DataFrame,
    k: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Like :func:`best_postings`, but weight each similarity by its experience factor before ranking.

    A large catalog is partitioned into cells by ``min_years``, and each cell's upper bound is scaled by the
    factor of its lowest requirement. This prunes senior cells that cannot reach a junior CV's top ``k``.
    """
    queries = models.drop("spellings").join(years, "cv_id", "left")
    items = postings.join(
        requirements.select("row_pos", "min_years").hint("merge"), "row_pos"
    )
    upper_bound = CellBound(
        POSTING_WEIGHTS,
        partial(_weight_by_experience, personal_ceiling),
        handicaps=("min_years",),
    )
    scorer = partial(_weight_by_experience, personal_cosine)
    return with_factors(
        _postings_for_cvs(
            queries, items, scorer, k, ceiling=upper_bound, screen=_EXPERIENCE_SCREEN
        )
    )


def with_factors(matches: DataFrame) -> DataFrame:
    """Decompose each weighted score into ``similarity`` and ``factor``. Requires ``years`` and ``min_years``."""
    factor = experience_factor(col("years"), col("min_years"))
    return matches.select(
        "cv_id",
        "match_rank",
        "row_pos",
        (col("score") / factor).alias("similarity"),
        factor.alias("factor"),
        "score",
    )


def _weight_by_experience(
    scorer: kernels.Scorer, cvs: pa.Table, jobs: pa.Table
) -> kernels.StripeScorer:
    similarity = scorer(cvs, jobs)
    cv_years = cvs["years"].to_numpy()[:, None] + 1
    required_years, years_index = np.unique(
        jobs["min_years"].cast(pa.float64()).to_numpy() + 1, return_inverse=True
    )
    # Null years become NaN, which fmin ignores, so the factor defaults to 1.
    factors = np.fmin(cv_years / required_years, 1.0)

    def score_stripe(rows: slice) -> np.ndarray:
        scores = similarity(rows)
        scores *= factors[rows].astype(scores.dtype).take(years_index, axis=1)
        return scores

    return score_stripe


def _experience_pair_scorer(
    jobs: pa.Table,
) -> Callable[[pa.Table], kernels.PairScoreFn]:
    make_similarity = personal_pair_scorer(jobs)
    required_years = jobs["min_years"].cast(pa.float64()).to_numpy() + 1

    def make_scorer(cvs: pa.Table) -> kernels.PairScoreFn:
        similarity = make_similarity(cvs)
        cv_years = cvs["years"].to_numpy() + 1
        return lambda rows, columns: similarity(rows, columns) * np.fmin(
            cv_years[rows] / required_years[columns], 1.0
        )

    return make_scorer


_EXPERIENCE_SCREEN = replace(
    PERSONAL_SCREEN,
    estimate=partial(_weight_by_experience, PERSONAL_SCREEN.estimate),
    pair_scorer=_experience_pair_scorer,
)


def explain_matches(
    matches: DataFrame, models: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return one row per match and shared vocabulary term, with the term's ``contribution`` to the score."""
    scored_pairs = compare_pairs(matches.select("cv_id", "row_pos"), models, postings)
    terms = scored_pairs.select(
        "cv_id", "row_pos", "lengths", explode_outer("shared").alias("shared")
    ).dropna()
    contribution = term_product(col("shared")) / col("lengths")
    term_cols = (f"shared.{name}" for name in ("term", "cv_count", "job_count", "idf"))
    return terms.select(
        "cv_id", "row_pos", *term_cols, contribution.alias("contribution")
    )


def nearest_postings(
    cvs: DataFrame, postings: DataFrame, k: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return ``cv_id, match_rank, row_pos, score`` for each CV's top ``k`` postings by cosine similarity.

    Both inputs must be packed unit vectors from the same model.
    """
    matches = _postings_for_cvs(cvs, postings, kernels.cosine, k, screen=COSINE_SCREEN)
    return matches.select("cv_id", "match_rank", "row_pos", "score")


def nearest_cvs(
    postings: DataFrame,
    key: str,
    cvs: DataFrame,
    k: int,
    rank: str,
    require_overlap: bool = False,
) -> DataFrame:
    """Return each posting's top ``k`` CVs by cosine similarity of packed unit vectors.

    If ``require_overlap`` is set, only CVs that share a term with the posting are considered.
    """
    scorer = _overlapping_cosine if require_overlap else kernels.cosine
    return top_partners(
        postings,
        cvs,
        scorer,
        k,
        query_key=key,
        item_order=["cv_id"],
        rank=rank,
        screen=COSINE_SCREEN,
    )


def job_key() -> Column:
    """Return a key shared by all postings of the same job. A posting with a null ``job_id`` gets a unique key."""
    return coalesce(col("job_id").cast("string"), concat(lit("row "), "row_pos"))


def similar_postings(
    vectors: DataFrame,
    postings: DataFrame,
    k: int = SHORTLIST_LENGTH,
    query_postings: DataFrame | None = None,
) -> DataFrame:
    """Return each posting's ``k`` most similar postings that share a term with it and belong to a different job.

    If ``query_postings`` is given, results are computed only for its ``row_pos`` values.
    """

    def cosine_excluding_same_job(
        left: pa.Table, right: pa.Table
    ) -> kernels.StripeScorer:
        similarity = _overlapping_cosine(left, right)
        left_jobs, right_jobs = kernels.factorize_columns(
            left["job"], right["similar_job"]
        )
        return lambda rows: kernels.mask_scores(
            similarity(rows), left_jobs[rows, None] == right_jobs
        )

    queries = materialize(
        vectors.join(postings.select("row_pos", job_key().alias("job")), "row_pos")
    )
    items = queries.withColumnsRenamed(
        {"row_pos": "similar_row_pos", "job": "similar_job"}
    )
    if query_postings is not None:
        queries = materialize(queries.join(query_postings, "row_pos", "left_semi"))
    matches = top_partners(
        queries,
        items,
        cosine_excluding_same_job,
        k,
        query_key="row_pos",
        item_order=["similar_row_pos"],
        rank="similar_rank",
    )
    return matches.select("row_pos", "similar_rank", "similar_row_pos", "score")


def best_postings_by_skills(
    cv_skills: DataFrame, required_skills: DataFrame, k: int = SHORTLIST_LENGTH
) -> DataFrame:
    """Return each CV's top ``k`` postings by coverage of their required skills, excluding zero coverage.

    Takes ``cv_id, skills`` and ``row_pos, required``. Ties go to the posting that requires more skills.

    Skill sets are deduplicated and matched through an inverted index with prefix filtering. A CV that fully
    covers a posting must have its rarest skill, so the first pass indexes postings by that skill only. CVs with
    fewer than ``k`` full matches fall back to an index on the rarer half of each posting's skills, then on all.
    """

    def skill_coverage(cvs: pa.Table, jobs: pa.Table) -> kernels.StripeScorer:
        cv_ones, job_ones = (
            np.ones(len(pc.list_flatten(table["terms"]))) for table in (cvs, jobs)
        )
        overlap = kernels.inner_products(cvs, cv_ones, jobs, job_ones)
        required_counts = jobs["required_count"].to_numpy()

        def score_stripe(rows: slice) -> np.ndarray:
            coverage = overlap(rows)
            coverage /= required_counts
            return _mask_non_positive(coverage)

        return score_stripe

    cvs = materialize(cv_skills.selectExpr("cv_id", "skills AS terms"))
    skill_sets = cvs.groupBy("terms").agg(F.min("cv_id").alias("asker"))
    queries, items = materialize_all(
        skill_sets.withColumn("cells", _skill_cells("terms")),
        _skills_by_rarity(required_skills, k),
    )
    search = TopKSearch(
        skill_coverage, k, "asker", ["required_count", "row_pos"], "match_rank"
    )
    results = []
    pending = queries
    for min_coverage in (1, 0.5, 0):
        max_missing = floor(col("required_count") * (1 - min_coverage)).cast("int")
        inverted_index = items.withColumn(
            "cell", explode(_skill_cells(F.slice("terms", 1, max_missing + 1)))
        )
        matches = materialize(
            search.ranked(search.contenders(pending, inverted_index).distinct())
        )
        resolved = (
            matches.filter((col("match_rank") == k) & (col("score") >= min_coverage))
            if min_coverage
            else matches
        )
        results.append(matches.join(resolved, "asker", "left_semi"))
        pending = materialize(pending.join(resolved, "asker", "left_anti"))
    cv_to_query = lookup_join(cvs, queries.drop("cells"), "terms")
    return lookup_join(
        cv_to_query, reduce(DataFrame.unionByName, results), "asker"
    ).selectExpr(
        "cv_id",
        "match_rank",
        "row_pos",
        "CAST(rint(score * required_count) AS INT) AS matched_count",
        "required_count",
        "score AS skill_share",
    )


def _skill_cells(skills: Column | str) -> Column:
    return array_distinct(
        transform(skills, lambda skill: pmod(F.hash(skill), lit(SKILL_CELLS)))
    )


def _skills_by_rarity(required_skills: DataFrame, k: int) -> DataFrame:
    """Return ``row_pos, terms, required_count`` for the latest ``k`` postings per skill set, rarest skill first."""
    latest = top_per_group(required_skills, ["required"], [desc("row_pos")], k, "copy")
    posting_skills = materialize(
        latest.select("row_pos", explode("required").alias("skill"))
    )
    sorted_skills = sort_array(collect_list(struct("count", "skill")))["skill"]
    with_counts = lookup_join(
        posting_skills, posting_skills.groupBy("skill").count(), "skill"
    )
    return with_counts.groupBy("row_pos").agg(
        sorted_skills.alias("terms"), count("*").cast("int").alias("required_count")
    )


def shortlist_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the old and new shortlists, labelling each CV's jobs as ``entered``, ``stayed`` or ``left``."""
    before = old.selectExpr("cv_id", "job_id", "match_rank AS old_rank")
    after = new.selectExpr(
        "cv_id", "job_id", "match_rank AS new_rank", "score AS new_score"
    )
    movement = (
        when(isnull("old_rank"), "entered")
        .when(isnull("new_rank"), "left")
        .otherwise("stayed")
    )
    return before.join(after, ["cv_id", "job_id"], "full").withColumn(
        "movement", movement
    )


def posting_exposure(
    postings: DataFrame, matches: DataFrame, applications: DataFrame
) -> DataFrame:
    """Count how often each posting is shortlisted, and how many of those CVs applied to its job."""
    applied = applications.select(
        "cv_id", "job_id", lit(True).alias("applied")
    ).distinct()
    shortlist_stats = (
        matches.join(applied, ["cv_id", "job_id"], "left")
        .groupBy("row_pos")
        .agg(
            count("*").alias("times_listed"),
            count_if(col("match_rank") == 1).alias("times_first"),
            avg("score").alias("mean_score"),
            count("applied").alias("listed_and_applied"),
        )
    )
    exposure = postings.select("row_pos", "job_id").join(
        shortlist_stats, "row_pos", "left"
    )
    return exposure.fillna(0, ["times_listed", "times_first", "listed_and_applied"])


def _mask_non_positive(scores: np.ndarray) -> np.ndarray:
    return kernels.mask_scores(scores, scores <= 0)


def _overlapping_cosine(left: pa.Table, right: pa.Table) -> kernels.StripeScorer:
    similarity = kernels.cosine(left, right)
    return lambda rows: _mask_non_positive(similarity(rows))
