"""Tests that matching agrees with a brute-force TF-IDF refit, regardless of tile size."""

from __future__ import annotations

import logging
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.rows import physical_plan, collect_sorted_tuples, make_cv_file_row
from vitaweave.jobs.matching import match_cvs
from vitaweave.operators import kernels, matching, personal, search
from vitaweave.operators.personal import PostingIndex, compare_pairs
from vitaweave.session import materialize


def refit_scores(postings: list[str], cv: str, vocab_size: int) -> list[float]:
    """Return the CV's cosine similarity to each posting, fitting TF-IDF from scratch on the postings plus that CV."""
    corpus = [Counter(document.split()) for document in [*postings, cv]]
    totals = sum(corpus, Counter())
    vocabulary = sorted(totals, key=lambda term: (-totals[term], term))[:vocab_size]
    idfs = [
        math.log(
            (1 + len(corpus)) / (1 + sum(term in term_counts for term_counts in corpus))
        )
        + 1
        for term in vocabulary
    ]
    *job_vectors, cv_vector = (
        [term_counts[term] * idf for term, idf in zip(vocabulary, idfs)]
        for term_counts in corpus
    )
    return [
        math.sumprod(job_vector, cv_vector)
        / (math.hypot(*job_vector) * math.hypot(*cv_vector) or 1)
        for job_vector in job_vectors
    ]


def best(scores: dict[int, float], k: int) -> list[int]:
    return sorted(
        scores, key=lambda item: (round(scores[item], 9), item), reverse=True
    )[:k]


def random_texts(
    rng: random.Random, count: int, num_terms: int, length_limit: int
) -> list[str]:
    words = [f"t{n}" for n in range(num_terms)]
    weights = [1 / (n + 3) for n in range(num_terms)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(length_limit)))
        for _ in range(count)
    ]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", (4, 16))


@pytest.mark.parametrize(
    ("size", "terms", "longest"),
    [(1, 5, 6), (8, 30, 25), (200, 12, 9), (400, 900, 300)],
)
def test_shortlists_match_per_cv_tfidf_refit(frame, small_tiles, size, terms, longest):
    rng = random.Random(size)
    texts = random_texts(rng, 24, terms, longest) + ["", "t1 t2"] * 6
    cvs = random_texts(rng, 20, terms + 9, 4 * longest) + ["", "unknown " * 99, "t1 t2"]
    postings = frame(
        "job_postings",
        *({"row_pos": row_pos, "title": text} for row_pos, text in enumerate(texts)),
    )
    index = PostingIndex.build(postings, frame("entry string"), size)
    models = materialize(index.fit(frame("cv_id long, text string", *enumerate(cvs))))

    expected_scores = [dict(enumerate(refit_scores(texts, cv, size))) for cv in cvs]
    expected = [
        (cv_id, rank, row_pos, pytest.approx(scores[row_pos]))
        for cv_id, scores in enumerate(expected_scores)
        for rank, row_pos in enumerate(best(scores, 5), 1)
    ]
    assert (
        collect_sorted_tuples(matching.best_postings(models, index.vectors)) == expected
    )

    pairs = [
        (cv_id, row_pos) for cv_id in range(len(cvs)) for row_pos in range(len(texts))
    ]
    pair_scores = compare_pairs(
        frame("cv_id long, row_pos long", *pairs), models, index.vectors
    )
    assert collect_sorted_tuples(pair_scores, "cv_id", "row_pos", "score") == [
        (c, r, pytest.approx(expected_scores[c][r])) for c, r in pairs
    ]


def test_long_cv_vocabulary_includes_term_too_rare_to_broadcast(frame, monkeypatch):
    monkeypatch.setattr(personal, "BROADCAST_TERMS", 1)
    postings = frame(
        "job_postings",
        {"row_pos": 0, "title": "zz " * 10},
        {"row_pos": 1, "title": "aa " * 4},
    )
    index = PostingIndex.build(postings, frame("entry string"), size=1)
    cvs = frame(
        "cv_id long, text string",
        *((n, " ".join(["aa"] * n)) for n in (5, 6)),
        (7, "zz"),
    )
    vocabularies = collect_sorted_tuples(
        index.vocabularies(index.fit(cvs)), "cv_id", "term", "cv_count"
    )
    assert vocabularies == [(5, "zz", 0), (6, "aa", 6), (7, "zz", 1)]


@pytest.mark.parametrize("collapse_from", [0, 10**9])
def test_search_is_exact_with_duplicates_and_negative_weights(
    frame, small_tiles, monkeypatch, collapse_from
):
    monkeypatch.setattr(search, "PAIRS_WORTH_COLLAPSING", collapse_from)
    rng = random.Random(1)

    def random_unit_vector():
        weights = {
            term: rng.gauss(0, 1)
            for term in sorted(rng.sample(range(1, 9), rng.randrange(4)))
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def make_vector_df(key_col, vectors):
        rows = (
            (i, list(vector), list(vector.values())) for i, vector in enumerate(vectors)
        )
        return frame(f"{key_col} long, terms array<int>, weights array<double>", *rows)

    cvs, postings = (
        [random_unit_vector() for _ in range(25)] + [{2: 1.0}] * 15 for _ in range(2)
    )
    result = matching.nearest_postings(
        make_vector_df("cv_id", cvs), make_vector_df("row_pos", postings), k=7
    )
    expected_scores = [
        {
            row_pos: sum(w * job.get(t, 0) for t, w in cv.items())
            for row_pos, job in enumerate(postings)
        }
        for cv in cvs
    ]
    expected = [
        (cv_id, rank, row_pos)
        for cv_id, scores in enumerate(expected_scores)
        for rank, row_pos in enumerate(best(scores, 7), 1)
    ]
    assert collect_sorted_tuples(result, "cv_id", "match_rank", "row_pos") == expected


@pytest.fixture
def scored_pairs(caplog):
    """Return a function that counts the pairs scored so far in the test, based on the search logs."""
    caplog.set_level(logging.INFO, search.__name__)
    return lambda: sum(
        record.args[0] for record in caplog.records if record.name == search.__name__
    )


def test_search_prunes_pairs_with_disjoint_vocabularies(
    frame, small_tiles, scored_pairs, monkeypatch
):
    monkeypatch.setattr(search, "PAIRS_WORTH_COLLAPSING", 0)
    rng = random.Random(2)

    def make_clustered_texts(count: int) -> list[str]:
        return [
            f"t0 {text}".replace("t", f"t{n % 8}x")
            for n, text in enumerate(random_texts(rng, count, 12, 20))
        ]

    texts = [*make_clustered_texts(256), ""]
    cvs = [*make_clustered_texts(40), "", "t1x3 t2x3"]
    postings = frame(
        "job_postings",
        *({"row_pos": row_pos, "title": text} for row_pos, text in enumerate(texts)),
    )
    index = PostingIndex.build(postings, frame("entry string"), size=80)
    models = materialize(index.fit(frame("cv_id long, text string", *enumerate(cvs))))
    result = matching.best_postings(models, index.vectors)
    shortlists = (best(dict(enumerate(refit_scores(texts, cv, 80))), 5) for cv in cvs)
    expected = [
        (cv_id, rank, row_pos)
        for cv_id, shortlist in enumerate(shortlists)
        for rank, row_pos in enumerate(shortlist, 1)
    ]
    assert collect_sorted_tuples(result, "cv_id", "match_rank", "row_pos") == expected
    assert scored_pairs() < 0.4 * len(texts) * len(cvs)


@pytest.fixture
def sides(frame, small_tiles, monkeypatch):
    """Return a factory that builds CV models and posting vectors from texts, and force the large-input search path."""
    monkeypatch.setattr(search, "PAIRS_WORTH_COLLAPSING", 0)

    def build(cvs: list[str], texts: list[str], vocab_size: int):
        postings = frame(
            "job_postings",
            *(
                {"row_pos": row_pos, "title": text}
                for row_pos, text in enumerate(texts)
            ),
        )
        index = PostingIndex.build(postings, frame("entry string"), vocab_size)
        return (
            materialize(index.fit(frame("cv_id long, text string", *enumerate(cvs)))),
            index.vectors,
        )

    return build


def test_search_prunes_cells_by_weight_when_all_terms_are_shared(sides, scored_pairs):
    rng = random.Random(4)

    def make_skewed_text(dominant_term: int) -> str:
        return "".join(
            f"t{term} " * rng.randint(*(20, 40) if term == dominant_term else (1, 2))
            for term in range(8)
        )

    texts = [make_skewed_text(n % 8) for n in range(256)]
    cvs = [make_skewed_text(n % 8) for n in range(24)]
    result = matching.best_postings(*sides(cvs, texts, 8))
    expected = [
        row_pos
        for cv in cvs
        for row_pos in best(dict(enumerate(refit_scores(texts, cv, 8))), 5)
    ]
    assert [row[2] for row in collect_sorted_tuples(result)] == expected
    assert scored_pairs() < 0.3 * len(texts) * len(cvs)


def test_search_prunes_senior_cells_for_junior_cvs_without_losing_matches(
    frame, sides, scored_pairs
):
    rng = random.Random(5)
    texts, cvs = (
        [f"t0 t1 {text}" for text in random_texts(rng, count, 14, 30)]
        for count in (192, 20)
    )
    required_years = [
        [0, None, 1, 8, 9, 10, 12, 15][row_pos % 8] for row_pos in range(len(texts))
    ]
    models, vectors = sides(cvs, texts, 10)
    requirements = frame("row_pos long, min_years int", *enumerate(required_years))
    scored_fractions = []
    for years in (0.0, None):
        cv_years = frame(
            "cv_id long, years double", *((cv_id, years) for cv_id in range(len(cvs)))
        )
        result = matching.best_postings_for_experience(
            models, vectors, cv_years, requirements
        )
        factors = [
            1 if None in (years, min_years) else min(1, (years + 1) / (min_years + 1))
            for min_years in required_years
        ]
        scores = (
            dict(enumerate(np.multiply(refit_scores(texts, cv, 10), factors)))
            for cv in cvs
        )
        assert [row[2] for row in collect_sorted_tuples(result)] == [
            row_pos for cv_scores in scores for row_pos in best(cv_scores, 5)
        ]
        scored_fractions.append(
            scored_pairs() / len(texts) / len(cvs) - sum(scored_fractions)
        )
    assert scored_fractions[0] < 0.55 and scored_fractions[1] > 0.9


def test_scores_do_not_exceed_cell_upper_bound(sides):
    rng = random.Random(6)
    models, vectors = sides(
        random_texts(rng, 100, 16, 200), random_texts(rng, 60, 14, 9), 6
    )
    cvs = models.toArrow()
    postings = vectors.selectExpr(
        "*", f"{personal.POSTING_WEIGHTS} AS weights"
    ).toArrow()
    scores = personal.personal_cosine(cvs, postings)(slice(0, 100))
    max_weights = (
        kernels.dense_rows(postings["terms"], postings["weights"], 14)
        .reshape(20, 3, 14)
        .max(axis=1)
    )
    terms = [np.flatnonzero(cell).astype(np.int32) + 1 for cell in max_weights]
    cells = pa.table(
        {"terms": terms, "weights": [cell[cell > 0] for cell in max_weights]}
    )
    upper_bounds = personal.personal_ceiling(cvs, cells)(slice(0, 100))
    assert (upper_bounds >= scores.reshape(100, 20, 3).max(axis=2) - 1e-12).all()


def test_term_ids_follow_frequency_rank_and_search_excludes_string_columns(
    frame, monkeypatch
):
    postings = frame(
        "job_postings",
        {"row_pos": 0, "title": "zz zz zz bb aa"},
        {"row_pos": 1},
        (2, None, "cc cc"),
    )
    for broadcast_terms in (1, 100):
        monkeypatch.setattr(personal, "BROADCAST_TERMS", broadcast_terms)
        index = PostingIndex.build(postings, frame("entry string"))
        assert collect_sorted_tuples(index.vectors.drop("base_square")) == [
            (0, [1, 3, 4], [3, 1, 1]),
            (1, [], []),
            (2, [2], [2]),
        ]
    models = materialize(index.fit(frame("cv_id long, text string", (1, "aa new"))))
    assert [
        name
        for df in (models, index.vectors)
        for name, dtype in df.dtypes
        if "string" in dtype
    ] == ["spellings"]
    plan = physical_plan(matching.best_postings(models, index.vectors)).splitlines()
    assert all("Scan" in line for line in plan if "spellings" in line)


def test_skill_index_prunes_pairs_and_ranks_postings_by_coverage(frame, scored_pairs):
    rng = random.Random(3)
    required_skills, cv_skills = (
        [sorted(set(text.split())) for text in random_texts(rng, 900, 60, length_limit)]
        for length_limit in (5, 12)
    )
    result = matching.best_postings_by_skills(
        frame("cv_id long, skills array<string>", *enumerate(cv_skills)),
        frame("row_pos long, required array<string>", *enumerate(required_skills)),
    )
    expected = []
    for cv_id, skills in enumerate(map(set, cv_skills)):
        matches = [
            (n / len(job_skills), n, row_pos)
            for row_pos, job_skills in enumerate(required_skills)
            if (n := len(skills.intersection(job_skills)))
        ]
        expected += [
            (cv_id, rank, *match)
            for rank, match in enumerate(sorted(matches, reverse=True)[:5], 1)
        ]
    assert (
        collect_sorted_tuples(
            result, "cv_id", "match_rank", "skill_share", "matched_count", "row_pos"
        )
        == expected
    )
    assert {share < 0.5 for _, _, share, _, _ in expected} == {
        True,
        False,
    } and scored_pairs() < 900 * 900 / 10


@pytest.mark.parametrize(
    ("width", "k"), [(1, 5), (64, 64), (700, 1), (700, 5), (700, 200)]
)
def test_top_k_pairs_handles_many_ties(width, k):
    scores = np.random.default_rng(k).choice(
        [kernels.EXCLUDED_SCORE, -0.5, 0, 0.3, 0.3 + 1e-12], (130, width)
    )
    scores[::3, ::97] = 0.9
    left = pa.table({"n": range(130)})
    right = pa.table({"n": range(width)})
    rows, columns, _ = kernels.top_k_pairs(
        left, right, lambda *_: lambda row_slice: scores[row_slice].copy(), k
    )
    valid_scores = [
        {col: score for col, score in enumerate(row) if score != kernels.EXCLUDED_SCORE}
        for row in scores
    ]
    assert sorted(zip(rows, columns)) == sorted(
        (row, col)
        for row, row_scores in enumerate(valid_scores)
        for col in best(row_scores, k)
    )


POSTINGS = [
    {"row_pos": 0, "job_id": 7, "title": "python sql"},
    {"row_pos": 1, "job_id": 7, "title": "java docker"},
]


def test_job_returns_ties_and_zero_scores_and_lists_unreadable_cvs(tables, store):
    inputs = tables(
        job_postings=POSTINGS,
        cv_files=[
            make_cv_file_row(1, "Python, Java"),
            make_cv_file_row(2, ""),
            make_cv_file_row(3, None),
        ],
    )
    tied_score = pytest.approx(0.428046, abs=1e-6)
    shortlists = collect_sorted_tuples(
        match_cvs(inputs, store), "cv_id", "match_rank", "row_pos", "score"
    )
    assert shortlists == [
        (1, 1, 1, tied_score),
        (1, 2, 0, tied_score),
        (2, 1, 1, 0.0),
        (2, 2, 0, 0.0),
    ]
    assert collect_sorted_tuples(store.read("unreadable_cvs")) == [
        (3, "failed", "no content")
    ]


@pytest.mark.parametrize(("postings", "k"), [([], 5), (POSTINGS, 0)])
def test_shortlists_are_empty_with_no_postings_or_zero_k(tables, store, postings, k):
    assert (
        collect_sorted_tuples(
            match_cvs(
                tables(job_postings=postings, cv_files=[make_cv_file_row(1, "java")]),
                store,
                k,
            )
        )
        == []
    )


def test_job_rejects_negative_k_and_missing_required_column(tables, store):
    inputs = tables(job_postings=POSTINGS)
    with pytest.raises(ValueError, match="negative"):
        match_cvs(inputs, store, k=-1)
    with pytest.raises(ValueError, match="required_skills"):
        match_cvs(
            inputs.with_tables(
                job_postings=inputs["job_postings"].drop("required_skills")
            ),
            store,
        )


def test_tiles_are_scored_in_chunks_and_ties_favor_later_item(frame, monkeypatch):
    monkeypatch.setattr(search, "PATCH_ROWS", (3, 7))

    def size_limited_cosine(left, right):
        if len(left) > 3 or len(right) > 7:
            raise MemoryError("more than a patch was unpacked")
        return kernels.cosine(left, right)

    cvs, postings = (
        frame(
            f"{key_col} long, terms array<int>, weights array<double>",
            *((i, [i % 9], [1.0]) for i in range(count)),
        )
        for key_col, count in (("cv_id", 10), ("row_pos", 30))
    )
    result = search.top_partners(
        cvs,
        postings,
        size_limited_cosine,
        5,
        query_key="cv_id",
        item_order=["row_pos"],
        rank="rank",
    )
    shortlists = (
        best({row_pos: float(row_pos % 9 == cv_id % 9) for row_pos in range(30)}, 5)
        for cv_id in range(10)
    )
    expected = [
        (cv_id, rank, row_pos)
        for cv_id, shortlist in enumerate(shortlists)
        for rank, row_pos in enumerate(shortlist, 1)
    ]
    assert collect_sorted_tuples(result, "cv_id", "rank", "row_pos") == expected
