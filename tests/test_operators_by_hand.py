"""Operator tests on small inputs with hand-computed expected results. All CV texts are synthetic."""

from __future__ import annotations

import math

import pytest

from tests.rows import timestamp_at_day, page, collect_sorted_tuples, make_cv_file_row
from vitaweave.operators import (
    audit,
    fields,
    language,
    matching,
    names,
    presentation,
    proofing,
    quality,
    skills,
)
from vitaweave.operators.personal import PostingIndex
from vitaweave.operators.reading_order import reading_order
from vitaweave.operators.skill_graph import find_frequent_itemsets
from vitaweave.operators.versions import Items, diff_items, find_reuploads
from vitaweave.operators.work_history import extract_work_history
from vitaweave.session import materialize

CVS_SCHEMA = "cv_id long, text string"
CLEAN_SCHEMA = "cv_id long, clean_text string, word_count long"
SKILLS = "cv_id long, skills array<string>"
VECTOR_SCHEMA = "terms array<int>, weights array<double>"
LEXICONS_SCHEMA = "lang string, entry string"


def test_skills_match_whole_consecutive_tokens(frame):
    postings = frame("required_skills string", ("Java; C++; C; Machine Learning",))
    cvs = frame(
        CVS_SCHEMA,
        (1, "JavaScript, c++ and machine\nlearning. C++!"),
        (2, "learning machine java"),
    )
    assert collect_sorted_tuples(skills.detect_skills(cvs, postings)) == [
        (1, "c++", 2),
        (1, "machine learning", 1),
        (2, "java", 1),
    ]


def test_skill_overlap_and_gaps(frame):
    matches = frame(
        "cv_id long, match_rank int, row_pos long",
        (1, 1, 10),
        (1, 2, 11),
        (1, 3, 12),
        (2, 1, 11),
    )
    required_skills = frame(
        "row_pos long, required array<string>",
        (10, ["a", "y", "z"]),
        (11, ["b", "z"]),
        (12, []),
    )
    overlap = skills.add_skill_overlap(
        matches, required_skills, frame(SKILLS, (1, ["a", "q"]))
    )
    assert [row[4:] for row in collect_sorted_tuples(overlap)] == [
        (["a"], ["y", "z"], 1 / 3),
        ([], ["b", "z"], 0),
        ([], [], None),
        ([], ["b", "z"], 0),
    ]
    assert collect_sorted_tuples(skills.skill_gaps(overlap, count=2)) == [
        *[(1, 1, "z", 2, 1), (1, 2, "y", 1, 1)],
        *[(2, 1, "b", 1, 1), (2, 2, "z", 1, 1)],
    ]


@pytest.fixture(scope="module")
def sides(frame):
    """Return one CV model and two posting vectors. All contain "sql", so its IDF is 1; "go" has IDF 1 + ln(4/3)."""
    index = PostingIndex.build(
        frame("job_postings", (0, 0, "sql go"), (1, 1, "sql")), frame("entry string")
    )
    return materialize(index.fit(frame(CVS_SCHEMA, (1, "go sql")))), index.vectors


GO_IDF = 1 + math.log(4 / 3)


def test_experience_penalty_ranks_less_similar_posting_first(frame, sides):
    cv_years = frame("cv_id long, years double", (1, 1.0))
    required_years = frame("row_pos long, min_years int", (0, 7), (1, None))
    partial_score = pytest.approx(1 / math.hypot(1, GO_IDF))
    expected = [
        (1, 1, 1, partial_score, 1, partial_score),
        (1, 2, 0, pytest.approx(1), 0.25, pytest.approx(0.25)),
    ]
    assert (
        collect_sorted_tuples(
            matching.best_postings_for_experience(*sides, cv_years, required_years)
        )
        == expected
    )


def test_term_contributions_sum_to_score(frame, sides):
    contributions = matching.explain_matches(
        frame("cv_id long, row_pos long", (1, 0)), *sides
    )
    sql_share = 1 / (1 + GO_IDF**2)
    assert dict(
        collect_sorted_tuples(contributions, "term", "contribution")
    ) == pytest.approx({"go": 1 - sql_share, "sql": sql_share})


def test_similar_postings_and_nearest_cvs(frame):
    vectors = [
        (0, [1], [1.0]),
        (1, [1], [1.0]),
        (2, [1, 2], [0.6, 0.8]),
        (3, [3], [1.0]),
    ]
    postings, cvs = (
        frame(f"{key_col} long, {VECTOR_SCHEMA}", *vectors)
        for key_col in ("row_pos", "cv_id")
    )
    similar = matching.similar_postings(
        postings, frame("job_postings", (0, 7), (1, 7), (2, None), (3, None))
    )
    assert collect_sorted_tuples(similar) == [
        (0, 1, 2, 0.6),
        (1, 1, 2, 0.6),
        (2, 1, 1, 0.6),
        (2, 2, 0, 0.6),
    ]
    for related_only, expected in (
        (False, [(1, 3, 1), (2, 2, 0)]),
        (True, [(1, 3, 1)]),
    ):
        result = matching.nearest_cvs(
            postings.filter("row_pos = 3"), "row_pos", cvs, 2, "rank", related_only
        )
        assert collect_sorted_tuples(result, "rank", "cv_id", "score") == expected


def test_extracts_sections_fields_and_work_history(frame):
    experience_text = (
        "Cook 2018 – 07/2020\n2019/2021, 12/2024-PRESENT\nx2001-2005, 2010-2010"
    )
    cvs = frame(
        CVS_SCHEMA,
        (
            1,
            f"a@example.org, 3 years\n Work: \n{experience_text}\n\nSCHOOL\nMSc 2010-2015, BSc, 12+ years",
        ),
        (2, ""),
    )
    headings = frame(
        "section string, entry string", ("experience", "work"), ("education", "school")
    )
    sections = fields.split_sections(cvs, headings)
    assert collect_sorted_tuples(sections) == [
        (1, 0, "top", 1, "a@example.org, 3 years"),
        (1, 1, "experience", 3, experience_text),
        (1, 2, "education", 1, "MSc 2010-2015, BSc, 12+ years"),
        (2, 0, "top", 0, ""),
    ]
    result = fields.extract_fields(
        cvs,
        sections,
        frame("entry string", ("bsc",), ("msc",)),
        frame(SKILLS, (1, ["x"])),
    )
    columns = (
        "cv_id",
        "email",
        "degree",
        "years",
        "education_lines",
        "experience_lines",
        "skills",
    )
    assert collect_sorted_tuples(result, *columns) == [
        (1, "a@example.org", "msc", 12, 1, 3, ["x"]),
        (2, None, None, None, 0, 0, []),
    ]
    history = extract_work_history(
        sections, frame("cv_files", make_cv_file_row(1, ""), make_cv_file_row(2, ""))
    )
    assert collect_sorted_tuples(history) == [(1, 3, 37 / 12), (2, 0, None)]


def test_proper_names_must_be_mid_sentence_or_known(frame):
    cvs = frame(CVS_SCHEMA, (1, "Worked at Acme Labs. Paris was next\nThen home"))
    result = names.extract_proper_names(cvs, frame("entry string", ("paris",)))
    assert collect_sorted_tuples(result, "term", "known") == [
        ("Acme", False),
        ("Acme Labs", False),
        ("Labs", False),
        ("Paris", True),
    ]


def test_detects_misspellings_and_suggests_corrections(frame):
    lexicons = frame(
        LEXICONS_SCHEMA,
        *(("en", word) for word in ("the", "cat", "coat", "dog")),
        ("fr", "caat"),
    )
    clean_cvs = frame(CLEAN_SCHEMA, (1, "🚀 The Caat, a dog"), (2, "zzz"))
    misspellings = proofing.spelling_issues(
        clean_cvs, proofing.detect_languages(clean_cvs, lexicons)
    )
    assert collect_sorted_tuples(misspellings) == [(1, 6, 4, "Caat", "en")]
    suggestions = proofing.suggest_spellings(misspellings, lexicons)
    assert collect_sorted_tuples(suggestions) == [
        ("en", "caat", 1, "cat", 1),
        ("en", "caat", 2, "coat", 1),
    ]


def test_errors_are_underlined_in_reading_order(frame):
    clean_cvs = frame(CLEAN_SCHEMA, (1, "one\ntwo thre"), (2, "faultless"))
    issues = frame(
        "cv_issues",
        (1, 0, "TYPO", 8, 4, None, "Typo.", list("abcdef")),
        (1, 1, None, 3, 0),
    )
    report = language.build_error_report(
        language.with_snippets(issues, clean_cvs), clean_cvs
    )
    assert collect_sorted_tuples(report) == [
        (1, 1, 1, 1, 4, "<rule>", "one", "   ^", "", "<none>", ""),
        (1, 2, 0, 2, 5, "TYPO", "two thre", "    ^^^^", "Typo.", "a, b, c, d, e", ""),
    ]


def test_readability(frame):
    result = language.readability(
        frame(CLEAN_SCHEMA, (1, "We bake bread. It sells well!", 6), (2, "...", 0))
    )
    assert collect_sorted_tuples(result) == [
        (1, 22, 6, 2, pytest.approx(4.71 * 22 / 6 + 1.5 - 21.43)),
        (2, 0, 0, 0, None),
    ]


def test_white_ratio_counts_pixels_above_250_and_deduplicates_rows(frame):
    raster = frame(
        "cv_raster",
        (1, 0, 0, [255, 251]),
        (1, 0, 0, [255, 251]),
        (1, 0, 1, [250, 0]),
        (1, 1, 0, [0, 0]),
    )
    assert collect_sorted_tuples(presentation.white_ratios(raster)) == [(1, 0.5)]


def test_detects_hidden_words_and_column_layout(frame):
    def make_word_box(
        word: str, left: float, top: float, height: float = 10, page_no: int = 0
    ) -> tuple:
        return 1, page_no, word, left, left + 20, top, top + height

    visible_boxes = [
        make_word_box("a", 0, 0),
        make_word_box("b", 44, 0),
        make_word_box("c", 0, 20),
        make_word_box("x", 89, 0),
        make_word_box("x", 89, 0),
        make_word_box("y", 95, 30),
    ]
    words = frame(
        "cv_words",
        *visible_boxes,
        make_word_box("sql", 66, 50, 1),
        make_word_box("sql", 0, 0, 1, page_no=1),
    )
    assert collect_sorted_tuples(presentation.layout_risks(words)) == [
        (1, 0, 6, 1, "sql", 4, 1),
        (1, 1, 1, 1, "sql", 1, 0),
    ]
    assert collect_sorted_tuples(reading_order(words)) == [
        (1, 0, 2, 5, "a b\nc\nx\ny"),
        (1, 1, 0, 0, ""),
    ]


def test_finds_frequent_skill_itemsets(frame):
    skill_lists = ["a;b;c"] * 3 + ["a;b"] * 2 + ["a;d"]
    postings = frame("row_pos long, required_skills string", *enumerate(skill_lists))
    expected = [("ab", 5, 1), ("abc", 3, 6 / 5), ("ac", 3, 1), ("bc", 3, 6 / 5)]
    assert collect_sorted_tuples(find_frequent_itemsets(postings)) == [
        (list(s), n, n / 6, pytest.approx(lift)) for s, n, lift in expected
    ]


def test_audit_reports_gaps_duplicates_missing_and_orphan_rows(frame):
    files = frame(
        "cv_files",
        make_cv_file_row(1, None, file_path="a.pdf"),
        make_cv_file_row(2, None, file_path="b.pdf"),
        make_cv_file_row(3, ""),
    )
    pages = frame(
        "cv_pages", page(1, 0, "x"), page(1, 0, "x"), page(1, 3, "x"), page(9, 0)
    )
    assert collect_sorted_tuples(
        audit.audit_deliveries(files, {"cv_pages": pages})
    ) == [
        (1, "cv_pages", "gap", 2),
        (1, "cv_pages", "repeated", 1),
        (2, "cv_pages", "missing", 1),
        (9, "cv_pages", "orphan", 1),
    ]


def test_monthly_rollup_and_revision_history(frame):
    files = frame(
        "cv_files",
        *(
            make_cv_file_row(
                n, "", file_path="cv", uploaded_at=timestamp_at_day(40 - 10 * n)
            )
            for n in (1, 2, 3)
        ),
    )
    score_ddl = ", ".join(
        f"{name} double" for name in ("overall", *quality.SCORE_COLUMNS)
    )
    scores = frame(
        f"cv_id long, failed_steps string, {score_ddl}",
        (1, "", 50),
        (2, "language", 20),
        (3, "", 80),
    )
    rollup = quality.monthly_rollup(
        scores, files, files.selectExpr("cv_id", "'txt' AS kind")
    ).filter("kind = 'all'")
    expected = [("2025-01", 2, 1, 50), ("2025-02", 1, 0, 50), ("all", 3, 1, 50)]
    assert (
        collect_sorted_tuples(
            rollup, "upload_month", "cvs", "with_failures", "median_overall"
        )
        == expected
    )
    history = collect_sorted_tuples(
        quality.revision_history(scores, files),
        "version_no",
        "cv_id",
        "best_so_far",
        "trend",
    )
    assert history == [(1, 3, 80, "first"), (2, 2, 80, "worse"), (3, 1, 80, "better")]


def test_diffs_items_between_versions(frame):
    files = frame(
        "cv_files",
        *(make_cv_file_row(n, "", file_path="cv") for n in (1, 2, 3)),
        make_cv_file_row(4, ""),
    )
    error_rows = [
        (1, "", "kept"),
        (1, "", "gone"),
        (2, "", "kept"),
        (2, "R", "new"),
        (2, "R", "new"),
        (4, "", "alone"),
    ]
    errors = Items(
        frame("cv_id long, rule_id string, item string", *error_rows),
        files.filter("cv_id != 3"),
    )
    assert collect_sorted_tuples(diff_items(find_reuploads(files), error=errors)) == [
        (2, 1, "error", "", "gone", 1, 0, "removed"),
        (2, 1, "error", "R", "new", 0, 2, "added"),
        (3, 2, "error", "", "", None, None, "unknown"),
    ]
