"""Test the batch entry points: settings, side output tables and reruns. All CV texts are synthetic."""

from __future__ import annotations

import time

import pytest

from tests.rows import (
    timestamp_at_day,
    page,
    record,
    collect_sorted_tuples,
    make_cv_file_row,
)
from vitaweave import cli
from vitaweave.jobs import intake, postings, quality
from vitaweave.operators import proofing
from vitaweave.operators.applications import (
    resolve_applications,
    unscorable_applications,
)
from vitaweave.operators.language import LanguageSettings, clean_texts, with_snippets
from vitaweave.operators.presentation import PresentationSettings
from vitaweave.operators.quality import Weights, overall_scores, weight_sweep
from vitaweave.operators.search import TopKSearch
from vitaweave.session import materialize
from vitaweave.sources.schemas import conform_to_schema
from vitaweave.sources.tables import Tables


def test_score_structure_accepts_partial_fields_schema(spark, frame, store):
    schema = (
        "cv_id long, email string, experience array<string>, designation array<string>"
    )
    fields_df = frame(schema, (1, "x", [], ["Dev"]))
    scores_df = quality.score_structure(Tables(spark, cv_fields=fields_df), store)
    assert collect_sorted_tuples(scores_df) == [
        (1, "email", "education, experience, skills", 25.0)
    ]
    assert (1, "experience", "experience", [], None, False) in collect_sorted_tuples(
        store.read("section_contents")
    )


def test_language_settings_control_which_errors_are_counted(tables, store):
    inputs = tables(
        cv_files=[
            make_cv_file_row(1, "Foo bar baz " + "word " * 197),
            make_cv_file_row(2, b"bad \xff"),
            make_cv_file_row(3, "Foo"),
        ],
        cv_issues=[
            (1, 0, "SPELL", 0, 3),
            (1, 1, "STYLE", 4, 3),
            (1, 2, "HYPHENATION", 8, 3),
        ],
        cv_terms=[(3, "baz", "ORG")],
    )
    settings = LanguageSettings(
        error_weight=10, ignored_rules=("STYLE",), extra_terms=("FOO",)
    )
    assert collect_sorted_tuples(quality.score_language(inputs, store, settings)) == [
        (1, 200, 1, 0.5, 95.0),
        (3, 1, 0, 0.0, 100.0),
    ]
    assert collect_sorted_tuples(store.read("language_errors"), "snippet") == [("baz",)]
    assert collect_sorted_tuples(store.read("unchecked_files")) == [
        (2, "lossy", "not valid UTF-8")
    ]


def test_large_cv_is_not_rescanned_per_issue(spark, frame):
    clean_df = frame("cv_id long, clean_text string", (1, "é wrod " * 600_000))
    issues_df = spark.range(60_000).selectExpr(
        "1 cv_id", "id issue_no", "id * 70 + 2 error_offset", "4 error_length"
    )
    start_time = time.perf_counter()
    snippet_counts_df = (
        with_snippets(conform_to_schema(issues_df, "cv_issues"), materialize(clean_df))
        .groupBy("snippet")
        .count()
    )
    assert collect_sorted_tuples(snippet_counts_df) == [("wrod", 60_000)]
    assert time.perf_counter() - start_time < 120


def test_hyphen_unwrapping_can_be_disabled(frame):
    cvs_df = frame("cv_id long, text string", (1, "well-\nknown"))
    assert collect_sorted_tuples(clean_texts(cvs_df, unwrap_hyphens=False)) == [
        (1, "well-\nknown", 2)
    ]


def test_custom_rules_report_offsets_in_code_points(frame):
    rules = [
        proofing.Rule("VERY", "(?i)very ", "Leave it out.", "style"),
        proofing.Rule("ZS", "z*", "", "style"),
    ]
    issues_df = proofing.rule_issues(
        frame("cv_id long, clean_text string", (1, "🚀 Very very zz")), rules
    )
    actual = collect_sorted_tuples(issues_df, "error_offset", "rule_id", "snippet")
    assert actual == [(2, "VERY", "Very "), (7, "VERY", "very "), (12, "ZS", "zz")]


def test_presentation_settings_change_the_score(tables, store):
    inputs = tables(
        cv_files=[make_cv_file_row(1, None, file_path="a.pdf")],
        cv_pages=[page(1, 0, "2019–2020", [("Lato", 9.0)])],
        cv_words=[(1, 0, "word", 20.0, 100.0, 20.0, 30.0)],
        advice=[("Layout", 3, "More air.")],
    )
    settings = PresentationSettings(
        fonts=("Lato",), size_range=(8, 12), least_margin=18
    )
    assert collect_sorted_tuples(
        quality.score_presentation(inputs, store, settings)
    ) == [(1, 5, 3, 5, 5, 5, 92.0)]
    assert (
        collect_sorted_tuples(store.read("presentation_advice"), "score", "advice_text")
        == [(3, "More air.")] + [(5, "")] * 4
    )


def test_weights_are_not_rescaled_after_a_failure_and_can_be_swept(frame):
    files_df = frame(
        "cv_files", make_cv_file_row(1, "", account_id=5), make_cv_file_row(2, "")
    )
    structure_df = frame("cv_id long, structure_score double", (1, 75.0), (2, 75.0))
    language_df = frame("cv_id long, language_score double", (1, 92.5))
    scores_df = overall_scores(
        files_df,
        structure_df,
        language_df,
        frame("cv_id long, presentation_score double", (1, 88.0)),
    )
    assert collect_sorted_tuples(scores_df, "cv_id", "failed_steps", "overall") == [
        (1, "", 83.3),
        (2, "language, presentation", 37.5),
    ]
    sweep_df = weight_sweep(scores_df, files_df, {"sections": Weights(1, 0, 0)})
    assert collect_sorted_tuples(sweep_df) == [
        (1, "sections", 75.0, 1, 1),
        (2, "sections", 75.0, 1, None),
    ]


def test_quality_store_update_is_idempotent_and_keeps_latest_upload(tables, store):
    newer, older = (
        make_cv_file_row(
            n, "Some text", file_path="cv.txt", uploaded_at=timestamp_at_day(-n)
        )
        for n in (1, 2)
    )
    for uploads in ([newer], [newer, older], [older]):
        current_df = quality.update_quality_store(
            tables(cv_files=uploads, cv_fields=[(1, "a@example.org")]), store
        )
    assert collect_sorted_tuples(
        current_df, "file_path", "cv_id", "overall", "uploads"
    ) == [("cv.txt", 1, 52.5, 2)]
    assert collect_sorted_tuples(store.read("scored_uploads"), "cv_id") == [(1,), (2,)]


def test_feature_columns_follow_skill_rank_and_allow_special_characters(tables, store):
    skill_strings = ["z z;Node.js", "a;a;q"]
    posting_rows = [
        {"row_pos": n, "title": "aa bb", "required_skills": raw_skills}
        for n, raw_skills in enumerate(skill_strings)
    ]
    features_df = postings.build_features(
        tables(job_postings=posting_rows), store, vocabulary_size=1, skill_count=3
    )
    assert features_df.columns[4:] == ["skill_a", "skill_z z", "skill_node.js"]
    assert collect_sorted_tuples(features_df)[0] == (
        0,
        "aa bb",
        ["z z", "node.js"],
        [("aa", 1.0)],
        0,
        1,
        1,
    )


def test_feed_load_and_posting_validation_write_side_outputs(tables, store):
    valid_row = {
        "row_pos": 0,
        "job_id": 1,
        "title": "Cook",
        "required_skills": "Baking",
    }
    missing_id_row = {**valid_row, "row_pos": 1, "job_id": None}
    inputs = tables(
        job_postings=[valid_row, missing_id_row],
        job_feed=[record(1, "5"), record(2, "")],
    )
    postings.load_feed(inputs, store)
    postings.validate_postings(inputs, store)
    assert collect_sorted_tuples(store.read("feed_postings"), "job_id") == [(5,)]
    assert collect_sorted_tuples(store.read("feed_counts")) == [
        ("feed.csv", "blank", 1),
        ("feed.csv", "ok", 1),
    ]
    assert collect_sorted_tuples(store.read("sound_postings"), "row_pos") == [(0,)]
    assert collect_sorted_tuples(
        store.read("flagged_postings"), "row_pos", "problems"
    ) == [(1, ["missing_id"])]
    assert collect_sorted_tuples(store.read("problem_counts")) == [("missing_id", 1)]


def test_unscorable_applications_are_reported_with_reason(frame):
    applications_df = frame(
        "applications", (1, 1, 7), (2, 1, 8), (3, 2, 7), (4, 3, 7), (4, 3, 7)
    )
    texts_df = frame("cv_id long, status string", (1, "lossy"), (2, "failed"))
    resolved_df = resolve_applications(
        applications_df, frame("job_postings", (0, 7)), texts_df
    )
    reasons = collect_sorted_tuples(unscorable_applications(resolved_df))
    assert reasons == [
        (1, 8, 1, "unknown job"),
        (2, 7, 1, "unreadable CV"),
        (3, 7, 1, "unknown CV"),
    ]


def test_external_tool_output_is_scored_and_failures_are_isolated_per_cv(tables, store):
    inputs = tables(
        cv_files=[
            make_cv_file_row(1, "le mot Zork fautif"),
            make_cv_file_row(2, "crash"),
        ],
        word_lists=[("lexicon_fr", "mot"), ("lexicon_en", "word")],
    )

    def make_tool_factory(result_fn):
        def stub_tool(text, *args):
            assert text != "crash", "cannot read this"
            return result_fn(*args)

        return lambda: stub_tool

    def generate_issues(lang):
        return (
            {"rule_id": lang, "error_offset": offset, "error_length": length}
            for offset, length in ((7, 4), (12, 6))
        )

    issues_df = intake.run_grammar_checker(
        inputs, store, make_tool_factory(generate_issues)
    )
    intake.run_tagger_and_parser(
        inputs,
        store,
        make_tool_factory(lambda: [{"term": "Zork"}]),
        make_tool_factory(lambda: {"skills": ["x"]}),
    )
    assert collect_sorted_tuples(issues_df, "cv_id", "issue_no", "rule_id") == [
        (1, 0, "fr"),
        (1, 1, "fr"),
    ]
    assert collect_sorted_tuples(store.read("tagging_failures"), "cv_id", "tool") == [
        (2, "parser"),
        (2, "tagger"),
    ]
    assert "cannot read this" in store.read("checker_failures").first().error

    enriched_inputs = inputs.with_tables(
        **{name: store.read(name) for name in ("cv_issues", "cv_terms", "cv_fields")}
    )
    quality.score_quality(enriched_inputs, store)
    assert collect_sorted_tuples(store.read("language_scores"), "cv_id", "error_count")[
        0
    ] == (1, 1)
    assert collect_sorted_tuples(store.read("failed_steps"))[-1] == (
        2,
        "structure",
        "no parsed fields",
    )


def test_cli_runs_with_only_listings_file_and_cv_folder(store, tmp_path, capsys):
    listings_csv = "id,title,description,requiredSkills\n1,Baker,Bake the bread,Yeast\n2,Coder,,SQL\n"
    (tmp_path / "jobs.csv").write_text(listings_csv)
    (tmp_path / "cvs").mkdir()
    (tmp_path / "cvs" / "cv.txt").write_text(
        "pat@example.org\nExperience\nI bake bread with yeast."
    )
    path_args = [
        "--listings",
        str(tmp_path / "jobs.csv"),
        "--cvs",
        str(tmp_path / "cvs"),
        "--output",
        store.folder,
    ]

    cli.main(["match", "--k", "1", *path_args])
    assert "Baker" in capsys.readouterr().out
    cli.main(["quality-from-text", "--weights", "1,0,0", *path_args])
    assert collect_sorted_tuples(store.read("quality_scores"), "overall") == [(75.0,)]
    with pytest.raises(SystemExit, match="cv_issues"):
        cli.main(["language", "--error-weight", "2", "--output", store.folder])


def test_cli_writes_match_report_and_explains_stored_matches(
    store, tmp_path, monkeypatch
):
    files = {
        "jobs.csv": "title,description,requiredSkills,experience\nBaker,Bread,Yeast;Rye,9+ years\nHelper,Bread,,\n",
        "cv.txt": "Experience\nBaker of bread with yeast, 2020-2021",
        "stop.txt": "\ufeffBaker\nyeast\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    path_args = [
        "--listings",
        str(tmp_path / "jobs.csv"),
        "--cvs",
        str(tmp_path / "cv.txt"),
        "--output",
        store.folder,
    ]
    columns = "title", "cv_years", "factor", "matched", "missing"

    cli.main(["match-report", "--k", "1", *path_args])
    assert collect_sorted_tuples(store.read("match_report"), *columns) == [
        ("Helper", 1, 1, [], [])
    ]
    cli.main(["match-report", "--k", "1", "--no-by-experience", *path_args])
    assert collect_sorted_tuples(store.read("match_report"), *columns) == [
        ("Baker", 1, 1, ["yeast"], ["rye"])
    ]

    path_args += ["--stop-words", str(tmp_path / "stop.txt")]
    cli.main(["match", "--k", "1", *path_args])
    monkeypatch.delattr(TopKSearch, "contenders")
    cli.main(["explain", "--tables", store.folder, *path_args])
    assert collect_sorted_tuples(store.read("match_terms"), "row_pos", "term") == [
        (1, "bread")
    ]


def test_cli_reviews_and_proofreads_cv_without_listings(store, tmp_path):
    (tmp_path / "cv.txt").write_text("SKILLS\nwe bake bredd with zorp")
    (tmp_path / "words.txt").write_text("We\nbake\nbread\nwith\n")
    path_args = ["--cvs", str(tmp_path / "cv.txt"), "--output", store.folder]

    cli.main(["review", *path_args])
    review = collect_sorted_tuples(
        store.read("cv_reviews"), "missing_sections", "overall", "spelling"
    )
    assert review == [("email, education, experience", 52.5, "no_lexicon")]
    cli.main(
        [
            "proofread",
            "--lexicon",
            f"en={tmp_path}/words.txt",
            "--extra-terms",
            "Zorp",
            *path_args,
        ]
    )
    assert collect_sorted_tuples(
        store.read("proofreading_report"), "snippet", "col_no", "suggestions"
    ) == [("bredd", 9, "bread")]
    assert collect_sorted_tuples(store.read("unchecked_spelling")) == []
