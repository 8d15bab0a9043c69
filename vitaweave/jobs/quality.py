"""CV quality scoring jobs: component scores, the overall score and incremental updates of current scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from vitaweave.operators import language, presentation, proofing, quality, structure
from vitaweave.operators.extraction import problem_files
from vitaweave.operators.language import LanguageSettings
from vitaweave.operators.presentation import PresentationSettings
from vitaweave.operators.quality import Weights
from vitaweave.operators.skew import anti_join_history, semi_join_batch
from vitaweave.plans.feedback import feedback_reports
from vitaweave.plans.quality import (
    QUALITY_INPUTS,
    QualityPlan,
    StandaloneQualityPlan,
    TextOnlyQualityPlan,
    presentation_scores,
)
from vitaweave.plans.texts import cv_texts, filter_tables_by_uploads
from vitaweave.session import materialize
from vitaweave.sources.defaults import with_phrase_rules
from vitaweave.sources.store import Store
from vitaweave.sources.tables import PDF_TABLES, TOOL_TABLES, Tables


def score_structure(tables: Tables, store: Store) -> DataFrame:
    """Score CV sections from any table of parsed fields. Writes ``structure_scores`` and ``section_contents``."""
    fields = tables["cv_fields"]
    return store.write_all(
        structure_scores=structure.structure_scores(fields),
        section_contents=structure.section_contents(fields),
    )["structure_scores"]


def score_language(
    tables: Tables, store: Store, settings: LanguageSettings = LanguageSettings()
) -> DataFrame:
    """Score language quality from any table of checker issues.

    Writes ``language_scores``, ``language_errors`` and ``unchecked_files``, which lists files that
    are unreadable or not valid UTF-8.
    """
    plan = QualityPlan(tables.require("cv_issues", "cv_terms", "word_lists"), settings)
    outputs = store.write_all(
        language_errors=plan.errors(),
        unchecked_files=problem_files(plan.texts, lossy_too=True),
    )
    return store.write(
        "language_scores",
        language.language_scores(plan.clean, outputs["language_errors"], settings),
    )


def report_language_errors(
    tables: Tables, store: Store, settings: LanguageSettings = LanguageSettings()
) -> DataFrame:
    """Report each error that counts towards the score with its source line. Writes ``language_error_report``."""
    plan = QualityPlan(tables.require("cv_issues", "cv_terms", "word_lists"), settings)
    return store.write(
        "language_error_report",
        language.build_error_report(materialize(plan.errors()), plan.clean),
    )


def score_presentation(
    tables: Tables,
    store: Store,
    settings: PresentationSettings = PresentationSettings(),
) -> DataFrame:
    """Score the presentation of each decoded PDF. Writes ``presentation_scores`` and ``presentation_advice``."""
    scores = store.write(
        "presentation_scores",
        presentation_scores(tables.require(*PDF_TABLES, "advice"), settings),
    )
    store.write(
        "presentation_advice",
        presentation.advice_per_dimension(scores, tables["advice"]),
    )
    return scores


def score_quality(
    tables: Tables, store: Store, weights: Weights = Weights()
) -> DataFrame:
    """Compute an overall score for each upload. A step that fails for a CV scores 0 without failing the job.

    Writes ``quality_scores``, ``failed_steps``, ``cv_texts`` and the component tables
    ``structure_scores``, ``language_scores`` and ``presentation_scores``.
    """
    tables.require(*QUALITY_INPUTS)
    texts = store.write("cv_texts", cv_texts(tables))
    return _write_scores(
        QualityPlan(tables.with_tables(cv_texts=texts)), store, weights
    )


def score_quality_from_text(
    tables: Tables, store: Store, weights: Weights = Weights()
) -> DataFrame:
    """Score quality using the built-in parser, tagger and checker instead of external tools.

    Writes their outputs as ``cv_fields``, ``cv_terms`` and ``cv_issues``, the score tables of
    :func:`score_quality`, and ``unchecked_spelling``, which lists CVs whose language score excludes spelling.
    """
    tables.require(*PDF_TABLES, "job_postings", "word_lists")
    plan = TextOnlyQualityPlan(tables, keep=store.write)
    return _write_scores(
        plan, store, weights, unchecked_spelling=plan.unchecked_spelling
    )


def review_cvs(tables: Tables, store: Store, weights: Weights = Weights()) -> DataFrame:
    """Score CVs without postings or external tools, and flag those that were not spell-checked.

    Writes ``cv_reviews`` and the tables of :func:`score_quality_from_text`.
    """
    plan = StandaloneQualityPlan(
        tables.require(*PDF_TABLES, "word_lists"), keep=store.write
    )
    reviews = _write_scores(
        plan, store, weights, unchecked_spelling=plan.unchecked_spelling
    )
    column_by_table = {
        "structure_scores": "missing_sections",
        "language_scores": "error_count",
        "unchecked_spelling": "spelling",
    }
    for table, column in column_by_table.items():
        reviews = reviews.join(
            store.read(table).select("cv_id", column), "cv_id", "left"
        )
    reviews = reviews.fillna(
        {"missing_sections": ", ".join(structure.SECTION_FIELDS), "spelling": "checked"}
    )
    score_columns = (
        "structure_score",
        "error_count",
        "language_score",
        "presentation_score",
        "overall",
    )
    return store.write(
        "cv_reviews",
        reviews.select("cv_id", "missing_sections", *score_columns, "spelling"),
    )


def check_grammar(tables: Tables, store: Store) -> DataFrame:
    """Check every CV in its detected language, as a substitute for an external grammar checker.

    Combines the built-in patterns with the input tables: lexicons, ``phrase_rules`` (or the default rules
    if absent), and any learned rules and corrections. Writes ``cv_issues``, with ranked
    replacements, and ``unchecked_spelling``.
    """
    plan = TextOnlyQualityPlan(
        with_phrase_rules(tables.require("word_lists")), lambda _, df: materialize(df)
    )
    issues = plan.issues()
    issues_with_corrections = proofing.with_corrections(
        issues, plan.suggestions(issues.withColumn("term", lower("context")))
    )
    return store.write_all(
        cv_issues=issues_with_corrections, unchecked_spelling=plan.unchecked_spelling
    )["cv_issues"]


def proofread_cvs(
    tables: Tables, store: Store, settings: LanguageSettings = LanguageSettings()
) -> DataFrame:
    """Proofread CVs with the built-in checker and suggest corrections.

    Writes ``proofreading_report``, ``language_scores``, ``unchecked_spelling``, ``cv_terms`` and ``cv_issues``.
    """
    plan = TextOnlyQualityPlan(tables.require("word_lists"), store.write, settings)
    errors = materialize(plan.errors())
    errors_with_corrections = materialize(
        proofing.with_corrections(errors, plan.suggestions(errors))
    )
    report = language.build_error_report(
        errors_with_corrections, plan.clean, "error_offset", "snippet"
    )
    location_columns = "cv_id", "error_no", "error_offset", "line_no", "col_no"
    issue_columns = (
        "rule_id",
        "issue_type",
        "snippet",
        "source_line",
        "carets",
        "message",
        "suggestions",
    )
    return store.write_all(
        proofreading_report=report.select(*location_columns, *issue_columns),
        language_scores=language.language_scores(plan.clean, errors, settings),
        unchecked_spelling=plan.unchecked_spelling,
    )["proofreading_report"]


def _write_scores(
    plan: QualityPlan,
    store: Store,
    weights: Weights,
    **reports: Callable[[], DataFrame],
) -> DataFrame:
    component_scores = store.write_all(
        structure_scores=plan.structure_scores,
        language_scores=plan.language_scores,
        presentation_scores=plan.presentation_scores,
    )
    overall_scores = quality.overall_scores(
        plan.texts, *component_scores.values(), weights
    )
    scores = store.write_all(quality_scores=overall_scores, **reports)["quality_scores"]
    store.write("failed_steps", quality.failure_reasons(scores, plan.texts))
    return scores


def update_quality_store(
    tables: Tables, store: Store, weights: Weights = Weights()
) -> DataFrame:
    """Score new uploads and upsert the latest score for each file path into ``current_quality``.

    ``scored_uploads`` holds the history of processed uploads. The current row for each path is derived
    from that history, so the job is idempotent: rerunning or resuming it never counts an upload twice.
    """
    uploads = tables.require("cv_files", *QUALITY_INPUTS)["cv_files"]
    history_table = store.table("scored_uploads")
    current_table = store.table("current_quality")
    new_uploads = materialize(
        anti_join_history(uploads, history_table.read_or_empty(uploads), "cv_id")
    )
    if not history_table.versions() or not new_uploads.isEmpty():
        scores = QualityPlan(
            filter_tables_by_uploads(tables, new_uploads, *TOOL_TABLES)
        ).overall_scores(weights)
        history_table.append(
            scores.join(
                new_uploads.select("cv_id", "file_path", "uploaded_at"), "cv_id"
            )
        )

    for version, run_id in current_table.not_yet_fed_from(history_table):
        affected_history = semi_join_batch(
            history_table.read(), history_table.rows_of(version), "file_path"
        )
        current_table.upsert(
            quality.latest_per_path(affected_history), ["file_path"], run_id
        )
    return current_table.read()


def write_feedback(
    tables: Tables, store: Store, weights: Weights = Weights()
) -> DataFrame:
    """Run quality scoring and matching to produce one report per upload. Writes ``feedback_reports``."""
    return store.write("feedback_reports", feedback_reports(tables, weights))
