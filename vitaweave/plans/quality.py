"""Compute structure, language, presentation and overall quality scores from the input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vitaweave.learning.corrections import SpellingModel, words_in_context
from vitaweave.learning.grammar import apply_rules, extract_window_patterns
from vitaweave.operators import (
    fields,
    language,
    names,
    presentation,
    proofing,
    quality,
    skills,
    structure,
)
from vitaweave.operators.extraction import (
    filter_decoded_pdfs,
    filter_lossless,
    filter_readable,
)
from vitaweave.operators.language import LanguageSettings
from vitaweave.operators.phrase_rules import phrase_issues
from vitaweave.operators.presentation import PresentationSettings
from vitaweave.operators.quality import Weights
from vitaweave.operators.skew import lookup_join
from vitaweave.operators.work_history import extract_work_history
from vitaweave.plans.texts import cv_texts, cv_uploads, detect_cv_skills, with_texts
from vitaweave.session import run_concurrently, materialize, stage
from vitaweave.sources.tables import PDF_TABLES, TOOL_TABLES, Tables

QUALITY_INPUTS = (*TOOL_TABLES, "word_lists")
# The ``lang`` value assigned to the lexicon learned from the corpus.
CORPUS_LANGUAGE = "corpus"

PersistFn = Callable[[str, DataFrame], DataFrame]


class QualityPlan:
    """Score CV quality from the output tables of an external parser, tagger and grammar checker.

    ``cache_fn`` caches the cleaned texts. Streaming jobs pass ``materialize``, since checkpoints are
    released once their micro-batch completes.
    """

    def __init__(
        self,
        tables: Tables,
        settings: LanguageSettings = LanguageSettings(),
        cache_fn: Callable = stage,
    ):
        self.tables = with_texts(tables)
        self.texts = self.tables["cv_texts"]
        self.settings = settings
        self._hold = cache_fn

    @cached_property
    def clean(self) -> DataFrame:
        """The cleaned texts of the losslessly extracted CVs."""
        return self._hold(
            language.clean_texts(
                filter_lossless(self.texts), self.settings.unwrap_hyphens
            )
        )

    def parsed_fields(self) -> DataFrame:
        """Return the fields extracted by the parser."""
        return self.tables["cv_fields"]

    def tagged_terms(self) -> DataFrame:
        """Return the terms identified by the tagger."""
        return self.tables["cv_terms"]

    def issues(self) -> DataFrame:
        """Return the issues reported by the grammar checker."""
        return self.tables["cv_issues"]

    def triage(self) -> DataFrame:
        """Return every grammar checker issue with its verdict."""
        issues_with_snippets, allowed_terms = run_concurrently(
            self.tables.spark,
            lambda: language.with_snippets(self.issues(), self.clean),
            lambda: names.cv_specific_terms(
                filter_lossless(self.texts), self.tagged_terms()
            ),
        )
        return language.triage(
            issues_with_snippets,
            allowed_terms,
            self.tables.word_list("global_term"),
            self.settings,
        )

    def errors(self) -> DataFrame:
        """Return the issues that count against the language score."""
        return language.counted_errors(self.triage())

    def structure_scores(self) -> DataFrame:
        """Return the structure score of every parsed CV."""
        return structure.structure_scores(self.parsed_fields())

    def language_scores(self) -> DataFrame:
        """Return the language score of every losslessly extracted CV."""
        errors = self.errors()
        return language.language_scores(self.clean, errors, self.settings)

    def presentation_scores(self) -> DataFrame:
        """Return the presentation score of every decoded PDF."""
        return presentation_scores(self.tables)

    def overall_scores(self, weights: Weights = Weights()) -> DataFrame:
        """Return the three component scores and their weighted sum for every upload."""
        score_fns = (
            self.structure_scores,
            self.language_scores,
            self.presentation_scores,
        )
        return quality.overall_scores(
            self.texts, *run_concurrently(self.tables.spark, *score_fns), weights
        )


class TextOnlyQualityPlan(QualityPlan):
    """Score CV quality with the built-in detectors. ``keep`` persists each detector's output and returns it."""

    def __init__(
        self,
        tables: Tables,
        keep: PersistFn,
        settings: LanguageSettings = LanguageSettings(),
    ):
        super().__init__(tables, settings)
        self._keep = keep

    @cached_property
    def languages(self) -> DataFrame:
        """The spell-check language detected for each losslessly extracted CV, if any."""
        return materialize(
            proofing.detect_languages(self.clean, load_lexicons(self.tables))
        )

    def unchecked_spelling(self) -> DataFrame:
        """Return ``cv_id, spelling`` for uploads that were not spell-checked; ``spelling`` gives the reason."""
        return proofing.spelling_coverage(self.texts, self.languages).filter(
            "spelling != 'checked'"
        )

    def parsed_fields(self) -> DataFrame:
        return self._keep(
            "cv_fields", fields.as_parsed_fields(extract_cv_fields(self.tables))
        )

    def tagged_terms(self) -> DataFrame:
        proper_names = names.extract_proper_names(
            filter_lossless(self.texts), self.tables.word_list("known_name")
        )
        return self._keep(
            "cv_terms", proper_names.selectExpr("cv_id", "term", "'PROPN' AS term_kind")
        )

    def issues(self) -> DataFrame:
        grammar_issues = proofing.rule_issues(self.clean)
        if "grammar_rules" in self.tables:
            builtin_issues = materialize(grammar_issues)
            learned_issues = apply_rules(
                extract_window_patterns(self.clean), self.tables["grammar_rules"]
            )
            grammar_issues = builtin_issues.unionByName(
                learned_issues.join(
                    builtin_issues, ["cv_id", "error_offset"], "left_anti"
                )
            )
        spelling_issues = proofing.spelling_findings(
            proofing.spelling_issues(self.clean, self.languages)
        )
        all_issues = spelling_issues.unionByName(grammar_issues)
        if "phrase_rules" in self.tables:
            # Phrase rule issues include replacements, so they take precedence over other issues at the same offset.
            phrase_rule_issues = materialize(
                phrase_issues(self.clean, self.languages, self.tables["phrase_rules"])
            )
            other_issues = all_issues.join(
                phrase_rule_issues, ["cv_id", "error_offset"], "left_anti"
            )
            all_issues = phrase_rule_issues.unionByName(
                other_issues, allowMissingColumns=True
            )
        return self._keep("cv_issues", proofing.as_issue_table(all_issues))

    def suggestions(self, errors: DataFrame) -> DataFrame:
        """Suggest corrections for each spelling error, ranked by a learned model if available, else by edit distance."""
        misspellings = proofing.misspelt_words(errors, self.languages)
        max_suggestions = language.SUGGESTIONS_SHOWN
        candidates = proofing.spelling_candidates(
            misspellings, load_lexicons(self.tables)
        )
        if "spelling_fixes" not in self.tables:
            return lookup_join(
                misspellings,
                proofing.nearest_candidates(candidates, max_suggestions),
                ["lang", "word"],
            )
        model = SpellingModel(self.tables["spelling_fixes"], self.tables["word_pairs"])
        return model.rank(
            misspellings, words_in_context(self.clean), candidates, max_suggestions
        )


class StandaloneQualityPlan(TextOnlyQualityPlan):
    """A :class:`TextOnlyQualityPlan` that needs no postings: skills are read from the CV's skills section."""

    def parsed_fields(self) -> DataFrame:
        return self._keep("cv_fields", extract_standalone_fields(self.tables))


def presentation_scores(
    tables: Tables, settings: PresentationSettings = PresentationSettings()
) -> DataFrame:
    """Return the presentation score of every decoded PDF, scanning each table once."""
    tables.require(*PDF_TABLES)
    pdf_dfs = (tables[name] for name in PDF_TABLES)
    return presentation.presentation_scores(
        filter_decoded_pdfs(cv_texts(tables)), *pdf_dfs, settings
    )


def sections(tables: Tables) -> DataFrame:
    """Split every readable CV into sections at its headings."""
    return fields.split_sections(
        filter_readable(cv_texts(tables)),
        tables.word_list_family("heading_", "section"),
    )


def extract_cv_fields(tables: Tables) -> DataFrame:
    """Extract fields from every readable CV with the built-in parser."""
    tables = with_texts(tables)
    cvs = filter_readable(tables["cv_texts"])
    cv_skills = skills.collect_skill_lists(detect_cv_skills(tables))
    return fields.extract_fields(
        cvs, sections(tables), tables.word_list("degree"), cv_skills
    )


def extract_standalone_fields(tables: Tables) -> DataFrame:
    """Return the built-in parser's output in the ``cv_fields`` schema, taking skills from each CV's skills section."""
    cv_sections = materialize(sections(tables))
    degrees = tables.word_list("degree")
    cv_skills = fields.listed_skills(cv_sections)
    return fields.as_parsed_fields(
        fields.extract_fields(
            filter_readable(cv_texts(tables)), cv_sections, degrees, cv_skills
        )
    )


def worked_years(tables: Tables) -> DataFrame:
    """Return the number of employment periods and total years worked for every readable CV."""
    return extract_work_history(sections(tables), cv_uploads(tables))


def load_lexicons(tables: Tables) -> DataFrame:
    """Return ``lang, entry`` from all ``lexicon_<lang>`` word lists, plus ``corpus_lexicon`` if present."""
    lexicons = tables.word_list_family("lexicon_", "lang")
    if "corpus_lexicon" in tables:
        return lexicons.union(
            tables["corpus_lexicon"].select(lit(CORPUS_LANGUAGE), "entry")
        )
    return lexicons


def find_misspellings(tables: Tables, clean_texts: DataFrame) -> DataFrame:
    """Return the words in each cleaned CV that are not in the lexicon of its detected language."""
    return proofing.spelling_issues(
        clean_texts, proofing.detect_languages(clean_texts, load_lexicons(tables))
    )
