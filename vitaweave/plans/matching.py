"""Compute shortlists, skill overlaps and application scores from the input tables."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vitaweave.functions.text import join_fields
from vitaweave.operators import applications, matching, seniority, skills
from vitaweave.operators.digests import digest
from vitaweave.operators.extraction import filter_readable
from vitaweave.operators.fields import stated_years
from vitaweave.operators.matching import SHORTLIST_LENGTH
from vitaweave.operators.personal import PostingIndex
from vitaweave.operators.postings import parse_requirements
from vitaweave.operators.tfidf import (
    MATCH_FIELDS,
    MATCH_VOCABULARY_SIZE,
    TfidfModel,
    build_posting_documents,
)
from vitaweave.plans.quality import worked_years
from vitaweave.plans.texts import cv_texts, detect_cv_skills
from vitaweave.session import run_concurrently, materialize, materialize_all
from vitaweave.sources.tables import Tables


class MatchPlan:
    """Match CVs to postings with a separate TF-IDF model per CV. Pass a prebuilt ``index`` to reuse it.

    Similarity scoring and skill detection each scan the texts once. If both are needed, prepare the
    inputs with :func:`vitaweave.plans.texts.with_texts` to avoid extracting the texts twice.
    """

    def __init__(self, tables: Tables, index: PostingIndex | None = None):
        self.tables = tables
        self.texts, self.index = run_concurrently(
            tables.spark,
            partial(cv_texts, tables),
            lambda: index or build_posting_index(tables),
        )
        self.postings = tables["job_postings"]

    @cached_property
    def sides(self) -> list[DataFrame]:
        """The two sides of the similarity join: the models of all readable CVs and the posting vectors."""
        return run_concurrently(
            self.tables.spark,
            lambda: materialize(self.index.fit(filter_readable(self.texts))),
            lambda: self.index.vectors,
        )

    def cv_skills(self) -> DataFrame:
        """Return the list of posting skills detected in each CV."""
        return skills.collect_skill_lists(detect_cv_skills(self.tables))

    def matches(self, k: int = SHORTLIST_LENGTH) -> DataFrame:
        """Return the top ``k`` postings for each CV, identified by ``row_pos``."""
        return matching.best_postings(*self.sides, k)

    def shortlists(self, k: int = SHORTLIST_LENGTH) -> DataFrame:
        """Return the top ``k`` postings for each CV, with job ID and title."""
        return matching.with_posting_details(
            self.matches(k), self.postings, "job_id", "title"
        )

    def known_shortlists(self, k: int | None = SHORTLIST_LENGTH) -> DataFrame:
        """Read the top ``k`` matches from a match run's ``shortlists`` table, or compute them if it is absent.

        ``k=None`` uses the stored run's ``k``. Missing or incomplete shortlists are recomputed.
        Raises ``ValueError`` if ``shortlist_origin`` shows that the run used different postings or stop words.
        """
        run_metadata = (
            self.tables["shortlist_origin"].first()
            if "shortlist_origin" in self.tables
            else None
        )
        if k is None:
            k = run_metadata.k if run_metadata else SHORTLIST_LENGTH
        if "shortlists" not in self.tables:
            return self.shortlists(k)
        if run_metadata and run_metadata.made_from != catalog_digest(self.tables):
            raise ValueError(
                "The stored shortlists were made from other postings or stop words; match again first"
            )
        cvs = filter_readable(self.texts)
        cached_matches = self.tables["shortlists"].filter(col("match_rank") <= k)
        cached_cvs = cached_matches.filter(
            col("match_rank") == min(k, self.index.documents - 1)
        ).join(cvs, "cv_id", "left_semi")
        cached_matches = cached_matches.join(cached_cvs, "cv_id", "left_semi")
        uncached_cvs = cvs.join(cached_cvs, "cv_id", "left_anti")
        if uncached_cvs.isEmpty():
            return cached_matches
        new_matches = matching.best_postings(
            materialize(self.index.fit(uncached_cvs)), self.index.vectors, k
        )
        return cached_matches.unionByName(
            matching.with_posting_details(new_matches, self.postings, "job_id", "title")
        )

    def cv_years(self) -> DataFrame:
        """Return ``cv_id, years`` for each readable CV: its stated experience, falling back to its work history."""
        stated_experience = filter_readable(self.texts).select(
            "cv_id", stated_years("text").alias("stated")
        )
        return stated_experience.join(worked_years(self.tables), "cv_id").selectExpr(
            "cv_id", "nvl(stated, worked_years) AS years"
        )

    def report(
        self,
        k: int = SHORTLIST_LENGTH,
        by_experience: bool = True,
        by_seniority: bool = False,
    ) -> DataFrame:
        """Return each CV's top postings with an experience and skill comparison, using only postings and CV texts.

        With ``by_seniority``, postings that state no required years default to the typical years for their level.
        """
        years, cv_skills, similarity_inputs = run_concurrently(
            self.tables.spark,
            lambda: materialize(self.cv_years()),
            lambda: materialize(self.cv_skills()),
            lambda: self.sides,
        )
        weighting_years = years if by_experience or by_seniority else years.limit(0)
        matches = matching.best_postings_for_experience(
            *similarity_inputs, weighting_years, self.asked_years(by_seniority), k
        )
        return self.described(matches, years, cv_skills)

    def asked_years(self, by_seniority: bool) -> DataFrame:
        """Return ``row_pos, min_years`` per posting; ``by_seniority`` imputes missing years from the job level."""
        if not by_seniority:
            return parse_requirements(self.postings).select("row_pos", "min_years")
        required_years = seniority.needed_years(
            self.postings, seniority.level_years(self.postings)
        )
        return materialize(
            required_years.selectExpr("row_pos", "needed_years AS min_years")
        )

    def described(
        self, matches: DataFrame, years: DataFrame, cv_skills: DataFrame
    ) -> DataFrame:
        """Enrich weighted matches with experience, skills and posting details to form :meth:`report` rows."""
        overlap = skills.add_skill_overlap(
            matches, skills.required_skills(self.postings), cv_skills
        )
        enriched = overlap.join(years, "cv_id").join(cv_skills, "cv_id", "left")
        return enriched.join(
            self.postings.select("row_pos", "job_id", "title"), "row_pos"
        ).selectExpr(
            *("cv_id", "match_rank", "row_pos", "job_id", "title"),
            *("similarity", "years AS cv_years", "factor", "score"),
            *(
                "nvl(skills, array()) AS cv_skills",
                "required",
                "matched",
                "missing",
                "skill_share",
            ),
        )

    def with_skill_overlap(self, matches: DataFrame) -> DataFrame:
        """Add the matched and missing required skills to each match."""
        return skills.add_skill_overlap(
            matches, skills.required_skills(self.postings), self.cv_skills()
        )

    @cached_property
    def resolved_applications(self) -> DataFrame:
        """The distinct (CV, job) application pairs, including those that cannot be scored."""
        return materialize(
            applications.resolve_applications(
                self.tables["applications"], self.postings, self.texts
            )
        )

    def application_similarities(self) -> DataFrame:
        """Return the text similarity of every scorable application."""
        resolved, similarity_inputs = run_concurrently(
            self.tables.spark, lambda: self.resolved_applications, lambda: self.sides
        )
        return applications.similarities(resolved, *similarity_inputs)

    def application_scores(self) -> DataFrame:
        """Return the text similarity, skill coverage and recruiter decision for every scorable application."""
        resolved, similarity_inputs, cv_skills = run_concurrently(
            self.tables.spark,
            lambda: self.resolved_applications,
            lambda: self.sides,
            self.cv_skills,
        )
        return applications.score_applications(
            resolved,
            *similarity_inputs,
            cv_skills,
            skills.required_skills(self.postings),
        )


def build_posting_index(tables: Tables) -> PostingIndex:
    """Build a term-count index of the postings that can be reused for any number of CVs."""
    tables.require("job_postings", "word_lists")
    return PostingIndex.build(tables["job_postings"], tables.word_list("stop"))


def catalog_digest(tables: Tables) -> str:
    """Return a fingerprint of the non-CV inputs to similarity scoring: posting texts and stop words."""
    texts = tables["job_postings"].select(
        "row_pos", join_fields(*MATCH_FIELDS).alias("entry")
    )
    return digest(
        texts.unionByName(tables.word_list("stop").distinct(), allowMissingColumns=True)
    )


def fit_on_postings(
    tables: Tables,
    fields: tuple[str, ...] = MATCH_FIELDS,
    size: int = MATCH_VOCABULARY_SIZE,
) -> TfidfModel:
    """Fit one shared TF-IDF model on the postings only, so that scores are comparable across CVs."""
    tables.require("job_postings", "word_lists")
    documents = build_posting_documents(tables["job_postings"], fields)
    model = TfidfModel.fit(documents, "row_pos", tables.word_list("stop"), size)
    return TfidfModel(materialize(model.vocabulary), model.stop_words)


def build_packed_posting_vectors(model: TfidfModel, postings: DataFrame) -> DataFrame:
    """Return the packed TF-IDF vector of each posting's match fields."""
    return model.packed(build_posting_documents(postings), "row_pos")


def materialize_packed_vectors(tables: Tables, model: TfidfModel) -> list[DataFrame]:
    """Materialize the packed vectors of all readable CVs and all postings concurrently."""
    cv_vectors = model.packed(filter_readable(cv_texts(tables)), "cv_id")
    return materialize_all(
        cv_vectors, build_packed_posting_vectors(model, tables["job_postings"])
    )
