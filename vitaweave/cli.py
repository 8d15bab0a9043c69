"""Command-line interface with one subcommand per job. Each writes its tables and previews the main result."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring
from pyspark.sql.streaming import StreamingQuery

from vitaweave.jobs import (
    applications,
    catalog,
    index,
    intake,
    learning,
    matching,
    postings,
    quality,
    reading,
)
from vitaweave.jobs.candidates import (
    index_candidates,
    search_candidates,
    update_candidates,
)
from vitaweave.operators.language import LanguageSettings
from vitaweave.operators.presentation import PresentationSettings
from vitaweave.operators.quality import Weights
from vitaweave.queries import get_named_queries
from vitaweave.session import build_session
from vitaweave.sources.defaults import with_defaults
from vitaweave.sources.folder import list_folder
from vitaweave.sources.listings import read_listings
from vitaweave.sources.pdf import decode_pdf
from vitaweave.sources.schemas import conform_to_schema, quote_identifier
from vitaweave.sources.store import Store
from vitaweave.sources.tables import Tables
from vitaweave.sources.word_files import with_word_files
from vitaweave.streaming.applications import start_applicant_leaders
from vitaweave.streaming.postings import (
    start_index_alerts,
    start_job_alerts,
    start_live_catalog,
    start_skill_demand,
)
from vitaweave.streaming.runner import read_inbox
from vitaweave.streaming.uploads import (
    start_cv_matches,
    start_index_matches,
    start_page_assembly,
    start_quality_scores,
)


def _parse_weights(text: str) -> Weights:
    structure, language, presentation = map(float, text.split(","))
    return Weights(structure, language, presentation)


def _parse_lexicon(text: str) -> tuple[str, str]:
    lang, path = text.split("=", 1)
    return f"lexicon_{lang}", path


# CLI options, keyed by the job parameter or settings field they set. If an option is omitted, that default applies.
OPTIONS = {
    "k": {"type": int, "help": "length of each shortlist"},
    "by_experience": {
        "action": argparse.BooleanOptionalAction,
        "help": "mark down jobs that ask for more years",
    },
    "by_seniority": {
        "action": "store_true",
        "help": "let a job without stated years ask for those of its level",
    },
    "recall": {"type": float, "help": "share of the true matches to find"},
    "rebuild": {
        "action": argparse.BooleanOptionalAction,
        "help": "bring an index of other postings up to date",
    },
    "least_kept": {
        "type": float,
        "help": "share of unchanged postings up to which the index is built anew",
    },
    "hold_out": {
        "action": "store_true",
        "help": "hide every fifth application, and report how many are found",
    },
    "slots": {"type": int, "help": "number of features that tokens are hashed into"},
    "models": {"metavar": "DIR", "help": "folder that holds the trained models"},
    "least_precision": {
        "type": float,
        "help": "share of CVs in which a rule must have been right",
    },
    "weights": {
        "type": _parse_weights,
        "metavar": "S,L,P",
        "help": "shares of structure, language and presentation",
    },
    "vocabulary_size": {"type": int, "help": "number of terms to keep"},
    "skill_count": {"type": int, "help": "number of skills that get a column"},
    "error_weight": {"type": float, "help": "points lost per error in 100 words"},
    "ignored_rules": {
        "nargs": "*",
        "metavar": "RULE",
        "help": "rules whose findings cost nothing",
    },
    "extra_terms": {
        "nargs": "*",
        "metavar": "TERM",
        "help": "terms to allow in every CV",
    },
    "unwrap_hyphens": {
        "action": argparse.BooleanOptionalAction,
        "help": "rejoin compounds broken at a line end",
    },
    "fonts": {"nargs": "*", "metavar": "FONT", "help": "approved fonts"},
    "size_range": {
        "nargs": 2,
        "type": int,
        "metavar": ("MIN", "MAX"),
        "help": "approved sizes in points",
    },
    "least_margin": {"type": float, "help": "narrowest good margin in points"},
}

# Maps each subcommand to its job function and either its option names or its settings class.
JOBS: dict[str, tuple[Callable[..., DataFrame], Sequence[str] | type]] = {
    "extract": (intake.extract_cv_texts, ()),
    "audit": (intake.audit_tool_tables, ()),
    "load-feed": (postings.load_feed, ()),
    "validate": (postings.validate_postings, ()),
    "features": (postings.build_features, ("vocabulary_size", "skill_count")),
    "start-catalog": (catalog.start_catalog, ()),
    "merge-feed": (catalog.merge_feed, ()),
    "update-terms": (catalog.update_term_statistics, ()),
    "refresh": (catalog.refresh_shortlists, ("k",)),
    "alerts": (catalog.alert_owners, ("k",)),
    "match": (matching.match_cvs, ("k",)),
    "match-report": (matching.report_matches, ("k", "by_experience", "by_seniority")),
    "build-index": (index.build_index, ()),
    "update-index": (index.update_index, ("least_kept",)),
    "search-index": (index.search_index, ("k", "by_experience", "recall", "rebuild")),
    "index-report": (
        index.report_from_index,
        ("k", "by_seniority", "recall", "rebuild"),
    ),
    "similar-jobs": (index.similar_from_index, ("k", "recall", "rebuild")),
    "index-candidates": (index_candidates, ()),
    "update-candidates": (update_candidates, ("least_kept",)),
    "search-candidates": (search_candidates, ("k", "recall")),
    "explain": (matching.explain_shortlists, ("k",)),
    "fit-shared": (matching.fit_shared_model, ("vocabulary_size",)),
    "vectorize-postings": (matching.vectorize_postings, ()),
    "vectorize-cvs": (matching.vectorize_cvs, ()),
    "match-shared": (matching.match_with_shared_model, ("k",)),
    "match-latent": (learning.match_by_meaning, ("k", "slots")),
    "review": (quality.review_cvs, ("weights",)),
    "proofread": (quality.proofread_cvs, LanguageSettings),
    "check-grammar": (quality.check_grammar, ()),
    "structure": (quality.score_structure, ()),
    "language": (quality.score_language, LanguageSettings),
    "language-report": (quality.report_language_errors, LanguageSettings),
    "presentation": (quality.score_presentation, PresentationSettings),
    "quality": (quality.score_quality, ("weights",)),
    "quality-from-text": (quality.score_quality_from_text, ("weights",)),
    "quality-store": (quality.update_quality_store, ("weights",)),
    "feedback": (quality.write_feedback, ("weights",)),
    "score-applications": (applications.score_applications, ()),
    "rank-applicants": (applications.rank_applicants, ()),
    "seniority": (applications.weigh_seniority, ()),
    "suggest-jobs": (applications.suggest_jobs, ("k", "hold_out")),
    "skill-reach": (applications.summarise_skill_reach, ()),
    "learn-categories": (learning.learn_categories, ()),
    "learn-levels": (learning.learn_levels, ()),
    "learn-salaries": (learning.learn_salaries, ()),
    "learn-shortlisting": (learning.learn_shortlisting, ()),
    "learn-topics": (learning.learn_topics, ("slots",)),
    "learn-parser": (reading.learn_parser, ("slots",)),
    "parse": (reading.apply_parser, ("models",)),
    "learn-tagger": (reading.learn_tagger, ("slots",)),
    "tag": (reading.apply_tagger, ("models",)),
    "tag-and-parse": (reading.tag_and_parse, ("models",)),
    "learn-lexicon": (reading.learn_lexicon, ()),
    "learn-corrections": (reading.learn_corrections, ()),
    "learn-grammar": (reading.learn_grammar, ("least_precision",)),
    "learn-aliases": (reading.learn_skill_aliases, ()),
    "route-cvs": (learning.route_cvs, ()),
    "cluster": (learning.cluster_postings, ()),
}


class StreamSpec(NamedTuple):
    """A streaming job's start function, source table, output table, and whether it reads other tables."""

    start: Callable[..., StreamingQuery]
    arriving: str
    result: str
    reads_tables: bool = False


STREAMS = {
    "matches": StreamSpec(
        start_cv_matches, "cv_files", "shortlists", reads_tables=True
    ),
    "index-matches": StreamSpec(
        start_index_matches, "cv_files", "live_shortlists", reads_tables=True
    ),
    "quality": StreamSpec(
        start_quality_scores, "cv_files", "upload_quality", reads_tables=True
    ),
    "pages": StreamSpec(start_page_assembly, "cv_pages", "assembled_texts"),
    "catalog": StreamSpec(start_live_catalog, "job_feed", "live_catalog"),
    "alerts": StreamSpec(start_job_alerts, "job_feed", "job_alerts"),
    "index-alerts": StreamSpec(start_index_alerts, "job_feed", "index_alerts"),
    "demand": StreamSpec(start_skill_demand, "job_postings", "skill_demand"),
    "leaders": StreamSpec(
        start_applicant_leaders, "applications", "applicant_leaders", reads_tables=True
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", required=True, metavar="DIR", help="folder of result tables"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="number of result rows to show"
    )
    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--tables",
        action="append",
        default=[],
        metavar="DIR",
        help="folder of input tables",
    )
    inputs.add_argument(
        "--listings", metavar="CSV", help="CSV file or folder to take the postings from"
    )
    inputs.add_argument(
        "--cvs",
        metavar="PATH",
        help="CV file or folder to ingest into the output first",
    )
    inputs.add_argument(
        "--stop-words", metavar="FILE", help="words to ignore in matching, one per line"
    )
    lexicon_kwargs = {
        "type": _parse_lexicon,
        "action": "append",
        "default": [],
        "metavar": "LANG=FILE",
    }
    inputs.add_argument(
        "--lexicon", **lexicon_kwargs, help="correct words of a language, one per line"
    )

    parser = argparse.ArgumentParser(
        "vitaweave", description="Score CVs and match them to job postings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in JOBS.items():
        summary = job.__doc__.replace("``", "")
        command = subparsers.add_parser(
            name,
            parents=[inputs, common],
            help=summary.split(".")[0],
            description=summary,
        )
        for option in (
            [field.name for field in fields(options)]
            if isinstance(options, type)
            else options
        ):
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **OPTIONS[option],
            )

    stream = subparsers.add_parser(
        "stream", parents=[inputs, common], help="Run a streaming job on arriving files"
    )
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument(
        "--inbox",
        required=True,
        metavar="DIR",
        help="folder in which Parquet files arrive",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; else stop when caught up",
    )
    query = subparsers.add_parser(
        "query", parents=[common], help="Run a named query and store its result"
    )
    query.add_argument("name", choices=sorted(get_named_queries()), metavar="NAME")
    query.add_argument(
        "--tables", required=True, metavar="DIR", help="folder of input tables"
    )
    subparsers.add_parser(
        "show", parents=[common], help="Show a result table"
    ).add_argument("name", metavar="TABLE")
    return parser


def _load_inputs(args: argparse.Namespace, store: Store) -> Tables:
    spark = store.spark
    tables = Tables(spark, *args.tables)
    if args.listings:
        tables = tables.with_tables(
            job_postings=conform_to_schema(
                read_listings(spark, args.listings), "job_postings"
            )
        )
    if args.cvs:
        ingest_store = Store(spark, f"{store.folder}/ingested")
        intake.ingest_folder(*list_folder(spark, args.cvs), ingest_store, decode_pdf)
        tables = tables.with_folder(ingest_store.folder)
    stop_words = {"stop": args.stop_words} if args.stop_words else {}
    return with_word_files(with_defaults(tables), **stop_words, **dict(args.lexicon))


def run(args: argparse.Namespace) -> DataFrame:
    """Run the selected subcommand and return its main result."""
    spark = SparkSession.getActiveSession() or build_session()
    store = Store(spark, args.output)
    if args.command == "show":
        return store.read(args.name)
    if args.command == "query":
        return store.write(
            args.name, get_named_queries()[args.name](spark, args.tables)
        )

    tables = _load_inputs(args, store)
    if args.command == "stream":
        spec = STREAMS[args.name]
        stream_df = read_inbox(spark, args.inbox, spec.arriving)
        start_args = (tables, store) if spec.reads_tables else (store,)
        spec.start(stream_df, *start_args, every=args.every).awaitTermination()
        return store.read(spec.result)

    job, options = JOBS[args.command]
    job_kwargs = {name: value for name, value in vars(args).items() if name in OPTIONS}
    if isinstance(options, type):
        job_kwargs = {"settings": options(**job_kwargs)}
    result = job(tables, store, **job_kwargs)
    if args.cvs and "cv_id" in result.columns:
        return tables["cv_paths"].select("cv_id", "file_path").join(result, "cv_id")
    return result


def _preview(df: DataFrame, num_rows: int, max_width: int = 100) -> None:
    """Show the first rows, sorted by the leading integer columns and left-aligned so underlines match their text."""
    sort_columns = [
        quote_identifier(name)
        for name, dtype in df.dtypes[:3]
        if dtype in ("int", "bigint")
    ]
    truncated_columns = [
        (
            substring(quote_identifier(name), 1, max_width).alias(name)
            if dtype == "string"
            else quote_identifier(name)
        )
        for name, dtype in df.dtypes
    ]
    (df.orderBy(*sort_columns) if sort_columns else df).select(*truncated_columns).show(
        num_rows, truncate=False
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. On missing inputs or invalid settings, exit with a message instead of a traceback."""
    args = build_parser().parse_args(argv)
    try:
        _preview(run(args), args.rows)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"vitaweave: {exc}") from exc
