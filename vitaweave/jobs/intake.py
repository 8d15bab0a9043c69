"""CV ingestion jobs: text extraction, folder ingestion, and running and auditing external tools."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from vitaweave.operators import audit, proofing, tools
from vitaweave.operators.extraction import extract_texts, problem_files, filter_readable
from vitaweave.plans.quality import QualityPlan, load_lexicons
from vitaweave.plans.texts import with_texts
from vitaweave.session import run_concurrently, materialize, materialize_all
from vitaweave.sources.folder import PdfDecoder, decode_files, split_decoded_tables
from vitaweave.sources.schemas import validate_table_schema
from vitaweave.sources.store import Store
from vitaweave.sources.tables import TOOL_TABLES, Tables


def extract_cv_texts(tables: Tables, store: Store) -> DataFrame:
    """Extract the text of every upload. Writes ``cv_texts`` and ``failed_files``."""
    tables.require("cv_files", "cv_pages")
    texts = store.write(
        "cv_texts", extract_texts(tables["cv_files"], tables["cv_pages"])
    )
    store.write(
        "failed_files",
        problem_files(texts).join(
            tables["cv_files"].select("cv_id", "file_path"), "cv_id"
        ),
    )
    return texts


def ingest_folder(
    listing: DataFrame, folder: str, store: Store, decoder: PdfDecoder
) -> DataFrame:
    """Incrementally ingest the listed files in a folder, skipping those processed by earlier runs.

    Appends to ``cv_texts``, ``cv_pages``, ``cv_words``, ``cv_raster``, ``cv_paths`` and ``ingest_errors``.
    Decoder output is staged in ``decoded_files``, and each staged batch is then published exactly once,
    so a run interrupted at any point can be restarted without losing or duplicating files.
    """
    staging_table = store.table("decoded_files")
    pending_files = materialize(
        listing.join(staging_table.read_or_empty(listing), "cv_id", "left_anti")
    )
    if not staging_table.versions() or not pending_files.isEmpty():
        staging_table.append(decode_files(pending_files, folder, decoder))

    texts_table = store.table("cv_texts")
    for version, run_id in texts_table.not_yet_fed_from(staging_table):
        # The IDs are hashes, so data skipping on cv_id only works if the rows are sorted.
        unsorted_dfs = split_decoded_tables(staging_table.rows_of(version))
        sorted_dfs = {
            name: df.sortWithinPartitions("cv_id") for name, df in unsorted_dfs.items()
        }
        texts_df = sorted_dfs.pop("cv_texts")
        run_concurrently(
            store.spark,
            *(
                partial(store.table(name).append, df, run_id)
                for name, df in sorted_dfs.items()
            ),
        )
        texts_table.append(texts_df, run_id)
    return texts_table.read()


def audit_tool_tables(tables: Tables, store: Store) -> DataFrame:
    """Reconcile external tool outputs against the uploads. Writes ``delivery_problems`` and ``uploads_to_redo``."""
    tables.require("cv_files", *TOOL_TABLES)
    for name in ("cv_files", *TOOL_TABLES):
        validate_table_schema(tables[name], name)
    tool_outputs = {name: tables[name] for name in TOOL_TABLES}
    findings = store.write(
        "delivery_problems", audit.audit_deliveries(tables["cv_files"], tool_outputs)
    )
    store.write("uploads_to_redo", audit.uploads_to_redo(findings, tables["cv_files"]))
    return findings


def run_grammar_checker(
    tables: Tables, store: Store, load_checker: Callable[[], tools.Checker]
) -> DataFrame:
    """Check every cleaned CV in its detected language. Writes ``cv_issues`` and ``checker_failures``."""
    clean_texts = QualityPlan(tables).clean
    results = materialize(
        tools.check_grammar(
            clean_texts,
            proofing.detect_languages(clean_texts, load_lexicons(tables)),
            load_checker,
        )
    )
    failures = tools.extract_tool_failures(results, "checker")
    return store.write_all(
        cv_issues=tools.extract_checker_issues(results), checker_failures=failures
    )["cv_issues"]


def run_tagger_and_parser(
    tables: Tables,
    store: Store,
    load_tagger: Callable[[], tools.Tagger],
    load_parser: Callable[[], tools.Parser],
) -> DataFrame:
    """Tag and parse every readable CV. Writes ``cv_fields``, ``cv_terms`` and ``tagging_failures``."""
    cvs = filter_readable(with_texts(tables)["cv_texts"])
    tagged, parsed = materialize_all(
        tools.tag_names(cvs, load_tagger), tools.parse_cvs(cvs, load_parser)
    )
    return store.write_all(
        cv_fields=tools.parsed_fields(parsed),
        cv_terms=tools.tagged_terms(tagged),
        tagging_failures=tools.extract_tool_failures(tagged, "tagger").unionByName(
            tools.extract_tool_failures(parsed, "parser")
        ),
    )["cv_fields"]
