"""Test result tables, file listings and CV folder ingestion. The corrupt files are synthetic test data."""

from __future__ import annotations

import sys
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pytest

from tests.rows import collect_sorted_tuples
from vitaweave.jobs.intake import ingest_folder
from vitaweave.session import session_settings, get_shared_folder
from vitaweave.session import stage, staging
from vitaweave.sources import store as store_module
from vitaweave.sources.folder import DecodedPdf, list_folder
from vitaweave.sources.pdf import decode_pdf
from vitaweave.sources.schemas import validate_table_schema
from vitaweave.sources.tables import Tables

KEY_VALUE_SCHEMA = "key long, value string"


def test_upsert_replaces_all_rows_for_key_across_compaction(frame, store, monkeypatch):
    monkeypatch.setattr(store_module, "UPSERTS_BEFORE_REWRITE", 2)
    table = store.table("things")
    table.replace(frame(KEY_VALUE_SCHEMA, (1, "a"), (1, "b"), (2, "c")))
    for rows in ([(1, "d")], [(3, "e"), (3, "f")], [], [(3, "g")]):
        table.upsert(frame(KEY_VALUE_SCHEMA, *rows), ["key"])
    assert collect_sorted_tuples(store.read("things")) == [(1, "d"), (2, "c"), (3, "g")]
    assert collect_sorted_tuples(table.read(up_to=2)) == [(1, "d"), (2, "c")]
    assert [version.mode for version in table.versions()].count("replace") == 2


def test_named_run_is_idempotent_and_uncommitted_write_is_not_visible(frame, store):
    table = store.table("things")
    table.append(frame(KEY_VALUE_SCHEMA, (1, "a")), run="first")

    def write_then_fail(folder):
        frame(KEY_VALUE_SCHEMA, (2, "half")).write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.add_version(write_then_fail, "append", run="second")
    assert collect_sorted_tuples(
        table.append(frame(KEY_VALUE_SCHEMA, (1, "again")), run="first")
    ) == [(1, "a")]
    table.append(frame(KEY_VALUE_SCHEMA, (2, "b")), run="second")
    assert collect_sorted_tuples(Tables(store.spark, store.folder)["things"]) == [
        (1, "a"),
        (2, "b"),
    ]


def test_appends_are_compacted_and_small_batch_lookup_prunes_scan(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "VERSIONS_PER_MERGE", 3)
    history = store.table("history")
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        for run in [*range(14), 0]:
            history.append(spark.range(run, 14_000, 14, 1), f"run-{run}")
    assert collect_sorted_tuples(store.read("history")) == [(n,) for n in range(14_000)]
    assert history.read(up_to=6).count() == 5000
    assert (
        len({path.rpartition("/")[0] for path in store.read("history").inputFiles()})
        == 4
    )

    pruned_df = history.read_around(spark.range(700, 710), "id")
    assert len(pruned_df.collect()) == 10
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4000


def test_errors_name_missing_tables_and_mistyped_columns(spark, frame, tmp_path):
    with pytest.raises(FileNotFoundError, match="cv_files, advice"):
        Tables(spark, str(tmp_path), cv_terms=frame("cv_terms")).require(
            "cv_files", "cv_terms", "advice"
        )
    with pytest.raises(ValueError, match="cv_id is string"):
        validate_table_schema(
            frame("cv_id string, term string, term_kind string"), "cv_terms"
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def cv_folder(tmp_path) -> Path:
    folder = tmp_path / "my cvs"
    (folder / "sub").mkdir(parents=True)
    files = {
        "a.txt": b"one\r\ntwo\xff",
        "empty": b"",
        "sub/é 1.PDF": b"page one|page two",
        "broken.pdf": b"\xff",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return folder


def test_ingest_reports_bad_files_and_resumes_without_decoding_twice(
    frame, store, cv_folder, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"

    def decoder(content: bytes) -> DecodedPdf:
        with call_log.open("a") as log:
            log.write("x")
        pages = [
            {"page_no": n, "text": text}
            for n, text in enumerate(content.decode().split("|"))
        ]
        return DecodedPdf(pages, words=[{"page_no": 0, "word": "page"}])

    names = ["a.txt", "empty", "sub/é 1.PDF", "broken.pdf", "absent.txt", "../calls"]
    listing = frame("cv_id long, file_name string", *enumerate(names))
    original_append = store_module.Table.append

    def fail_on_cv_texts(table, df, run=None):
        if table.path.endswith("cv_texts"):
            raise InterruptedError
        return original_append(table, df, run)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store_module.Table, "append", fail_on_cv_texts)
        ingest_folder(listing.filter("cv_id < 3"), str(cv_folder), store, decoder)
    texts = ingest_folder(listing, str(cv_folder), store, decoder)

    assert collect_sorted_tuples(texts, "cv_id", "kind", "status", "text") == [
        (0, "txt", "lossy", "one\ntwo"),
        (1, "txt", "ok", ""),
        (2, "pdf", "ok", "page one\npage two"),
        (3, "pdf", "failed", None),
        (4, "txt", "failed", None),
        (5, "txt", "failed", None),
    ]
    assert collect_sorted_tuples(store.read("ingest_errors"), "cv_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_tuples(store.read("cv_words"), "cv_id", "word") == [
        (2, "page")
    ]
    assert call_log.read_text() == "xx"


def test_pdf_failing_mid_decode_leaves_no_partial_rows(frame, store, cv_folder):
    def decoder(content: bytes) -> DecodedPdf:
        def generate_words():
            yield from ({"page_no": 0, "word": str(n)} for n in range(100_000))
            content.decode()

        return DecodedPdf([{"page_no": 0}], generate_words())

    listing = frame(
        "cv_id long, file_name string", (1, "sub/é 1.PDF"), (2, "broken.pdf")
    )
    assert collect_sorted_tuples(
        ingest_folder(listing, str(cv_folder), store, decoder), "status"
    ) == [("failed",), ("ok",)]
    assert collect_sorted_tuples(store.read("cv_words").groupBy("cv_id").count()) == [
        (1, 100_000)
    ]
    assert (
        store.read("decoded_files").filter("cv_id = 2 AND size(words) <= 2048").count()
        == 48
    )


def test_list_folder_accepts_folder_or_single_file(spark, cv_folder):
    (cv_folder / ".old").mkdir()
    for name in ("_john.txt", ".x.txt", ".old/b.txt"):
        (cv_folder / name).write_text("hidden from Spark")
    listing, root = list_folder(spark, str(cv_folder))
    names = [name for (name,) in collect_sorted_tuples(listing, "file_name")]
    assert names == [
        ".old/b.txt",
        ".x.txt",
        "_john.txt",
        "a.txt",
        "broken.pdf",
        "empty",
        "sub/é 1.PDF",
    ]
    file_listing, parent = list_folder(spark, str(cv_folder / "a.txt"))
    assert (collect_sorted_tuples(file_listing, "file_name"), parent) == (
        [("a.txt",)],
        root,
    )
    assert collect_sorted_tuples(file_listing) == collect_sorted_tuples(
        listing.filter("file_name = 'a.txt'")
    )


def test_decode_pdf_converts_pdfplumber_objects(monkeypatch):
    mock_page = MagicMock(width=612, height=792)
    mock_page.extract_text.return_value = "Hi!"
    char_fonts = [("Arial", 11.0), ("Arial", 11.0), ("Symbol", 9.0)]
    mock_page.extract_text_lines.return_value = [
        {"chars": [{"fontname": font, "size": size} for font, size in char_fonts]}
    ]
    mock_page.extract_words.return_value = [
        {"text": "Hi!", "x0": 1.0, "x1": 2.0, "top": 3.0, "bottom": 4.0}
    ]
    mock_page.to_image.return_value.original.convert.return_value = np.array([[0, 255]])
    mock_pdfplumber = MagicMock()
    mock_pdfplumber.open.return_value.__enter__.return_value.pages = [mock_page]
    monkeypatch.setitem(sys.modules, "pdfplumber", mock_pdfplumber)

    pages, words, raster = decode_pdf(b"")
    spans = [{"font": "Arial", "size": 11.0}, {"font": "Symbol", "size": 9.0}]
    blocks = [{"lines": [{"spans": spans}]}]
    assert pages == [
        {"page_no": 0, "text": "Hi!", "width": 612, "height": 792, "blocks": blocks}
    ]
    assert words == [
        {
            "page_no": 0,
            "word": "Hi!",
            "x0": 1.0,
            "x1": 2.0,
            "y_top": 3.0,
            "y_bottom": 4.0,
        }
    ]
    assert raster == [{"page_no": 0, "y": 0, "pixels": [0, 255]}]


def test_staging_context_deletes_temporary_tables_on_exit(spark, frame):
    with staging(spark) as stage_temp:
        temp_df = stage_temp(frame(KEY_VALUE_SCHEMA, (1, "a")))
        staged_df, (temp_file, *_) = stage(temp_df), temp_df.inputFiles()
    assert (
        collect_sorted_tuples(staged_df) == [(1, "a")]
        and not Path(temp_file.removeprefix("file://")).exists()
    )
