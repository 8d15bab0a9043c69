"""Test streaming jobs with late data, duplicates and mid-batch failures."""

from __future__ import annotations

from datetime import date

import pytest

from tests.rows import page
from vitaweave import cli
from vitaweave.jobs.matching import fit_shared_model, vectorize_cvs


def test_cli_stream_processes_available_inbox_files(frame, store, tmp_path, capsys):
    frame("cv_pages", page(1, 0, "only page")).write.parquet(str(tmp_path / "inbox"))
    cli.main(
        [
            "stream",
            "pages",
            "--inbox",
            str(tmp_path / "inbox"),
            "--output",
            store.folder,
        ]
    )
    assert "only page" in capsys.readouterr().out
