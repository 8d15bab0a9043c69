"""Test the shuffle volume of folder ingestion, using synthetic files and a stub decoder."""

from __future__ import annotations

import random

from tests.rows import page, collect_sorted_tuples
from tests.work import measured
from vitaweave.jobs.intake import ingest_folder
from vitaweave.session import session_settings
from vitaweave.sources.folder import DecodedPdf


def test_word_boxes_are_not_shuffled_when_many_files_fail(
    spark, frame, store, tmp_path
):
    first_page = page(0, 0, "text")

    def stub_decoder(content: bytes) -> DecodedPdf:
        def generate_words():
            rng = random.Random(content)
            for _ in range(30_000):
                yield {
                    "page_no": 0,
                    "word": "w",
                    **{
                        coord: rng.random()
                        for coord in ("x0", "x1", "y_top", "y_bottom")
                    },
                }
            if content == b"torn":
                raise ValueError("the file breaks off")

        return DecodedPdf([first_page], generate_words())

    for cv_id, content in enumerate([b"one", b"two", b"torn"]):
        (tmp_path / f"{cv_id}.pdf").write_bytes(content)
    manifest_df = frame(
        "cv_id long, file_name string",
        *((cv_id, f"{cv_id}.pdf") for cv_id in range(2_000)),
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), measured(spark) as metrics:
        ingest_folder(manifest_df, str(tmp_path), store, stub_decoder)
    assert collect_sorted_tuples(store.read("cv_words").groupBy("cv_id").count()) == [
        (0, 30_000),
        (1, 30_000),
    ]
    assert store.read("ingest_errors").count() == 1_998
    assert metrics.shuffled_bytes < 500_000
