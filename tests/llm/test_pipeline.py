"""End-to-end pipeline tests on a corpus with one target case per stage. All texts and insults are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.rows import collect_sorted_tuples

PASSAGE = generate_text(500, 60)
ITEM = generate_text(501, 16)
TEXTS = {
    **{n: generate_text(n, 80) for n in range(40)},
    **{
        n: f"{generate_text(n, 20)} nitwit {generate_text(-n - 100, 20)}"
        for n in range(40, 60)
    },
    60: f"{generate_text(60, 90)} N.I.T.W.I.T",
    61: generate_text(1, 80) + " extra",
    62: f"{generate_text(62, 50)}\n{PASSAGE}",
    63: f"{PASSAGE}\n{generate_text(63, 50)}",
    64: f"{generate_text(64, 50)} {ITEM.upper()}",
    65: None,
    66: "",
    67: generate_text(67, 30_000),
    None: generate_text(68, 30),
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in TEXTS.items()
    ]
    tables = {
        "documents": frame(
            "doc_id long, text string, lang string, source string, n_chars long",
            *rows,
            rows[2],
        ),
        "labels": frame(
            "doc_id long, toxic int", *((n, int(n >= 40)) for n in range(60))
        ),
        "benchmark": frame(
            "item_id long, text string", (0, ITEM), (1, generate_text(0, 1))
        ),
    }
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_case(spark, folder, tmp_path, library):
    encoded_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    expected_texts, input_dtypes = (
        dict(TEXTS),
        spark.read.parquet(f"{folder}/documents.parquet").dtypes,
    )
    dropped_ids = {
        "toxicity": range(40, 61),
        "near_dedup": [61],
        "substring_dedup": [],
        "decontamination": [64],
    }
    for name, _ in corpus_pipeline.STAGES[:-1]:
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in dropped_ids[name]
        }
        if name == "substring_dedup":
            expected_texts[63] = generate_text(63, 50)
        stage_df = spark.read.parquet(str(tmp_path / name))
        assert (
            stage_df.dtypes == input_dtypes
            and dict(collect_sorted_tuples(stage_df, "doc_id", "text"))
            == expected_texts
        )
        assert stage_df.filter("n_chars <=> length(text)").count() == len(
            expected_texts
        ) + (name == "toxicity")
    assert dict(collect_sorted_tuples(encoded_df, "doc_id", "ids")) == {
        n: library.encode(text or "").ids for n, text in expected_texts.items()
    }
    assert encoded_df.filter("lossless AND n_tokens = size(ids)").count() == len(
        expected_texts
    )


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_every_stage_handles_duplicate_rows(spark, folder, name, apply):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "doc_id IN (1, 65, 66, 67) OR doc_id IS NULL"
    )
    num_copies = 1 if name.endswith("dedup") else 2
    expected = [(None, num_copies), (1, num_copies), (65, 2), (66, 2), (67, num_copies)]
    assert (
        collect_sorted_tuples(
            apply(spark, docs_df.union(docs_df), folder).groupBy("doc_id").count()
        )
        == expected
    )


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [
        apply(spark, empty_df, folder).count() for _, apply in corpus_pipeline.STAGES
    ] == [0] * 5
