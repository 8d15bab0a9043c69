"""Tests that compare ``BoundarySet`` with NumPy arrays, and infilling examples with a string-slicing reference."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import AMBIGUOUS_ID_DOCUMENTS, EDGE_CASE_DOCUMENTS, generate_text
from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from vitaweave.llm.infilling import (
    InfillingConfig,
    infilling_examples,
    restore_original_text,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
TEXTS = [
    "漢字とかな😀 " * 30_000,
    "a<b <P <S <",
    "holds <M> itself",
    "<<P",
    "S>>",
    "one\ntwo\n\n three\n" * 9_000,
]
ROWS = [
    *(
        (
            doc_id,
            TEXTS[doc_id % 6] if doc_id < 30 else generate_text(doc_id, doc_id % 9),
        )
        for doc_id in range(2, 400)
    ),
    *EDGE_CASE_DOCUMENTS,
    *AMBIGUOUS_ID_DOCUMENTS,
]


def reference_infilling_example(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sampling_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or sampling_hash % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    parts = ["".join(span) for span in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = map(str.__add__, config.sentinels, parts)
    form, context = (
        ("spm", suffix + prefix)
        if form_hash % 100 < config.spm_percent
        else ("psm", prefix + suffix)
    )
    return doc_id, len(units), form, len(parts[0]), len(parts[1]), context + middle


def test_rank_and_select_match_numpy_for_all_container_types():
    rng = np.random.default_rng(1)
    mask = np.concatenate(
        [
            rng.random(CHUNK_SIZE) < density
            for density in (0, 0.01, 0.5, 0, 0, 0.999, 1, 0.97, 0.3)
        ]
    )[:-77]
    boundaries = BoundarySet(mask)
    members = np.flatnonzero(mask)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types
    offsets = rng.permutation(len(mask) + 2 * CHUNK_SIZE)
    assert (boundaries.rank(offsets) == np.searchsorted(members, offsets)).all()
    assert (boundaries.select(np.arange(len(boundaries))[::-1]) == members[::-1]).all()
    with pytest.raises(IndexError):
        boundaries.select(np.array([len(members)]))


def test_rank_is_zero_for_empty_set():
    assert BoundarySet(np.zeros(5, bool)).rank(np.array([0, 9, 10**9])).tolist() == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50, seed=8),
        InfillingConfig("line", sentinels=("«pre»", "«mid»", "«suf»")),
    ],
    ids=lambda config: config.unit,
)
def test_examples_match_reference_and_restore_original_text(documents, infilling):
    examples_df = infilling_examples(documents(*ROWS), infilling)
    actual = collect_sorted_tuples(
        examples_df.withColumn(
            "restored", restore_original_text(col("text"), col("form"), infilling)
        )
    )
    expected = [
        (*reference_infilling_example(doc_id, text, infilling), text or "")
        for doc_id, text in ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in actual), "some equal cuts leave an empty middle"


def test_invalid_utf8_byte_counts_as_one_code_point(spark):
    invalid_utf8_df = spark.range(3, 4).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )
    assert collect_sorted_tuples(infilling_examples(invalid_utf8_df)) == [
        reference_infilling_example(3, "a�b", InfillingConfig())
    ]
    assert "Exchange" not in physical_plan(infilling_examples(invalid_utf8_df))


def test_empty_input_returns_no_examples(documents):
    examples_df = infilling_examples(documents())
    assert collect_sorted_tuples(examples_df) == []
    assert examples_df.columns == [
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "text",
    ]


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "a", "b"), ("|p|", "a", "b"), ("ab", "bc", "d")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="Sentinels"):
        InfillingConfig(sentinels=sentinels)
