"""Fixtures for the document processing tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENTS_SCHEMA, with_clashing_columns
from vitaweave.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds multi-partition documents from tuples, with extra columns to test name collisions."""
    return lambda *rows: with_clashing_columns(
        frame(DOCUMENTS_SCHEMA, *rows).repartition(3)
    )


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())
