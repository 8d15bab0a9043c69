"""Synthetic test documents: generated text and edge-case rows."""

from __future__ import annotations

import random
import re
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "score",
    "kept",
    "start",
    "shard",
    "words",
    "ids",
    "n_words",
    "group",
    "a.b",
)

_SYLLABLES = "ba be ko lu mi na no pe ra ri sa so ta ti vu wé zö".split()
_VOCABULARY = [
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + n.bit_length() // 3))
    for n in range(1, 3000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, 3000)))


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` synthetic words sampled from a Zipf distribution."""
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def words_of(text: str | None, fold_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if fold_case
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  leading and trailing \n",
    "naïve café\u00a0no-break\u2003 em\u2028line 😀 漢字 \x00 nul \x1c\x85 end",
    "It's 1,234.5 o'clock!!  We'll   see\n\n\nwon't we?<|endoftext|> yes  <|endoftext|>",
    "again " * 300,
    "y" * 30_000,
    generate_text(7001, 40_000),
]
EDGE_CASE_DOCUMENTS = [
    (10_000 + 7 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
] + [
    (-(2**63), generate_text(7002, 30)),
    (2**63 - 1, generate_text(7003, 30)),
]
# A duplicate row, a different text with the same id, and rows with null ids.
AMBIGUOUS_ID_DOCUMENTS = [
    (1, generate_text(1, 40)),
    (1, generate_text(1, 40)),
    (1, generate_text(2, 50)),
    (None, generate_text(1, 40)),
    (None, None),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CLASHING_COLUMNS``, each with its own name as a literal value."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns),
    )
