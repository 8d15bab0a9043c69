"""Parse a posting's skills field and tokenise text for skill lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

from vitaweave.functions.characters import WHITE_SPACE
from vitaweave.functions.text import find_all, or_empty, strip

_OPTIONAL_SPACE = f"{WHITE_SPACE}*+"
_ITEM = r"""(?s:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[0-9]++)"""
_LIST_LITERAL = rf"\A\[{_OPTIONAL_SPACE}(?:{_ITEM}{_OPTIONAL_SPACE}(?:,{_OPTIONAL_SPACE}|(?=\])))*+\]\z"
_QUOTING = r"""\A['"]|['"]\z|\\(['"\\])"""
_TOKEN = r"(?<!\.)[\p{L}\p{N}+#.]*[\p{L}\p{N}+#]"


def parse_skills(cell: Column | str) -> Column:
    """Parse a skills field into trimmed, lowercase items, preserving order and duplicates.

    A list literal such as ``['SQL', "A, B"]`` yields its items, including empty ones. Any other value,
    including a malformed literal, is split on ``;`` and ``,`` and its blank items are dropped.
    """
    cell = strip(or_empty(cell))
    literal_items = transform(
        find_all(cell, _ITEM),
        lambda item: lower(strip(regexp_replace(item, _QUOTING, "$1"))),
    )
    delimited_items = array_remove(
        transform(split(cell, "[;,]"), lambda item: lower(strip(item))), ""
    )
    return when(cell.rlike(_LIST_LITERAL), literal_items).otherwise(delimited_items)


def parse_clean_skills(cell: Column | str) -> Column:
    """Apply :func:`parse_skills`, strip brackets and quotes left by malformed literals, and drop empty items."""
    return array_remove(
        transform(parse_skills(cell), lambda item: strip(item, also="[]'\"")), ""
    )


def skill_set(cell: Column | str) -> Column:
    """Return the distinct items of :func:`parse_clean_skills`, sorted by code point."""
    return sort_array(array_distinct(parse_clean_skills(cell)))


def skill_tokens(text: Column | str) -> Column:
    """Extract lowercase tokens, keeping ``c++``, ``c#`` and ``.net`` intact but dropping trailing full stops."""
    return find_all(lower(text), _TOKEN)
