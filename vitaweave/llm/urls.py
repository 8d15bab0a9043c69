"""URL normalization, so that equivalent URLs match the same list entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    try_reflect,
    url_decode,
    when,
)

_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]]*+\]|[^/?#:\\\s]*+)[^/?#\\]*+([^?#]*+)\??([^#]*+)"
)


def parse_url_parts(url: Column | str) -> list[Column]:
    """Parse a URL into ``host``, ``path`` and sorted, distinct query ``parameters``; all empty for a null URL.

    Percent-escapes are decoded, and the host is lowercased and converted to punycode. Empty, ``.`` and
    ``..`` path segments are resolved, the trailing slash is removed, and backslashes are treated as
    slashes. The scheme, user info, port and fragment are dropped.
    """
    trimmed = rtrim(coalesce(url, lit("")), lit(" \t\r\n"))
    host, path, query = (
        regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    parameters = sort_array(
        array_distinct(transform(array_remove(split(query, "&"), ""), _percent_decode))
    )
    return [
        _normalize_host(host).alias("host"),
        _normalize_path(path).alias("path"),
        parameters.alias("parameters"),
    ]


def _percent_decode(text: Column) -> Column:
    """Decode percent-escapes, preserving plus signs and any percent sign that doesn't start a valid escape."""
    escaped = replace(
        regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B")
    )
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)


def _normalize_host(host: Column) -> Column:
    """Lowercase the host and convert it to punycode, keeping the Unicode name if conversion fails."""
    decoded = _percent_decode(host)
    punycode = when(
        decoded.rlike(r"\P{ASCII}"),
        try_reflect(lit("java.net.IDN"), lit("toASCII"), decoded),
    )
    return btrim(lower(coalesce(punycode, decoded)), lit("."))


def _normalize_path(path: Column) -> Column:
    """Normalize a path. Segments are processed in reverse, so resolving ``..`` only needs a counter."""

    def prepend_segment(acc: Column, segment: Column) -> Column:
        skip_count, suffix = acc["ups"], acc["rest"]
        new_suffix = when(
            (skip_count == 0) & (segment != ".."), concat(lit("/"), segment, suffix)
        ).otherwise(suffix)
        new_skip_count = when(segment == "..", skip_count + 1).otherwise(
            greatest(skip_count - 1, lit(0))
        )
        return struct(new_skip_count.alias("ups"), new_suffix.alias("rest"))

    # Keep question marks escaped, since in a list pattern they would start the query string.
    decoded = replace(_percent_decode(path), lit("?"), lit("%3F"))
    collapsed = rtrim(
        regexp_replace(decoded, r"(?:[/\\](?:\.(?![^/\\]))?)++", "/"), lit("/")
    )
    initial = struct(lit(0).alias("ups"), lit("").alias("rest"))
    resolved = aggregate(
        reverse(array_remove(split(collapsed, "/"), "")), initial, prepend_segment
    )["rest"]
    return when(collapsed.contains("/.."), resolved).otherwise(collapsed)
