"""Classify captured pages against the blocklists and allowlists in effect at fetch time.

``entries`` is the lists' change log: ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or
``remove``), ``effective_at`` and ``expires_at``. A pattern is a host, which also matches its subdomains,
optionally followed by a path, which also matches its subpaths. A pattern with a query matches only that
exact path: a single parameter may appear among others in the URL, while multiple parameters must be
exactly the URL's, in any order. ``captures`` has ``url`` and ``fetched_at`` columns. Both sides are
normalized with :mod:`vitaweave.llm.urls` before comparison.

Only built-in expressions are used, so no Python runs on the executors. Both the interval computation and
the as-of join are partitioned by time range, so neither a hot host nor a long history overloads one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_union,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from vitaweave.llm.urls import parse_url_parts
from vitaweave.operators.ranking import with_running_aggregates
from vitaweave.operators.skew import lookup_join
from vitaweave.session import stage

# In ascending precedence. Breaks ties between simultaneous changes to an entry and between equally specific entries.
ACTIONS = ("remove", "allow", "block")

_ENTRY_KEY = ["list_name", "host", "path"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log into ``list_name, host, path, action, valid_from, valid_to`` intervals.

    ``valid_to`` is exclusive, and null for an open-ended interval. A change is valid until it expires or
    the same list changes the same pattern again. Changes without a host, a timestamp or a known action
    are ignored, and a null list name is treated as an empty string. Among otherwise identical changes,
    the one that expires last is kept.
    """
    changes = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        *parse_url_parts("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
            isnull("expires_at").alias("endless"),
            col("expires_at").cast("timestamp").alias("expires_at"),
            "action",
        ).alias("change"),
    )
    valid_changes = changes.filter(
        "host != '' AND valid_from IS NOT NULL AND change.strength > 0"
    )
    with_query = valid_changes.withColumn(
        "path", _append_query_string(col("path"), col("parameters"))
    )
    deduplicated = with_query.groupBy(*_ENTRY_KEY, "valid_from").agg(
        F.max("change").alias("change")
    )
    with_next = with_running_aggregates(
        deduplicated,
        _ENTRY_KEY,
        [desc("valid_from")],
        maxima={"next": -unix_micros("valid_from")},
    )
    valid_to = least(timestamp_micros(-col("next")), "change.expires_at").alias(
        "valid_to"
    )
    intervals = with_next.select(*_ENTRY_KEY, "change.action", "valid_from", valid_to)
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each capture's ``verdict`` and the matched entry's ``list_name, pattern, valid_from, valid_to``.

    Among the entries active at fetch time, the longest host takes precedence, then the longest path and query.
    The verdict is ``block``, ``allow`` or ``unlisted``; ``no_host`` for a null or unparseable URL, and
    ``undated`` for a null timestamp. Duplicate captures are preserved. So are all input columns, except
    those that share a name with one of the five added columns.
    """
    verdicts = _compute_verdicts(captures, entries)
    added_columns = verdicts.columns[1:]
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() not in added_columns
    )
    return verdicts.select(*passthrough_columns, *added_columns)


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the captures that :func:`classify_captures` marks as blocked, preserving all columns."""
    return (
        _compute_verdicts(captures, entries)
        .filter("verdict != 'block'")
        .select("row.*")
    )


def _compute_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    fetched_at = col("fetched_at").cast("timestamp").alias("at")
    rows = captures.select(
        struct("*").alias("row"),
        struct(*parse_url_parts("url"), fetched_at).alias("visit"),
    )
    visits = (
        rows.filter("visit.host != '' AND visit.at IS NOT NULL")
        .select("visit")
        .distinct()
    )
    active = _active_entries(visits, stage(validity_intervals(entries)))
    precedence = length("host"), length("path"), col("action") == "block", "list_name"
    entry = struct(
        *precedence,
        concat("host", "path").alias("pattern"),
        "action",
        "valid_from",
        "valid_to",
    )
    with_entry = lookup_join(
        rows, active.groupBy("visit").agg(F.max(entry).alias("entry")), "visit", "left"
    )
    invalid_reason = when(col("visit.host") == "", "no_host").when(
        isnull("visit.at"), "undated"
    )
    verdict = coalesce("entry.action", invalid_reason, lit("unlisted")).alias("verdict")
    return with_entry.select(
        "row",
        verdict,
        "entry.list_name",
        "entry.pattern",
        "entry.valid_from",
        "entry.valid_to",
    )


def _active_entries(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each visit to the interval containing its timestamp, for every entry that matches its URL.

    Visits and interval starts are sorted into one timeline per entry, where each visit takes the latest
    preceding start. This avoids pairing a visit with the entry's other intervals.
    """
    label_count = size(split("host", r"\."))
    segment_count = size(split("path", "/"))
    max_labels, max_segments = intervals.agg(
        F.max(label_count), F.max(segment_count)
    ).first()
    path = col("path")
    parameters = col("parameters")
    queries = array_append(
        transform(parameters, lambda parameter: array(parameter)), parameters
    )
    path_prefixes = _parts("path", "/", 1, least(segment_count, lit(max_segments or 1)))
    probes = (
        visits.select("visit", "visit.*")
        .withColumn(
            "host",
            explode(_parts("host", ".", -1, least(label_count, lit(max_labels or 1)))),
        )
        .withColumn(
            "path",
            explode(
                array_union(
                    path_prefixes,
                    transform(queries, lambda query: _append_query_string(path, query)),
                )
            ),
        )
        .drop("parameters")
    )
    matched = lookup_join(
        probes, intervals.select(*_ENTRY_KEY).distinct(), ["host", "path"]
    )
    interval = struct("valid_from", "valid_to", "action").alias("interval")
    starts = intervals.select(*_ENTRY_KEY, col("valid_from").alias("at"), interval)
    timeline = matched.unionByName(starts, allowMissingColumns=True)
    with_latest = with_running_aggregates(
        timeline,
        _ENTRY_KEY,
        ["at", asc_nulls_first("visit")],
        maxima={"latest": col("interval")},
    )
    is_active = "visit IS NOT NULL AND latest IS NOT NULL AND (latest.valid_to IS NULL OR at < latest.valid_to)"
    return with_latest.filter(is_active).select("visit", *_ENTRY_KEY, "latest.*")


def _parts(column: str, separator: str, direction: int, max_parts: Column) -> Column:
    """Return a delimited string's prefixes (``direction`` 1) or suffixes (-1) of 1 to ``max_parts`` parts."""
    return transform(
        sequence(lit(1), max_parts),
        lambda n: call_function(
            "substring_index", column, lit(separator), direction * n
        ),
    )


def _append_query_string(path: Column, parameters: Column) -> Column:
    return concat_ws("?", path, when(size(parameters) > 0, array_join(parameters, "&")))
