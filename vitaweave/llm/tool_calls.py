"""Convert tool-use logs into ordered, validated chat messages in canonical JSON.

Input tables (extra columns are ignored):

- ``calls``: ``conv_id, turn, call_id, name``, the ``arguments`` as a JSON string, and ``depends_on``,
  the IDs of the calls it depends on.
- ``results``: ``conv_id, turn, call_id, content``.
- ``tools``: ``name`` and the JSON Schema of its ``parameters``.
- ``messages``: ``conv_id, turn, role, text``.

Exact duplicate rows are removed. Nothing else is dropped: rows that can't be linked or validated are
returned with ``errors``. Conversations are never collected into a single task, and no Python runs on
the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    parse_json,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from vitaweave.llm.json_values import (
    canonical_object,
    is_json,
    parse,
    sorted_struct,
    schema_violations,
)
from vitaweave.operators.ranking import number_rows
from vitaweave.operators.skew import lookup_join
from vitaweave.session import stage

_CALL_KEY = ["conv_id", "call_id"]


def link_tool_calls(
    calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    """Join calls to their results, returning one row per call and one per unmatched result.

    The columns are ``conv_id, turn, call_id, has_call, name, arguments, has_result, content, level,
    errors``. ``arguments`` is canonical JSON, in which equal numbers serialize identically; input that
    is invalid JSON or has a ``lossy_number`` is encoded as a JSON string. ``level`` is 0 for a call
    with no dependencies in its own turn, and otherwise one more than the highest level among them.
    ``errors`` contains the schema violations and any of:

    - ``missing_id``: the conversation or call ID is null. ``duplicate_id``: another row with this ID
      sorts first, by turn (nulls last) and then by the remaining columns. Such rows are never linked.
    - ``no_call``, ``no_result``, and ``early_result`` for a result logged in a turn before its call.
    - ``unknown_tool``, ``invalid_json``, and ``invalid_schema`` for a schema that is invalid JSON or
      conflicts with another definition of the same tool.
    - ``lossy_number`` for a number that neither a 38-digit decimal nor a double can represent.
    - ``unknown_dependency``, ``later_dependency`` for a dependency on a later turn, and ``cycle`` for a
      call that is part of a dependency cycle or depends on one. Such a call has a null level.
    """
    calls = _mark_id_owners(
        calls.select(*_CALL_KEY, "turn", "name", "arguments", "depends_on")
    )
    results = _mark_id_owners(results.select(*_CALL_KEY, "turn", "content"))
    validated_calls = _with_schema_errors(_with_dependency_levels(calls), tools)

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select(*_CALL_KEY, struct("*").alias(name))

    call_rows = nest_columns(validated_calls, "call")
    result_rows = nest_columns(results, "result")
    joined = call_rows.filter("call.owns_id").join(
        result_rows.filter("result.owns_id").hint("shuffle_hash"), _CALL_KEY, "full"
    )
    for unlinked in (
        call_rows.filter("NOT call.owns_id"),
        result_rows.filter("NOT result.owns_id"),
    ):
        joined = joined.unionByName(unlinked, allowMissingColumns=True)
    has_ids = isnotnull("conv_id") & isnotnull("call_id")
    link_errors = _collect_errors(
        missing_id=~has_ids,
        duplicate_id=has_ids & ~coalesce("call.owns_id", "result.owns_id"),
        no_call=isnull("call"),
        no_result=isnull("result"),
        early_result=col("result.turn") < col("call.turn"),
    )
    return joined.select(
        "conv_id",
        when(isnull("call"), col("result.turn"))
        .otherwise(col("call.turn"))
        .alias("turn"),
        "call_id",
        isnotnull("call").alias("has_call"),
        "call.name",
        "call.arguments",
        isnotnull("result").alias("has_result"),
        "result.content",
        "call.level",
        concat(link_errors, coalesce("call.errors", array())).alias("errors"),
    )


def format_transcripts(
    messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    """Return ``conv_id, position, turn, role, call_id, json, errors`` for every message, call and result.

    Positions start at 1 in each conversation; rows with a null ``conv_id`` form their own group. Within
    a turn, calls are ordered by level and each level is followed by its results, so nothing precedes
    its dependencies. Calls and results with a null level come next, then the turn's message. Ties are
    broken by call ID and then by a hash. Null fields are serialized as ``null``.
    """

    def build_entry(step: int, **fields: Column) -> Column:
        serialized = canonical_object(**fields).alias("json")
        return struct(lit(step).alias("step"), fields["role"].alias("role"), serialized)

    def explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
        return df.select(
            *_CALL_KEY,
            "turn",
            "level",
            "errors",
            inline(array_compact(array(*entries))),
        )

    function = sorted_struct(name=col("name"), arguments=parse_json("arguments"))
    tool_call = sorted_struct(
        id=col("call_id"), type=lit("function"), function=function
    )
    call_entry = build_entry(0, role=lit("assistant"), tool_calls=array(tool_call))
    result_entry = build_entry(
        1, role=lit("tool"), tool_call_id=col("call_id"), content=col("content")
    )
    linked = link_tool_calls(calls, results, tools)
    tool_entries = explode_entries(
        linked, when(col("has_call"), call_entry), when(col("has_result"), result_entry)
    )
    defaults = {"call_id": lit(None), "level": lit(None), "errors": array()}
    message_rows = (
        messages.select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumns(defaults)
    )
    all_entries = tool_entries.union(
        explode_entries(
            message_rows, build_entry(2, role=col("role"), content=col("text"))
        )
    )
    turn = asc_nulls_last("turn")
    level = asc_nulls_last("level")
    step = col("step")
    order = [turn, step == 2, level, step, "call_id", xxhash64("json", "errors")]
    numbered = number_rows(
        all_entries.withColumn("chat", struct("conv_id")), ["chat"], order, "position"
    )
    return numbered.select(
        "conv_id", "position", "turn", "role", "call_id", "json", "errors"
    )


def _collect_errors(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _mark_id_owners(df: DataFrame) -> DataFrame:
    """Deduplicate the rows and set ``owns_id`` on the first row for each ID."""
    sort_key = struct(
        isnull("turn").alias("undated"),
        *(name for name in df.columns if name not in _CALL_KEY),
    )
    with_first = lookup_join(
        df.distinct(),
        df.groupBy(*_CALL_KEY).agg(F.min(sort_key).alias("first")),
        _CALL_KEY,
        "left",
    )
    return stage(
        with_first.select(
            *df.columns, sort_key.eqNullSafe(col("first")).alias("owns_id")
        )
    )


def _with_dependency_levels(calls: DataFrame) -> DataFrame:
    """Add each call's dependency ``level`` and dependency ``errors``."""
    owners = calls.filter("owns_id").withColumn(
        "turn", coalesce("turn", lit(2**63 - 1))
    )
    dependencies = owners.select(
        *_CALL_KEY,
        "turn",
        explode(array_distinct(array_compact("depends_on"))).alias("needed"),
    )
    targets = owners.select(
        "conv_id", col("call_id").alias("needed"), col("turn").alias("offered")
    )
    edges = _resolve_dependencies(
        lookup_join(dependencies, targets, ["conv_id", "needed"], "left")
    )
    has_cycle = F.max(isnull("met_at"))
    errors = _collect_errors(
        unknown_dependency=F.max(isnull("offered")),
        later_dependency=F.max(col("offered") > col("turn")),
        cycle=has_cycle,
    )
    call_levels = edges.groupBy(*_CALL_KEY).agg(
        when(~has_cycle, F.max("met_at")).alias("level"), errors.alias("errors")
    )
    joined = lookup_join(calls, call_levels, _CALL_KEY, "left")
    level = when(col("owns_id"), when(isnull("errors"), 0).otherwise(col("level")))
    return joined.withColumns(
        {"level": level, "errors": when(col("owns_id"), col("errors"))}
    )


def _resolve_dependencies(edges: DataFrame) -> DataFrame:
    """Run Kahn's algorithm on all turns at once, setting ``met_at`` to the pass that resolves each edge.

    Each pass processes only the unresolved edges, and the number of passes is the length of the longest
    call chain within a turn. ``met_at`` stays null for edges blocked by a cycle.
    """
    passes = [
        stage(
            edges.withColumn("met_at", when(~col("offered").eqNullSafe(col("turn")), 0))
        )
    ]
    previous_count = None
    while (
        unresolved_count := (unresolved := passes[-1].filter("met_at IS NULL")).count()
    ) not in (0, previous_count):
        blocked_calls = unresolved.selectExpr(
            "conv_id", "call_id AS needed", "true AS waits"
        ).distinct()
        joined = lookup_join(unresolved, blocked_calls, ["conv_id", "needed"], "left")
        passes.append(
            stage(
                joined.withColumn("met_at", when(isnull("waits"), len(passes))).drop(
                    "waits"
                )
            )
        )
        previous_count = unresolved_count
    return reduce(
        DataFrame.unionByName,
        (pass_df.filter("met_at IS NOT NULL") for pass_df in passes),
        unresolved,
    )


def _with_schema_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Canonicalize each call's ``arguments`` and append any validation failures to its ``errors``."""
    schema_json = to_json(parse(col("parameters")))
    unique_schema = when(
        (F.min(schema_json) == F.max(schema_json)) & (count(schema_json) == count("*")),
        F.min(schema_json),
    )
    schemas = tools.groupBy("name").agg(
        unique_schema.alias("schema"), lit(True).alias("declared")
    )
    parsed = lookup_join(calls, schemas, "name", "left").withColumn(
        "value", parse(col("arguments"))
    )
    parsed = parsed.withColumn("schema", parse_json("schema"))
    is_lossy = isnull("value") & is_json(col("arguments"))
    input_errors = _collect_errors(
        unknown_tool=isnull("declared"),
        invalid_schema=col("declared") & isnull("schema"),
        invalid_json=isnull("value") & ~is_lossy,
        lossy_number=is_lossy,
    )
    new_errors = when(
        size(input_errors) == 0, schema_violations(col("value"), col("schema"))
    ).otherwise(input_errors)
    arguments = to_json(coalesce("value", col("arguments").cast("variant")))
    validated = parsed.withColumns(
        {
            "errors": concat(coalesce("errors", array()), new_errors),
            "arguments": arguments,
        }
    )
    return stage(
        validated.select(
            *_CALL_KEY, "turn", "name", "arguments", "owns_id", "level", "errors"
        )
    )
