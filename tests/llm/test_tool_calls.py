"""Tests for linking, ordering, validating and serializing tool calls. All conversations are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import lit, to_json

from tests.llm.corpus import with_clashing_columns
from tests.llm.json_schemas import find_schema_violations, random_schema, random_value
from tests.rows import physical_plan, collect_sorted_tuples
from vitaweave.llm import queries
from vitaweave.llm.json_values import parse, schema_violations
from vitaweave.llm.tool_calls import format_transcripts, link_tool_calls

SCHEMAS = {
    "messages": "conv_id long, turn long, role string, text string",
    "calls": "conv_id long, turn long, call_id string, name string, arguments string, depends_on array<string>",
    "results": "conv_id long, turn long, call_id string, content string",
    "tools": "name string, parameters string",
}
POINT_SCHEMA = {
    "type": "object",
    "properties": {"x": {"type": "integer", "minimum": 0}},
    "required": ["x"],
}


@pytest.fixture(scope="module")
def log(frame):
    """Return a factory for the named input tables, adding columns whose names collide with the operator's own."""
    extra_columns = {
        name: lit("extra")
        for name in (
            "level",
            "errors",
            "first",
            "owns_id",
            "step",
            "schema",
            "position",
        )
    }
    return lambda **rows_by_table: {
        name: with_clashing_columns(
            frame(SCHEMAS[name], *rows_by_table[name]).withColumns(extra_columns)
        )
        for name in rows_by_table
    }


def test_json_is_parsed_strictly_and_canonicalized(evaluate):
    raw_json = ' {"b": [1.0, {"z": null, "a": "\\u00e9\\n"}],\n"a": true} '
    canonical_forms = {raw_json: '{"a":true,"b":[1,{"a":"é\\n","z":null}]}'}
    canonical_forms |= dict.fromkeys(
        [
            None,
            "",
            "{",
            '{"a":1} x',
            '{"a":1}]',
            '{"a":1}}',
            "1,2",
            '{"a":1,"a":2}',
            "{'a':1}",
        ]
    )
    assert evaluate(lambda text: to_json(parse(text)), list(canonical_forms)) == list(
        canonical_forms.values()
    )


def test_numbers_are_canonicalized_without_rounding(evaluate, log):
    canonical_forms = dict.fromkeys(
        ["100", "100.0", "1e2", "1.00E+2", "10000e-2", "100." + "0" * 50], "100"
    )
    canonical_forms |= {
        "-0.0e7": "0",
        "-25e-3": "-0.025",
        "0.0125e2": "1.25",
        "1e37": "1" + "0" * 37,
        "9" * 38: "9" * 38,
    }
    canonical_forms |= dict.fromkeys(["1.5e300", "15" + "0" * 299], "1.5E300") | {
        '["1e2\\"",1e2]': '["1e2\\"",100]'
    }
    canonical_forms |= dict.fromkeys(
        ["1234567890" * 4, "1e400", "1e-400", "[1e99999999999]", "0." + "1" * 39]
    )
    assert evaluate(lambda text: to_json(parse(text)), list(canonical_forms)) == list(
        canonical_forms.values()
    )

    calls = [(1, 0, "a", "pick", "1e2"), (1, 0, "b", "pick", "1e400")]
    results = [(1, 0, "a"), (1, 0, "b")]
    linked_df = link_tool_calls(
        **log(calls=calls, results=results, tools=[("pick", '{"enum": [100.0]}')])
    )
    assert collect_sorted_tuples(linked_df, "call_id", "arguments", "errors") == [
        ("a", "100", []),
        ("b", '"1e400"', ["lossy_number"]),
    ]


def test_schema_violations_match_recursive_validator(evaluate):
    rng = random.Random(1)
    cases = [(random_value(rng, 2), random_schema(rng, 3)) for _ in range(1500)]
    pairs = [[json.dumps(part) for part in case] for case in cases]
    expected = [sorted(find_schema_violations(*case)) for case in cases]
    assert (
        evaluate(
            lambda pair: schema_violations(parse(pair[0]), parse(pair[1])),
            pairs,
            "array<string>",
        )
        == expected
    )
    assert 300 < expected.count([]) < 1200


def test_validates_values_against_nested_schemas(evaluate):
    path_schema = {
        "properties": {
            "points": {"type": "array", "items": POINT_SCHEMA, "maxItems": 2}
        },
        "additionalProperties": False,
    }
    cases = [
        (POINT_SCHEMA, {"x": 2.0, "y": None}, []),
        (POINT_SCHEMA, {"x": -1.5}, ["$.x: minimum", "$.x: type"]),
        (POINT_SCHEMA, {"x": "1"}, ["$.x: type"]),
        (POINT_SCHEMA, [], ["$: type"]),
        (
            path_schema,
            {"points": [{"x": 1}, {}], "z": 0},
            ["$.points[1].x: required", "$.z: not allowed"],
        ),
        (
            path_schema,
            {"points": [{"x": 1}, {"x": None}, {"x": 2}]},
            ["$.points: maxItems", "$.points[1].x: type"],
        ),
        ({"type": ["string", "null"], "minLength": 2}, None, []),
        ({"type": ["string", "null"], "minLength": 2}, "é", ["$: minLength"]),
        ({"type": "number", "maximum": 3}, True, ["$: type"]),
        ({"enum": [1, {"a": 1, "b": 2}]}, {"b": 2, "a": 1}, []),
        ({"enum": [1], "description": "One."}, "1", ["$: enum"]),
        (
            {"additionalProperties": {"type": "boolean"}},
            {"a": False, "b": 0},
            ["$.b: type"],
        ),
        ({"anyOf": [POINT_SCHEMA, {"type": "null"}]}, None, []),
        (
            {"items": {"anyOf": [POINT_SCHEMA, {"const": None}]}},
            [{"x": 1}, {"x": -1}, None],
            ["$[1]: anyOf"],
        ),
        ({"oneOf": [{"type": "integer"}, {"exclusiveMinimum": 0}]}, 1, ["$: oneOf"]),
        ({"items": {"pattern": "^[a-z]+$"}}, ["ab", "aB", 3], ["$[1]: pattern"]),
        ({"pattern": "("}, "a", ["$: unsupported pattern"]),
        ({"$ref": "#"}, 1, ["$: unsupported $ref"]),
    ]
    pairs = [[json.dumps(value), json.dumps(schema)] for schema, value, _ in cases]
    actual = evaluate(
        lambda pair: schema_violations(parse(pair[0]), parse(pair[1])),
        pairs,
        "array<string>",
    )
    assert actual == [expected for _, _, expected in cases]


def test_transcript_matches_handwritten_example(log):
    long_text = "x" * 300_000
    transcript_df = format_transcripts(
        **log(
            messages=[
                (1, 1, "assistant", "Done."),
                (1, 0, "user", 'Say "hi"'),
                (1, 0, "user", 'Say "hi"'),
                (),
            ],
            calls=[
                (1, 1, "a", "plot", '{"y": 0, "x": 1}', ["b"]),
                (1, 1, "b", "plot", "{}"),
            ],
            results=[(1, 2, "a", long_text), (1, 1, "b", "")],
            tools=[("plot", json.dumps(POINT_SCHEMA))],
        )
    )

    def make_call_message(call_id: str, arguments: dict) -> dict:
        function = {"name": "plot", "arguments": arguments}
        return {
            "role": "assistant",
            "tool_calls": [{"type": "function", "id": call_id, "function": function}],
        }

    expected = [
        (None, 1, {"role": None, "content": None}, []),
        (1, 1, {"role": "user", "content": 'Say "hi"'}, []),
        (1, 2, make_call_message("b", {}), ["$.x: required"]),
        (1, 3, {"role": "tool", "tool_call_id": "b", "content": ""}, ["$.x: required"]),
        (1, 4, make_call_message("a", {"y": 0, "x": 1}), []),
        (1, 5, {"role": "tool", "tool_call_id": "a", "content": long_text}, []),
        (1, 6, {"role": "assistant", "content": "Done."}, []),
    ]
    expected_serialized = [
        (*row[:2], json.dumps(row[2], sort_keys=True, separators=(",", ":")), row[3])
        for row in expected
    ]
    assert (
        collect_sorted_tuples(transcript_df, "conv_id", "position", "json", "errors")
        == expected_serialized
    )
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", physical_plan(transcript_df)
    )


def test_levels_match_longest_dependency_chain(log, many_partitions):
    rng, calls, levels = random.Random(0), [], {}
    for conv_id, call_index in (
        (conv_id, call_index) for conv_id in range(20) for call_index in range(7)
    ):
        dependencies = rng.sample(range(call_index), min(call_index, rng.randrange(3)))
        levels[conv_id, str(call_index)] = max(
            (levels[conv_id, str(dep)] + 1 for dep in dependencies), default=0
        )
        calls.append(
            (conv_id, 0, str(call_index), "any", "{}", list(map(str, dependencies)))
        )
    linked_df = link_tool_calls(**log(calls=calls, results=[], tools=[]))
    assert collect_sorted_tuples(linked_df, "conv_id", "call_id", "level") == [
        (*call_key, level) for call_key, level in levels.items()
    ]


def test_reports_all_errors_without_dropping_invalid_rows(log):
    cases = [
        ((1, 0, "fine", "any", "{}", [None]), 0, []),
        ((1, 1, "next turn", "any", "{}", ["fine", "fine"]), 0, []),
        (
            (1, 0, "ahead", "any", "{}", ["next turn", "nowhere"]),
            0,
            ["unknown_dependency", "later_dependency"],
        ),
        ((1, 0, "hen", "any", "{}", ["egg"]), None, ["cycle"]),
        ((1, 0, "egg", "any", "{}", ["hen", "fine"]), None, ["cycle"]),
        ((1, 0, "chick", "any", "{}", ["egg"]), None, ["cycle"]),
        ((1, None, "undated", "any", "{}", ["fine"]), 0, []),
        ((1, 9, "late", "any", "{}"), 0, ["early_result"]),
        ((1, 0, "nameless", None, None), 0, ["unknown_tool", "invalid_json"]),
        ((1, 0, "garbled", "broken", "{x"), 0, ["invalid_schema", "invalid_json"]),
        ((2, 0, "fine", "twofold", "{}"), 0, ["invalid_schema"]),
    ]
    unmatched_calls = [
        (1, 3, "fine", "any", "{}"),
        (1, 0, None, "any", "{}"),
        (1, 0, "open", "any", "{}"),
    ]
    results = [(call[0], 5, call[2], None) for call, _, _ in cases]
    tools = [
        ("any", "{}"),
        ("any", "{ }"),
        ("broken", "{"),
        ("twofold", "{}"),
        ("twofold", "true"),
        (None, None),
    ]
    calls = [*(call for call, _, _ in cases), cases[0][0], *unmatched_calls]
    extra_results = [
        results[0],
        (1, 6, "fine", "again"),
        (None, 0, "fine"),
        (3, 0, "fine"),
    ]
    linked_df = link_tool_calls(
        **log(calls=calls, results=[*results, *extra_results], tools=tools)
    )
    expected = [(*call[:3], level, errors) for call, level, errors in cases] + [
        (1, 3, "fine", None, ["duplicate_id", "no_result"]),
        (1, 0, None, None, ["missing_id", "no_result"]),
        (1, 0, "open", 0, ["no_result"]),
        (1, 6, "fine", None, ["duplicate_id", "no_call"]),
        (None, 0, "fine", None, ["missing_id", "no_call"]),
        (3, 0, "fine", None, ["no_call"]),
    ]
    actual = collect_sorted_tuples(
        linked_df, "conv_id", "turn", "call_id", "level", "errors"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert collect_sorted_tuples(
        linked_df.filter("call_id = 'garbled'"), "arguments"
    ) == [('"{x"',)]
    assert "ShuffledHashJoin" in physical_plan(linked_df)


def test_query_reads_log_tables_from_directory(spark, log, tmp_path):
    tables = log(
        messages=[(1, 0, "user", "Hi")],
        calls=[(1, 1, "a", "plot", "{}")],
        results=[(1, 1, "a")],
        tools=[],
    )
    for name, df in zip(
        ("conversations", "tool_calls", "tool_results", "tools"), tables.values()
    ):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    actual = collect_sorted_tuples(
        queries.logged_transcripts(spark, str(tmp_path)), "position", "role", "errors"
    )
    assert actual == [
        (1, "user", []),
        (2, "assistant", ["unknown_tool"]),
        (3, "tool", ["unknown_tool"]),
    ]


def test_empty_input_returns_no_rows(log):
    assert (
        collect_sorted_tuples(
            format_transcripts(**log(messages=[], calls=[], results=[], tools=[]))
        )
        == []
    )
