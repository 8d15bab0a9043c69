"""Strict JSON parsing, canonicalization and schema validation using built-in expressions on Spark's variant type."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    format_string,
    left,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_count,
    regexp_like,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_reflect,
    when,
    xxhash64,
)

from vitaweave.llm.json_numbers import has_lossy_number, normalize_numbers

# JSON Schema keywords: combinators, all validated keywords, and annotation-only keywords.
COMBINATORS = ("allOf", "anyOf", "oneOf")
VALIDATED_KEYWORDS = (
    *(
        "type",
        "enum",
        "const",
        "pattern",
        "properties",
        "required",
        "additionalProperties",
        "items",
        *COMBINATORS,
    ),
    *(
        "minimum",
        "maximum",
        "exclusiveMinimum",
        "exclusiveMaximum",
        "minLength",
        "maxLength",
        "minItems",
        "maxItems",
    ),
)
ANNOTATION_KEYWORDS = (
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
)

# A node's ``branch`` is the id of its nearest enclosing combinator alternative, or 0 if there is none.
_NODE_TYPE = (
    "struct<id:bigint,branch:bigint,path:string,value:variant,spelled:string,"
    "keywords:map<string,variant>,forbidden:boolean>"
)
# A violation, or a pending combinator whose result depends on its ``alternatives``.
_FINDING_TYPE = "struct<branch:bigint,message:string,alternatives:array<bigint>>"
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value with no duplicate keys.

    Spark ignores trailing content, so the text is parsed inside both an array and an object: no trailer is valid in both.
    """
    wrapped = (
        concat(lit(prefix), text, lit(suffix))
        for prefix, suffix in (("[", "]"), ('{"":', "}"))
    )
    valid_in_array, valid_in_object = (
        try_parse_json(document).isNotNull() for document in wrapped
    )
    return valid_in_array & valid_in_object


def parse(text: Column) -> Column:
    """Parse JSON into a variant with normalized numbers. Return null if it is invalid or a number would be rounded."""
    return when(
        is_json(text) & ~has_lossy_number(text), try_parse_json(normalize_numbers(text))
    )


def canonical_object(**members: Column) -> Column:
    """Serialize the members as compact JSON with sorted keys. Variants already keep their keys sorted at every depth."""
    return to_json(sorted_struct(**members), {"ignoreNullFields": "false"})


def sorted_struct(**members: Column) -> Column:
    """Build a struct with fields sorted by name, for nesting inside :func:`canonical_object`."""
    return struct(*(members[name].alias(name) for name in sorted(members)))


def schema_violations(value: Column, schema: Column) -> Column:
    """Validate a value against a schema, both variants, and return sorted violations such as ``$.limit: maximum``.

    The value and schema are traversed together, breadth-first. Combinators are then resolved from the
    innermost outward, by counting their alternatives that have no violations. Unknown keywords and
    patterns that Java cannot compile are reported as ``unsupported``, so that nothing passes unchecked.
    """

    def validate_level(state: Column, _: Column) -> Column:
        findings = concat(
            state["found"], flatten(transform(state["nodes"], _validate_node))
        )
        return struct(
            flatten(transform(state["nodes"], _children)).alias("nodes"),
            findings.alias("found"),
        )

    def resolve_finding(violations: Column, finding: Column) -> Column:
        alternatives = finding["alternatives"]
        keyword = substring_index(finding["message"], " ", -1)
        valid_count = size(array_except(alternatives, violations["branch"]))
        fails = when(keyword == "allOf", valid_count < size(alternatives)).when(
            keyword == "oneOf", valid_count != 1
        )
        is_violation = alternatives.isNull() | fails.otherwise(valid_count == 0)
        return when(is_violation, array_append(violations, finding)).otherwise(
            violations
        )

    def get_root_violations(state: Column) -> Column:
        violations = aggregate(reverse(state["found"]), empty_findings, resolve_finding)
        return sort_array(
            F.filter(violations, lambda finding: finding["branch"] == 0)["message"]
        )

    nodes = F.array(_make_node(lit(0), lit(0), lit("$"), value, schema)).cast(
        f"array<{_NODE_TYPE}>"
    )
    empty_findings = F.array().cast(f"array<{_FINDING_TYPE}>")
    max_depth = regexp_count(to_json(value), lit(r"[{\[]")) + regexp_count(
        to_json(schema), lit('Of":')
    )
    initial_state = struct(nodes.alias("nodes"), empty_findings.alias("found"))
    return aggregate(
        sequence(lit(0), max_depth), initial_state, validate_level, get_root_violations
    )


def _make_node(
    node_id: Column, branch: Column, path: Column, value: Column, schema: Column
) -> Column:
    """Pair a value with its schema. Precomputes common fields, as Spark does not reuse subexpressions in lambdas."""
    keywords = _members(schema)
    forbidden = keywords.isNull() & (to_json(schema) == "false")
    return struct(
        node_id, branch, path, value, to_json(value), keywords, forbidden
    ).cast(_NODE_TYPE)


def _get_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return try_element_at(node["keywords"], lit(name)).try_cast(data_type)


def _members(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def _transform_alternatives(
    node: Column, combinator: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the id and schema of each alternative. Return null if the node lacks the combinator."""
    schemas = _get_keyword(node, combinator, "array<variant>")
    return transform(
        schemas,
        lambda schema, i: func(xxhash64(node["id"], lit(combinator), i), schema),
    )


def _children(node: Column) -> Column:
    """Return a child node for each member or item that has a subschema, and for each combinator alternative."""

    def make_child(path_segment: Column, value: Column, schema: Column) -> Column:
        return _make_node(
            xxhash64(node["id"], path_segment),
            node["branch"],
            concat(node["path"], path_segment),
            value,
            schema,
        )

    def make_member_node(entry: Column) -> Column:
        property_schema = try_element_at(
            _members(_get_keyword(node, "properties")), entry["key"]
        )
        schema = coalesce(property_schema, _get_keyword(node, "additionalProperties"))
        return make_child(concat(lit("."), entry["key"]), entry["value"], schema)

    def make_item_node(value: Column, index: Column) -> Column:
        return make_child(
            concat(lit("["), index.cast("string"), lit("]")),
            value,
            _get_keyword(node, "items"),
        )

    def make_alternative_node(branch_id: Column, schema: Column) -> Column:
        return _make_node(branch_id, branch_id, node["path"], node["value"], schema)

    members = transform(map_entries(_members(node["value"])), make_member_node)
    items = transform(node["value"].try_cast("array<variant>"), make_item_node)
    nested_nodes = when(node["spelled"].startswith("{"), members).when(
        node["spelled"].startswith("["), items
    )
    children = _concat_arrays(
        nested_nodes,
        *(
            _transform_alternatives(node, combinator, make_alternative_node)
            for combinator in COMBINATORS
        ),
    )
    return F.filter(
        children, lambda child: child["keywords"].isNotNull() | child["forbidden"]
    )


def _concat_arrays(*arrays: Column) -> Column:
    return concat(*(coalesce(array, F.array()) for array in arrays))


def _validate_node(node: Column) -> Column:
    """Return a node's findings. Each check reads its keyword first, so it short-circuits if the schema omits it."""
    value, json_text = node["value"], node["spelled"]
    type_map = map_from_arrays(
        lit(list(_TYPE_BY_FIRST_CHAR)), lit(list(_TYPE_BY_FIRST_CHAR.values()))
    )
    json_type = coalesce(
        try_element_at(type_map, left(json_text, lit(1))), lit("number")
    )
    number = when(json_type == "number", json_text.try_cast("double"))
    length = when(json_type == "string", F.length(value.try_cast("string")))
    item_count = array_size(value.try_cast("array<variant>"))
    allowed_types = split(_get_keyword(node, "type", "string"), '"')
    pattern = _get_keyword(node, "pattern", "string")
    compiled = when(
        pattern.isNotNull(),
        try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern),
    )
    # Only numbers outside the decimal range are serialized with a positive exponent, and those are always integers.
    narrowed_type = when(
        json_text.rlike(r"^-?(\d+|\d\.\d+E\d+)$"), "integer"
    ).otherwise(json_type)
    failure_conditions = {
        "not allowed": node["forbidden"],
        "type": ~arrays_overlap(allowed_types, F.array(json_type, narrowed_type)),
        "enum": ~exists(
            _get_keyword(node, "enum", "array<variant>"),
            lambda option: to_json(option) == json_text,
        ),
        "const": to_json(_get_keyword(node, "const")) != json_text,
        "pattern": when(
            compiled.isNotNull() & (json_type == "string"),
            ~regexp_like(value.try_cast("string"), pattern),
        ),
        "unsupported pattern": pattern.isNotNull() & compiled.isNull(),
        "exclusiveMinimum": _get_keyword(node, "exclusiveMinimum", "double") >= number,
        "exclusiveMaximum": _get_keyword(node, "exclusiveMaximum", "double") <= number,
    }
    for suffix, actual in (("imum", number), ("Length", length), ("Items", item_count)):
        failure_conditions[f"min{suffix}"] = (
            _get_keyword(node, f"min{suffix}", "double") > actual
        )
        failure_conditions[f"max{suffix}"] = (
            _get_keyword(node, f"max{suffix}", "double") < actual
        )

    def make_finding(
        template: str, name: Column, alternatives: Column | None = None
    ) -> Column:
        message = format_string(template, node["path"], name)
        return struct(node["branch"], message, lit(alternatives)).cast(_FINDING_TYPE)

    def make_findings(template: str, names: Column) -> Column:
        return transform(names, lambda name: make_finding(template, name))

    def make_pending_finding(combinator: str) -> Column:
        branch_ids = _transform_alternatives(
            node, combinator, lambda branch_id, _: branch_id
        )
        return when(
            branch_ids.isNotNull(),
            F.array(make_finding("%s: %s", lit(combinator), branch_ids)),
        )

    missing_keys = array_except(
        _get_keyword(node, "required", "array<string>"), map_keys(_members(value))
    )
    unknown_keywords = F.filter(
        map_keys(node["keywords"]),
        lambda name: ~name.isin(*VALIDATED_KEYWORDS, *ANNOTATION_KEYWORDS),
    )
    failed_checks = array_compact(
        F.array(
            *(when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    violations = (
        make_findings("%s: %s", failed_checks),
        make_findings("%s.%s: required", missing_keys),
        make_findings("%s: unsupported %s", unknown_keywords),
    )
    return _concat_arrays(*violations, *map(make_pending_finding, COMBINATORS))
