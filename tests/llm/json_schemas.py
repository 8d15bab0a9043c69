"""Random JSON value and schema generators, and a recursive reference validator."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Iterator

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
SCALARS = [None, True, False, 0, 1, -2, 0.5, 1e-7, "", "ab", "B1"]


def random_value(rng: random.Random, depth: int):
    if not depth or rng.random() < 0.4:
        return rng.choice(SCALARS)
    children = [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    return children if rng.random() < 0.5 else dict(zip(rng.sample("xyz", 2), children))


def random_schema(rng: random.Random, depth: int):
    if not depth or rng.random() < 0.1:
        return rng.random() < 0.8

    def random_subschema():
        return random_schema(rng, depth - 1)

    generators = {
        "type": lambda: rng.sample([*JSON_TYPES.values(), "number", "integer"], 4),
        "enum": lambda: rng.sample(SCALARS, 6),
        "const": lambda: random_value(rng, 1),
        "pattern": lambda: rng.choice(["^[a-z]+$", r"\d"]),
        "required": lambda: rng.sample("xyz", 1),
        "properties": lambda: {"x": random_subschema(), "y": random_subschema()},
        **dict.fromkeys(
            ("minimum", "exclusiveMaximum", "minLength", "maxItems"),
            lambda: rng.randrange(2),
        ),
        **dict.fromkeys(("items", "additionalProperties"), random_subschema),
        **dict.fromkeys(
            ("allOf", "anyOf", "oneOf"),
            lambda: [random_subschema(), random_subschema()],
        ),
    }
    return {
        keyword: generators[keyword]()
        for keyword in rng.sample(list(generators), rng.randint(1, 3))
    }


def find_schema_violations(value, schema, path: str = "$") -> Iterator[str]:
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    json_type = JSON_TYPES.get(type(value), "number")

    def equals(other) -> bool:
        return json.dumps(other, sort_keys=True) == json.dumps(value, sort_keys=True)

    def count_matches(subschemas) -> int:
        return sum(
            not any(find_schema_violations(value, subschema))
            for subschema in subschemas
        )

    validators = {
        "type": lambda type_names: json_type in type_names
        or (type(value) is int and "integer" in type_names),
        "enum": lambda options: any(map(equals, options)),
        "const": equals,
        "pattern": lambda pattern: json_type != "string" or re.search(pattern, value),
        "minimum": lambda minimum: json_type != "number" or value >= minimum,
        "exclusiveMaximum": lambda bound: json_type != "number" or value < bound,
        "minLength": lambda min_length: json_type != "string"
        or len(value) >= min_length,
        "maxItems": lambda max_items: json_type != "array" or len(value) <= max_items,
        "allOf": lambda subschemas: count_matches(subschemas) == len(subschemas),
        "anyOf": count_matches,
        "oneOf": lambda subschemas: count_matches(subschemas) == 1,
    }
    yield from (
        f"{path}: {keyword}"
        for keyword in schema
        if keyword in validators and not validators[keyword](schema[keyword])
    )
    if json_type == "array":
        for i, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{i}]"
            )
    if json_type == "object":
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", [])
            if name not in value
        )
        for name, member in value.items():
            property_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_schema_violations(member, property_schema, f"{path}.{name}")
