"""Strict parsing, schema validation and canonical serialization of tool call JSON."""

import json
import math
import operator
from collections.abc import Iterator, Mapping
from typing import Any

MAX_DEPTH = 64

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
}
# JSON Schema min/max keywords, mapped to (applicable types, measure function, comparison operator).
_BOUNDS = {
    "minimum": ((int, float), operator.pos, operator.ge),
    "maximum": ((int, float), operator.pos, operator.le),
    "minLength": ((str,), len, operator.ge),
    "maxLength": ((str,), len, operator.le),
    "minItems": ((list,), len, operator.ge),
    "maxItems": ((list,), len, operator.le),
}
_ANNOTATIONS = {"title", "description", "default", "examples", "format", "$schema"}
_KEYWORDS = {
    "type",
    "enum",
    "properties",
    "required",
    "additionalProperties",
    "items",
    *_BOUNDS,
    *_ANNOTATIONS,
}

type Schema = Mapping[str, Any] | bool


def parse(text: str) -> Any:
    """Parse a JSON value, converting whole numbers to integers.

    Raises ``ValueError`` for invalid JSON and for input with no canonical form: duplicate keys, non-finite numbers,
    unpaired surrogates and nesting deeper than ``MAX_DEPTH``.
    """
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
        if _nesting_depth(value) > MAX_DEPTH:
            raise RecursionError
    except RecursionError:
        raise ValueError("The value is nested too deeply") from None
    to_canonical_json(value).encode()
    return value


def to_canonical_json(value: Any) -> str:
    """Serialize with sorted keys, no whitespace and minimal escaping, so equal values produce identical JSON."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema_supported(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses keywords that ``iter_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := sorted(set(schema) - _KEYWORDS):
        raise ValueError(f"Unsupported schema keywords: {', '.join(unsupported)}")
    for subschema in schema.get("properties", {}).values():
        check_schema_supported(subschema)
    for keyword in ("items", "additionalProperties"):
        check_schema_supported(schema.get(keyword, True))


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and failing keyword of each JSON Schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}:unexpected"]
        return
    json_type = _TYPE_NAMES.get(type(value), "null")
    allowed_types = schema.get("type", [])
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if (
        allowed_types
        and json_type not in allowed_types
        and not (json_type == "integer" and "number" in allowed_types)
    ):
        yield f"{path}:type"
        return
    if "enum" in schema and (value, json_type == "boolean") not in [
        (x, type(x) is bool) for x in schema["enum"]
    ]:
        yield f"{path}:enum"
    for keyword in _BOUNDS.keys() & schema.keys():
        types, measure, compare = _BOUNDS[keyword]
        if type(value) in types and not compare(measure(value), schema[keyword]):
            yield f"{path}:{keyword}"
    if json_type == "object":
        yield from (
            f"{path}.{name}:required"
            for name in schema.get("required", [])
            if name not in value
        )
        for name, member in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(member, subschema, f"{path}.{name}")
    elif json_type == "array":
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _parse_object(members: list[tuple[str, Any]]) -> dict[str, Any]:
    obj = dict(members)
    if len(obj) < len(members):
        raise ValueError("An object repeats a name")
    return obj


def _nesting_depth(value: Any) -> int:
    if not isinstance(value, dict | list):
        return 0
    return 1 + max(
        map(_nesting_depth, value.values() if isinstance(value, dict) else value),
        default=0,
    )
