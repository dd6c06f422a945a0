"""JSON parsing, schema validation and canonical serialisation."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema value constraint to the type it applies to and its validator.
_KEYWORD_VALIDATORS = {
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse(text: str) -> object:
    """Parse a JSON string, normalising whole numbers to integers regardless of notation.

    Raises:
        ValueError: If the text is invalid JSON, has duplicate keys, or has no ``canonical`` form
            in UTF-8.
    """

    def parse_number(literal: str) -> float | int:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    def parse_object(pairs: list[tuple]) -> dict:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("an object repeats a key")
        return obj

    try:
        value = json.loads(
            text, parse_float=parse_number, object_pairs_hook=parse_object
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def canonical(value: object) -> str:
    """Serialise a value as JSON with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if a schema uses a keyword or type unsupported by ``iter_violations``."""
    if isinstance(schema, bool):
        return
    unsupported = (
        schema.keys()
        - _KEYWORD_VALIDATORS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
        | _get_allowed_types(schema) - _JSON_TYPES.keys()
    )
    if unsupported:
        raise ValueError(
            f"a schema uses {sorted(unsupported)}, which cannot be validated"
        )
    subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def iter_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} unexpected",)
        return
    if not any(type(value) in _JSON_TYPES[name] for name in _get_allowed_types(schema)):
        yield f"{path} type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} enum"
    if "anyOf" in schema and all(
        any(iter_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    for keyword, (json_type, is_valid) in _KEYWORD_VALIDATORS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from iter_violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )


def _get_allowed_types(schema: Mapping) -> set[str]:
    type_names = schema.get("type", _JSON_TYPES)
    return {type_names} if isinstance(type_names, str) else set(type_names)
