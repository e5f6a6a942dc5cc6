"""JSON Schema (the keywords record checks use) compiled into predicates over parsed JSON values.

Supported: type, required, properties, additionalProperties, items, enum, const,
pattern, minLength, maxLength, minItems, maxItems, minimum, maximum,
exclusiveMinimum, exclusiveMaximum. Annotations are ignored. Any other keyword
raises, so a schema is never half-checked.

Each type-specific keyword holds trivially for values of other types, as the
specification says. ``integer`` is any number without a fraction (1.0 counts,
true and "1" do not). Values come from ``shopsieve.functions.jsontext``, so numbers may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

from shopsieve.functions.jsontext import JsonNumber, json_kind

ANNOTATIONS = {"title", "description", "$schema", "$id", "$comment", "format", "default", "examples",
               "readOnly", "writeOnly", "deprecated"}
TYPES = {"null", "boolean", "number", "string", "array", "object", "integer"}
_PARTS = re.compile(r"-?([0-9]+)(?:\.([0-9]+))?(?:[eE](-?)\+?([0-9]+))?")

Check = Callable[[Any], bool]


def is_integer(number: JsonNumber) -> bool:
    """Whether a number has no fraction, judged on its digits."""
    found = _PARTS.fullmatch(number)
    if not found:
        return False
    whole, fraction, minus, power = found.groups(default="")
    digits = (whole + fraction).rstrip("0")
    if not digits.strip("0"):
        return True
    places = len(digits) - len(whole)  # how far the last digit lies behind the point
    shift = int(power[-18:] or 0) if len(power.lstrip("0")) <= 18 else 10 ** 18
    return places <= (-shift if minus else shift)


def _equals(value: Any, literal: Any) -> bool:
    """JSON equality of a parsed value and a literal of a schema."""
    if isinstance(literal, list):
        return isinstance(value, list) and len(value) == len(literal) and all(map(_equals, value, literal))
    if isinstance(literal, dict):
        return isinstance(value, dict) and value.keys() == literal.keys() and all(_equals(value[k], literal[k]) for k in literal)
    if isinstance(literal, (int, float)) and not isinstance(literal, bool):
        return isinstance(value, JsonNumber) and float(value) == literal
    return type(value) is type(literal) and value == literal


# Each keyword that limits one kind of value: that kind, and the check for a value and the schema's limit.
_LIMITS: dict[str, tuple[str, Callable[[Any, Any], bool]]] = {
    "required": ("object", lambda v, keys: all(k in v for k in keys)),
    "minLength": ("string", lambda v, n: len(v) >= n),
    "maxLength": ("string", lambda v, n: len(v) <= n),
    "minItems": ("array", lambda v, n: len(v) >= n),
    "maxItems": ("array", lambda v, n: len(v) <= n),
    # NaN is neither below nor above a limit.
    "minimum": ("number", lambda v, n: not float(v) < n),
    "maximum": ("number", lambda v, n: not float(v) > n),
    "exclusiveMinimum": ("number", lambda v, n: not float(v) <= n),
    "exclusiveMaximum": ("number", lambda v, n: not float(v) >= n),
}
_NESTED = {"type", "enum", "const", "pattern", "properties", "additionalProperties", "items"}


def compile_schema(schema: dict | bool) -> Check:
    """A predicate that is true for values that satisfy ``schema``."""
    if isinstance(schema, bool):
        return lambda value: schema
    unknown = set(schema) - set(_LIMITS) - _NESTED - ANNOTATIONS
    if unknown:
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unknown)}")

    checks: list[tuple[str | None, Check]] = []  # the kind of value concerned (None: all) and its check
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        if set(types) - TYPES:
            raise ValueError(f"unsupported JSON Schema types {sorted(set(types) - TYPES)}")
        checks.append((None, lambda v: json_kind(v) in types or "integer" in types and isinstance(v, JsonNumber) and is_integer(v)))
    literals = [*schema.get("enum", []), *([schema["const"]] if "const" in schema else [])]
    if literals:
        checks.append((None, lambda v: any(_equals(v, x) for x in literals)))
    if "pattern" in schema:
        # A closing $ means the end of the text, not the place before a last line feed.
        found = re.compile(re.sub(r"(?<!\\)\$$", r"\\Z", schema["pattern"]), re.ASCII).search
        checks.append(("string", lambda v: found(v) is not None))
    for keyword, (kind, check) in _LIMITS.items():
        if keyword in schema:
            checks.append((kind, lambda v, check=check, limit=schema[keyword]: check(v, limit)))
    declared = {key: compile_schema(sub) for key, sub in schema.get("properties", {}).items()}
    if declared:
        checks.append(("object", lambda v: all(check(v[key]) for key, check in declared.items() if key in v)))
    if "additionalProperties" in schema:
        other = compile_schema(schema["additionalProperties"])
        checks.append(("object", lambda v: all(other(x) for key, x in v.items() if key not in declared)))
    if "items" in schema:
        item = compile_schema(schema["items"])
        checks.append(("array", lambda v: all(map(item, v))))

    def satisfied(value: Any) -> bool:
        own = json_kind(value)
        return all(check(value) for kind, check in checks if kind is None or kind == own)

    return satisfied
