"""JSON bodies of landed files and API responses, read without limits on size, digits or depth.

A body follows RFC 8259 with two relaxations that real exports carry: NaN, Infinity and -Infinity are numbers, and keys
may be repeated (the last one wins). JSON white space may surround the value; a byte-order mark, empty text, single
quotes or trailing text make it malformed. Spark's own parsers are lenient in other ways, strict in these two and
refuse very long values, so bodies are read by Arrow UDFs around Python's standard parser.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from json.decoder import scanstring
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SPACE = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|NaN|-?Infinity)|true|false|null")
_WORDS = {"true": True, "false": False, "null": None}
_INTEGER = re.compile(r"-?[0-9]{1,19}")


class JsonNumber(str):
    """A JSON number as the text that was written."""


_DECODER = json.JSONDecoder(parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=JsonNumber)


def skip_space(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _read_key(text: str, at: int) -> tuple[str, int]:
    """An object's key and the place where its value starts."""
    if text[at:at + 1] != '"':
        raise ValueError("key is not a string")
    key, at = scanstring(text, at + 1)
    at = skip_space(text, at)
    if text[at:at + 1] != ":":
        raise ValueError("key without a value")
    return key, skip_space(text, at + 1)


def _read_nested(text: str, at: int) -> tuple[Any, int]:
    """Like `read_value`, for values nested deeper than Python's parser can follow: open lists and objects are kept in a list."""
    held: list[list | dict] = []
    keys: list[str | None] = []
    while True:
        mark = text[at:at + 1]
        if mark in ("[", "{") and mark:
            inner = skip_space(text, at + 1)
            if text[inner:inner + 1] != ("]" if mark == "[" else "}"):
                key, at = (None, inner) if mark == "[" else _read_key(text, inner)
                held.append([] if mark == "[" else {})
                keys.append(key)
                continue
            value, at = [] if mark == "[" else {}, inner + 1
        elif mark == '"':
            value, at = scanstring(text, at + 1)
        else:
            found = _SCALAR.match(text, at)
            if not found:
                raise ValueError("no JSON value")
            value, at = JsonNumber(found[0]) if found[1] else _WORDS[found[0]], found.end()
        while held:
            holder, following = held[-1], skip_space(text, at)
            if isinstance(holder, list):
                holder.append(value)
            else:
                holder[keys[-1]] = value
            mark = text[following:following + 1]
            if mark == ("]" if isinstance(holder, list) else "}"):
                value, at = held.pop(), following + 1
                keys.pop()
            elif mark == ",":
                at = skip_space(text, following + 1)
                if isinstance(holder, dict):
                    keys[-1], at = _read_key(text, at)
                break
            else:
                raise ValueError("list or object goes on without a comma")
        else:
            return value, at


def read_value(text: str, at: int = 0) -> tuple[Any, int]:
    """The value that starts at a place, numbers as `JsonNumber`, and its end. Raises ValueError if there is none."""
    try:
        return _DECODER.raw_decode(text, at)
    except RecursionError:
        return _read_nested(text, at)


def read_elements(text: str, at: int, use: Callable[[Any, int, int], Any]) -> tuple[list, int | None]:
    """`use(value, start, end)` of each element of the array that starts at a place, and the array's end.

    If the array breaks off, the elements before that point are returned with None as the end. The last one counts if it is
    complete, which a number at the very end of the text may not be.
    """
    found: list = []
    at = skip_space(text, at + 1)
    if text[at:at + 1] == "]":
        return found, at + 1
    while True:
        try:
            value, end = read_value(text, at)
        except ValueError:
            return found, None
        following = skip_space(text, end)
        mark = text[following:following + 1]
        if mark not in ("", ",", "]") or end == len(text) and isinstance(value, JsonNumber) and text[-1].isdigit():
            return found, None
        found.append(use(value, at, end))
        if mark != ",":
            return found, following + 1 if mark else None
        at = skip_space(text, following + 1)


def json_kind(value: Any) -> str:
    if value is None:
        return "null"
    return {bool: "boolean", JsonNumber: "number", str: "string", list: "array"}.get(type(value), "object")


def inspect_body(text: str | None, use: Callable[[Any, int, int], Any] = lambda value, start, end: None) -> tuple:
    """(wellformed, kind, number of elements, `use` of each element) for one body; the last two are None unless it is an array."""
    if text is None:
        return None, None, None, None
    start = skip_space(text, 0)
    kind, found = "array", None
    if text[start:start + 1] == "[":
        found, end = read_elements(text, start, use)
    else:
        try:
            value, end = read_value(text, start)
            kind = json_kind(value)
        except ValueError:
            end = None
    if end is None or skip_space(text, end) != len(text):
        return False, None, None, None
    return True, kind, None if found is None else len(found), found


def open_envelope(text: str | None) -> tuple[bool, str | None, list[str] | None]:
    """Whether a body is a well-formed JSON object, its first key, and the texts of the records in the array under it."""
    no = False, None, None
    at = 0 if text is None else skip_space(text, 0)
    if text is None or text[at:at + 1] != "{":
        return no
    first = records = None
    at = skip_space(text, at + 1)
    try:
        while text[at:at + 1] != "}" or first is not None:
            key, at = _read_key(text, at)
            first = key if first is None else first
            own = None
            if text[at:at + 1] == "[" and key == first:
                own, at = read_elements(text, at, lambda value, start, end: text[start:end])
                if at is None:
                    return no
            else:
                _, at = read_value(text, at)
            records = own if key == first else records
            at = skip_space(text, at)
            if text[at:at + 1] == "}":
                break
            if text[at:at + 1] != ",":
                return no
            at = skip_space(text, at + 1)
    except ValueError:
        return no
    return (True, plain_text(first), records) if skip_space(text, at + 1) == len(text) else no


# ---- values of records -------------------------------------------------------------------------

def plain_text(value: Any) -> str | None:
    """A JSON string as given, else None. Halves of surrogate pairs, which no column can hold, become question marks."""
    if type(value) is not str or value.isascii():
        return value if type(value) is str else None
    return value.encode("utf-8", "replace").decode()


def whole_number(value: Any) -> int | None:
    """A JSON integer that fits in 64 bits, else None."""
    found = int(value) if isinstance(value, JsonNumber) and _INTEGER.fullmatch(value) else None
    return found if found is not None and -(1 << 63) <= found < 1 << 63 else None


def written_text(value: Any) -> str | None:
    """A JSON string as given, a number as it was written, else None."""
    return str(value) if isinstance(value, JsonNumber) else plain_text(value)


def any_text(value: Any) -> str | None:
    """Like `written_text`, with a short stand-in for other values than null."""
    stand_ins = {"boolean": str(value).lower(), "array": "[...]", "object": "{...}"}
    return stand_ins.get(json_kind(value), written_text(value))


# ---- columns -----------------------------------------------------------------------------------

# Rows that are Python objects at a time. Bodies are long, and an Arrow batch has thousands of them.
PIECE_ROWS = 64


def row_column(kind: str, read: Callable[..., Any], *columns: Column | str) -> Column:
    """`read` of the values of each row, as a column of `kind`; structs are given as dictionaries.

    Arrow batches are read piece by piece, so that memory follows the batch as it came and not its values as Python objects.
    """
    arrow = to_arrow_type(DataType.fromDDL(kind))

    def apply(*values: pa.Array) -> pa.Array:
        pieces = [pa.array([], arrow)]
        for at in range(0, len(values[0]), PIECE_ROWS):
            rows = zip(*(v.slice(at, PIECE_ROWS).to_pylist() for v in values), strict=True)
            pieces.append(pa.array([read(*row) for row in rows], arrow))
        return pa.concat_arrays(pieces)

    return F.arrow_udf(apply, kind)(*columns)


def text_column(kind: str, read: Callable[[Any], Any], texts: Column | str) -> Column:
    """`read` of each text, in Arrow batches."""
    return row_column(kind, read, texts)


def _columns(fields: dict[str, str], read: Callable[[Any], tuple], texts: Column | str) -> Column:
    """`read` of each text as a struct of `fields` (name to type), in Arrow batches."""
    kind = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    return row_column(f"struct<{kind}>", lambda text: dict(zip(fields, read(text), strict=True)), texts)


def inspect_json(body: Column | str) -> Column:
    """What each body is: a struct of wellformed, kind and size; see `inspect_body`."""
    return _columns({"wellformed": "boolean", "kind": "string", "size": "int"}, lambda b: inspect_body(b)[:3], body)


def element_texts(body: Column | str) -> Column:
    """The texts of a body's elements, NULL unless it is a well-formed array."""
    return text_column("array<string>", lambda b: inspect_body(b, lambda value, start, end: b[start:end])[3], body)


def element_column(kind: str, read: Callable[[Any], Any], body: Column | str) -> Column:
    """`read` of each of a body's elements as an array of `kind`, NULL unless the body is a well-formed array."""
    return text_column(f"array<{kind}>", lambda b: inspect_body(b, lambda value, start, end: read(value))[3], body)


def open_envelopes(body: Column | str) -> Column:
    """What is under the first key of each body: a struct of is_object, envelope_key and records; see `open_envelope`."""
    return _columns({"is_object": "boolean", "envelope_key": "string", "records": "array<string>"}, open_envelope, body)


def read_records(texts: Column, fields: dict[str, tuple[str, Callable[[Any], Any]]]) -> Column:
    """A struct of `fields` from each record's text: name to type and reader of the value under that key.

    Missing keys and records that are no objects give what the reader makes of None.
    """
    def read(text: str | None) -> tuple:
        record = None if text is None else read_value(text)[0]
        return tuple(reader(record.get(key) if isinstance(record, dict) else None) for key, (_, reader) in fields.items())

    return _columns({key: kind for key, (kind, _) in fields.items()}, read, texts)


def record_keys(texts: Column | str) -> Column:
    """The keys of each record, NULL if it is no object."""
    def read(text: str) -> list[str | None] | None:
        record = read_value(text)[0]
        return [plain_text(key) for key in record] if isinstance(record, dict) else None

    return text_column("array<string>", read, texts)


def next_link(link: Column) -> Column:
    """URL of the first comma-separated part of a Link header that has rel="next"."""
    parts = F.filter(F.split(link, ","), lambda p: p.contains('rel="next"'))
    return F.nullif(F.regexp_extract(F.get(parts, 0), r"<([^>]*)>", 1), F.lit(""))
