"""Whole-file JSON checks, JSON Schema predicates and file verdicts on small built files.

The file bodies below are made up for the tests, including deliberately broken JSON.
"""

import json

import pytest
from pyspark.sql import functions as F

from shopsieve.functions.jsontext import inspect_body, open_envelope, read_value
from shopsieve.operators.gate import judge_incoming, triage_failed
from shopsieve.operators.jsonschema import compile_schema


@pytest.mark.parametrize("body,ok,kind", [
    ("[]", True, "array"), ('  [{"a":1}]\n', True, "array"), ('{"a":1,"a":2}', True, "object"),
    ("[NaN, Infinity, -Infinity]", True, "array"), ("﻿[1]", False, None), ("", False, None),
    ("[" * 20_000 + "]" * 20_000, True, "array"), ('{"a":' * 20_000 + "1" + "}" * 20_000, True, "object"), ("[" * 20_000, False, None),
    ("[" + "1" * 5000 + "]", True, "array"), ("[1] junk", False, None), ("{'a': 1}", False, None), ('[{"id":3,', False, None), (" [1]", False, None),
])
def test_inspect_body(body, ok, kind):
    wellformed, k, *_ = inspect_body(body)
    assert wellformed is ok
    assert k == kind


@pytest.mark.parametrize("body,found", [
    ('{"a\\u0062": [1, {"x": 2.50}], "b": 3}', (True, "ab", ["1", '{"x": 2.50}'])), ('{"": []}', (True, "", [])), ("{}", (True, None, None)),
    ('{"a": [1], "a": [2, 3]}', (True, "a", ["2", "3"])), ('{"a": "no", "b": [1]}', (True, "a", None)), ('{"a": [1],}', (False, None, None)),
    ('{"%s": [1]}' % ("k" * 20_000), (True, "k" * 20_000, ["1"])), ("[1]", (False, None, None)), (None, (False, None, None))])
def test_envelopes(body, found):
    assert open_envelope(body) == found


SCHEMA = {
    "type": "object", "required": ["id", "title"],
    "properties": {
        "id": {"type": "integer"}, "title": {"type": "string", "minLength": 1},
        "code": {"type": "string", "pattern": "^[A-Z]{2}$"}, "scope": {"enum": ["web", "global"]},
        "items": {"type": "array", "minItems": 1, "items": {"type": "object", "required": ["q"],
                  "properties": {"q": {"type": "integer", "minimum": 1}}}},
    },
}

CASES = [
    ({"id": 1, "title": "a"}, True), ({"id": 1.0, "title": "a"}, True), ({"id": "1", "title": "a"}, False),
    ({"id": True, "title": "a"}, False), ({"id": None, "title": "a"}, False), ({"title": "a"}, False),
    ({"id": 1, "title": ""}, False), ({"id": 1, "title": "a", "code": "XY"}, True),
    ({"id": 1, "title": "a", "code": "xy"}, False), ({"id": 1, "title": "a", "scope": "web"}, True),
    ({"id": 1, "title": "a", "scope": "Web"}, False), ({"id": 1, "title": "a", "items": []}, False),
    ({"id": 1, "title": "a", "items": [{"q": 2}]}, True), ({"id": 1, "title": "a", "items": [{"q": 0}]}, False),
    ({"id": 1, "title": "a", "extra": {"x": 1}}, True), ([1, 2], False), (1.5, False),
]


def test_compile_schema():
    satisfied = compile_schema(SCHEMA)
    for value, ok in CASES:
        assert satisfied(read_value(json.dumps(value))[0]) == ok, value


@pytest.mark.parametrize("number,whole", [
    ("1", True), ("-1.0", True), ("1.5", False), ("1.25e1", False), ("1.25e2", True), ("100e-2", True), ("100e-3", False), ("0e-9", True),
    ("NaN", False), ("-Infinity", False), ("9" * 5000, True), ("1e" + "9" * 5000, True), ("1e-" + "9" * 5000, False)])
def test_integers_of_any_length(number, whole):
    assert compile_schema({"type": "integer"})(read_value(number)[0]) == whole


def test_unknown_keyword_raises():
    with pytest.raises(ValueError):
        compile_schema({"type": "object", "oneOf": []})


def test_judge_incoming(spark):
    schemas = {"locations": {"type": "object", "required": ["id"], "properties": {"id": {"type": "integer"}}}}
    rows = [
        ("shops/s/incoming/locations_2026-09-01T00-00-00.json", '[{"id":1},{"id":2}]'),
        ("shops/s/incoming/locations_2026-09-02T00-00-00.json", '[{"id":1},{"id":"x"},{}]'),
        ("shops/s/incoming/locations_2026-09-03T00-00-00.json", "[]"),
        ("shops/s/incoming/locations_2026-09-04T00-00-00.json", '{"id":4}'),
        ("shops/s/incoming/locations_2026-09-05T00-00-00.json", '[{"id":3},'),
        ("shops/s/incoming/orders_2026-09-05T00-00-00.json", "[]"),
        ("shops/s/incoming/locations_2026-09-06T00-00-00.json", None),
        ("shops/s/incoming/", ""),
        ("shops/s/incoming/notes.json", "[]"),
    ]
    files = spark.createDataFrame(rows, "path string, body string").withColumns(
        {"size_bytes": F.lit(1).cast("bigint"), "modified_at": F.lit(None).cast("timestamp_ntz")})
    got = {r.path: r for r in judge_incoming(files, schemas).collect()}
    assert "shops/s/incoming/" not in got
    p = "shops/s/incoming/locations_2026-09-0{}T00-00-00.json"
    assert got[p.format(1)].zone == "processed" and got[p.format(1)].reason_code is None
    assert got[p.format(1)].dest_path == "shops/s/processed/locations_2026-09-01T00-00-00.json"
    assert (got[p.format(2)].reason_code, got[p.format(2)].bad_index) == ("schema", 1)
    assert got[p.format(3)].zone == "processed"
    assert got[p.format(4)].reason_code == "not_a_list"
    assert got[p.format(5)].reason_code == "malformed"
    assert got[p.format(6)].zone == "incoming" and got[p.format(6)].dest_path is None
    assert got["shops/s/incoming/orders_2026-09-05T00-00-00.json"].reason_code == "unknown_entity"
    assert got["shops/s/incoming/notes.json"].entity is None


def test_triage(spark):
    rows = [("shops/s/failed/products_2026-09-01T00-00-00.json", "[1]"),
            ("shops/s/failed/products_2026-09-02T00-00-00.json", "[1"),
            ("shops/s/failed/orders_2026-09-02T00-00-00.json", "{}"),
            ("shops/s/failed/products_2026-09-03T00-00-00.json", None)]
    files = spark.createDataFrame(rows, "path string, body string")
    got = {r.path: r for r in triage_failed(files).collect()}
    assert got[rows[0][0]].outcome == "repairable" and got[rows[0][0]].cleansable
    assert got[rows[1][0]].outcome == "failed-again"
    assert got[rows[1][0]].dest_path == "shops/s/failed-again/products_2026-09-02T00-00-00.json"
    assert got[rows[2][0]].outcome == "repairable" and not got[rows[2][0]].cleansable
    assert got[rows[3][0]].outcome == "unreadable"
