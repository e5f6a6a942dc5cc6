"""Paged API, landing folders and CSV folders on small files. All records, pages and broken bodies are made up for the tests."""

import csv
import hashlib
import io
import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from shopsieve.plans.ingest import endpoint_name, ingest_runs
from shopsieve.plans.landing_folder import parse_product_folder, sort_folder
from shopsieve.sources.csvfolder import read_csv_folder
from shopsieve.sources.files import list_files
from shopsieve.sources.jsonfolder import read_json_arrays
from shopsieve.sources.pagedapi import Page, RecordedFetch, follow_pages, read_pages, recorded_name

SCHEMAS = {"locations": {"type": "object", "required": ["id"], "properties": {"id": {"type": "integer"}}}}


def _record(folder, endpoint, url, records, following=None, status=200):
    link = following and f'<before>; rel="previous", <{following}>; rel="next"'
    Path(folder, recorded_name(endpoint, url)).write_text(json.dumps({"status": status, "link": link, "body": json.dumps({"rows": records})}))


def test_pages_are_followed_per_endpoint(spark, scratch):
    _record(scratch, "good", "g1", [1, 2], "g2")
    _record(scratch, "good", "g2", [3], "g1")
    _record(scratch, "error", "e1", [1], "e2")
    _record(scratch, "error", "e2", [], "e3", status=500)
    _record(scratch, "gap", "m1", [1], "m2")
    rows = read_pages(spark, {"good": "g1", "error": "e1", "gap": "m1", "lost": "l1"}, RecordedFetch(scratch)).collect()
    assert sorted((r.endpoint, r.page_number, r.url, r.status, r.error is None) for r in rows) == [
        ("error", 1, "e1", 200, True), ("error", 2, "e2", 500, True), ("gap", 1, "m1", 200, True), ("gap", 2, "m2", None, False),
        ("good", 1, "g1", 200, True), ("good", 2, "g2", 200, True), ("lost", 1, "l1", None, False)]
    assert read_pages(spark, {}, RecordedFetch(scratch)).collect() == []


def test_a_failing_fetch_ends_its_endpoint_with_a_message():
    def fetch(endpoint, url):
        if url == "b":
            raise ConnectionResetError("gone")
        return Page(200, '<b>; rel="next"', "{}")

    assert [row[3:] for row in follow_pages("x", "a", fetch)] == [(200, "{}", None), (None, None, "ConnectionResetError: gone")]


def test_runs_are_ingested(spark, scratch):
    Path(scratch, "pages").mkdir()
    entities = ["locations", "orders", "customers", "products", "smart_collections"]
    starts = spark.createDataFrame([("s.example.com", datetime(2026, 9, 1), e, f"{e}1") for e in entities], "shop_domain string, run_started_at timestamp_ntz, entity string, url string")
    names = {r.entity: r.name for r in starts.select("entity", endpoint_name().alias("name")).collect()}
    _record(f"{scratch}/pages", names["locations"], "locations1", [{"id": 1}, {"id": "x"}], "more")
    _record(f"{scratch}/pages", names["locations"], "more", [{"id": 1}])
    _record(f"{scratch}/pages", names["orders"], "orders1", [])
    _record(f"{scratch}/pages", names["customers"], "customers1", [{"id": 1}], status=404)
    _record(f"{scratch}/pages", names["smart_collections"], "smart_collections1", [{"id": 1}])
    got = {r.entity: tuple(r[3:]) for r in ingest_runs(spark, starts, RecordedFetch(f"{scratch}/pages"), SCHEMAS, f"{scratch}/out").collect()}
    assert got == {
        "locations": ("failed", 3, 1, "shops/s/failed/locations_2026-09-01T00-00-00.json"), "orders": ("empty", 0, None, None),
        "customers": ("http_error", 0, None, None), "products": ("missing_page", 0, None, None),
        "smart_collections": ("failed", 1, None, "shops/s/failed/smart_collections_2026-09-01T00-00-00.json")}


def test_a_landing_folder_is_sorted_once(spark, scratch):
    name = "locations_2026-09-01T00-00-0{}.json"
    bodies = {
        f"incoming/{name.format(1)}": '  [{"id": 1}]\n', f"incoming/{name.format(2)}": '[{"id": "x"}]', f"incoming/{name.format(3)}": "﻿[]",
        f"incoming/{name.format(4)}": "", f"failed/{name.format(5)}": "[", f"failed/{name.format(6)}": "{}", f"processed/{name.format(7)}": "["}
    for path, body in bodies.items():
        target = Path(scratch, "land/shops/s", path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(body.encode())
    lost = f"incoming/{name.format(8)}"
    Path(scratch, "land/shops/s", lost).symlink_to("/proc/self/mem")  # listed, but gives no data
    assert {r.path.split("/", 2)[2] for r in list_files(spark, f"{scratch}/land").collect()} == {*bodies, lost}

    places = dict(zip(bodies, ["processed", "failed", "failed-again", "failed-again", "failed-again", "failed", "processed"], strict=True))
    got = {r.source_path.removeprefix("shops/s/"): r for r in sort_folder(spark, f"{scratch}/land", SCHEMAS, f"{scratch}/ledger").collect()}
    assert {p: r.path.split("/")[2] for p, r in got.items()} == {**places, lost: "incoming"}
    assert (got[lost].size_bytes, got[lost].sha256) == (None, None)
    for path, body in bodies.items():
        assert (got[path].size_bytes, got[path].sha256) == (len(body.encode()), hashlib.sha256(body.encode()).hexdigest())
        assert Path(scratch, "land", got[path].path).read_bytes() == body.encode()
    again = sort_folder(spark, f"{scratch}/land", SCHEMAS, f"{scratch}/ledger").collect()
    assert {r.path for r in again} == {r.path for r in got.values()} and all(r.path == r.source_path for r in again)


@pytest.mark.parametrize("range_bytes", [9, 1 << 20])
def test_json_arrays_that_cross_ranges(spark, scratch, range_bytes):
    bodies = {
        "a": [{"k": 'x"],[{\\', "n": [1, [2]]}, "é\\\\", 1.5, [], {}], "b": [], "c": [[1], [2, {"a": ","}]], "d": [7],
        "one": '[1] 2', "two": "[1][2]", "three": "[1, 2", "four": "[1,, 2]", "five": '{"a": [1]}', "six": "[1}", "seven": "", "eight": '["a]'}
    want = []
    for name, body in bodies.items():
        Path(scratch, f"{name}.json").write_text(body if isinstance(body, str) else f" {json.dumps(body, indent=1, ensure_ascii=False)}\n")
        want += [(f"{name}.json", i, e) for i, e in enumerate(body)] if isinstance(body, list) else []
    got = [(r.source_path, r.record_pos, json.loads(r.text)) for r in read_json_arrays(spark, scratch, range_bytes=range_bytes).collect()]
    assert sorted(got, key=lambda r: r[:2]) == want


def test_products_of_an_indented_file_are_read(spark, scratch):
    Path(scratch, "shops/s/failed").mkdir(parents=True)
    products = [{"id": i, "title": f"Lamp {i}", "variants": [{"id": 1, "price": "5"}]} for i in range(3)]
    Path(scratch, "shops/s/failed/products_1.json").write_text(json.dumps(products, indent=2))
    got = parse_product_folder(spark, scratch, range_bytes=50).collect()
    assert sorted((r.record_pos, r.id, r.title) for r in got) == [(i, i, f"Lamp {i}") for i in range(3)]


@pytest.mark.parametrize("range_bytes", [1, 7, 64, 1 << 20])
def test_csv_records_that_cross_ranges(spark, scratch, range_bytes):
    rng = random.Random(1)
    field = lambda: "".join(rng.choice(['a', 'é', '"', '\n', '\r\n', ',', ' ', 'NULL']) for _ in range(rng.randrange(6)))
    want = []
    for name, columns in (("a.csv", ["x", "odd `name`", "y"]), ("sub/deep/b.csv", ["y", "x"])):
        rows = [[f"{name}{i}", *(field() for _ in columns[1:])] for i in range(12)]
        text = io.StringIO(newline="")
        csv.writer(text, lineterminator=rng.choice(["\n", "\r\n"])).writerows([columns, *rows])
        path = Path(scratch, "csv", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text.getvalue().rstrip("\n") if name == "a.csv" and rows[-1][-1].isalpha() else text.getvalue(), newline="")
        want += [tuple(dict(zip(columns, r, strict=True)).get(c) for c in ("x", "odd `name`", "y")) for r in rows]
    Path(scratch, "csv/_SUCCESS").write_text("no,csv\n")
    Path(scratch, "csv/empty.csv").write_text("")
    got = read_csv_folder(spark, f"{scratch}/csv", range_bytes)
    assert got.columns == ["x", "odd `name`", "y"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_many_endpoints_share_few_tasks(spark, scratch):
    names = {f"e{i}": f"p{i}" for i in range(10 * spark.sparkContext.defaultParallelism)}
    pages = read_pages(spark, names, RecordedFetch(scratch))
    assert pages.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
    assert {(r.endpoint, r.url, r.page_number) for r in pages.collect()} == {(name, url, 1) for name, url in names.items()}
