"""Run outputs, recovery of failed files, keyed tables and page chains on small rows made up for these tests."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from shopsieve.config import RunContext
from shopsieve.operators.merge import newest_version, publish_version, read_current, upsert
from shopsieve.plans import cleanse as C, extract, landing, outputs
from shopsieve.plans.outputs import count_written, run_path, write_cleanse
from shopsieve.sources.tables import SCHEMAS

WHEN = datetime(2026, 9, 1)


def _locations(spark, rows):
    full = [(path, i, key, name, "X", "XY", None, None, None, None) for i, (path, key, name) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["location_records"])


def test_a_run_writes_its_own_outputs_only(spark, scratch):
    first, second = RunContext(run_id="one"), RunContext(run_id="two")
    rows = _locations(spark, [("a.json", 1, "A"), ("a.json", 1, "A"), ("b.json", None, "B")])
    for run in (first, first):
        _, log = write_cleanse(C.cleanse_locations(rows), C.LOCATIONS, rows, run, scratch)
    assert {r.source_path: (r.records_valid, r.records_invalid) for r in log.collect()} == {"a.json": (1, 1), "b.json": (0, 1)}
    good = _locations(spark, [("a.json", 5, "A")])
    files = spark.createDataFrame([("a.json",), ("empty.json",)], "source_path string")
    _, log = write_cleanse(C.cleanse_locations(good), C.LOCATIONS, files, second, scratch)
    assert {r.source_path: r.records_total for r in log.collect()} == {"a.json": 1, "empty.json": 0}
    count = lambda zone, run: count_written(spark, run_path(scratch, zone, "locations", run))
    assert [count(zone, first) for zone in ("processed", "invalid", "logs")] == [1, 2, 2]
    assert [count(zone, second) for zone in ("processed", "invalid", "logs")] == [1, 0, 2]
    assert not Path(run_path(scratch, "invalid", "locations", second)).exists()
    row = spark.read.json(run_path(scratch, "processed", "locations", second)).first()
    assert row.created_by == "batch_user" and "reason" not in row.asDict()


def test_outputs_of_a_stopped_run_stay_hidden(spark, scratch, monkeypatch):
    rows, run = _locations(spark, [("a.json", 1, "A"), ("a.json", None, "A")]), RunContext(run_id="r")

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(outputs, "publish", stop)
    with pytest.raises(RuntimeError):
        write_cleanse(C.cleanse_locations(rows), C.LOCATIONS, rows, run, scratch)
    assert count_written(spark, run_path(scratch, "processed", "locations", run)) == 1
    assert outputs.read_published(spark, scratch, "processed", "locations") is None
    monkeypatch.undo()
    for _ in range(2):
        write_cleanse(C.cleanse_locations(rows), C.LOCATIONS, rows, run, scratch)
    assert [outputs.read_published(spark, scratch, zone, "locations").count() for zone in ("processed", "invalid", "logs")] == [1, 1, 1]
    assert outputs.read_published(spark, scratch, "processed", "locations").first().run_id == "r"


def test_files_failed_now_or_earlier_are_cleansed(spark, scratch):
    place = {"id": 1, "name": "A", "country": "X", "country_code": "XY"}
    bodies = {
        "shops/s/incoming/locations_2026-09-01T00-00-01.json": json.dumps([place, {**place, "id": "no number"}]),
        "shops/s/incoming/locations_2026-09-01T00-00-02.json": json.dumps([place]),
        "shops/s/failed/locations_2026-09-01T00-00-03.json": json.dumps([place, place]),
        "shops/s/failed/products_2026-09-01T00-00-04.json": json.dumps([{"id": 1}]),
        "shops/s/failed/products_2026-09-01T00-00-05.json": "[]",
        "shops/s/failed/products_2026-09-01T00-00-06.json": "[{",
        "shops/s/failed/orders_2026-09-01T00-00-07.json": "[]",
        "shops/s/failed/lost_2026-09-01T00-00-08.json": None,
    }
    spark.createDataFrame([(p, 1, WHEN, b) for p, b in bodies.items()], SCHEMAS["landed_files"]).write.parquet(f"{scratch}/landed_files.parquet")
    schema = json.dumps({"type": "object", "properties": {"id": {"type": "integer"}}})
    spark.createDataFrame([("locations", schema, 1)], SCHEMAS["entity_schemas"]).write.parquet(f"{scratch}/entity_schemas.parquet")
    run = RunContext(run_id="r")
    got = {r.path.split("/")[-1]: (r.outcome, r.labelled_rows) for r in landing.recover_failed_files(spark, scratch, f"{scratch}/out", run).collect()}
    assert got == {
        "locations_2026-09-01T00-00-01.json": ("cleansed", 2), "locations_2026-09-01T00-00-03.json": ("cleansed", 2),
        "products_2026-09-01T00-00-04.json": ("skipped", None),
        "products_2026-09-01T00-00-05.json": ("cleansed", 0), "products_2026-09-01T00-00-06.json": ("failed-again", None),
        "orders_2026-09-01T00-00-07.json": ("no_job", None)}
    assert count_written(spark, run_path(f"{scratch}/out", "processed", "locations", run)) == 2
    assert Path(f"{scratch}/out/zones/shops/s/failed-again/products_2026-09-01T00-00-06.json").read_text() == "[{"


def test_merges_in_any_order_give_the_same_table(spark, scratch):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (2, 1, "x"), (1, 2, "b")], "id int, at int, value string")
    parts = [rows.filter("at = 3"), rows.filter("at < 3"), rows.filter("at = 3"), rows]
    for part in parts:
        got = upsert(spark, f"{scratch}/table", part, "id", ["at"])
    assert sorted(map(tuple, got.collect())) == [(1, 3, "c"), (2, 1, "x")]
    assert newest_version(spark, f"{scratch}/table") == 4


def test_a_version_is_never_replaced(spark, scratch):
    for name in ("first", "second"):
        spark.createDataFrame([(name,)], "name string").write.parquet(f"{scratch}/{name}")
    Path(f"{scratch}/table").mkdir()
    assert publish_version(spark, f"{scratch}/first", f"{scratch}/table/v=1")
    assert not publish_version(spark, f"{scratch}/second", f"{scratch}/table/v=1")
    assert read_current(spark, f"{scratch}/table").first().name == "first"


def _page(number, entity, url, following=None, status=200, ids=(), minute=0):
    link = following and f'<{following}>; rel="next"'
    return (number, "s.example.com", entity, WHEN, WHEN.replace(minute=minute), url, status, link, json.dumps({entity: [{"id": i} for i in ids]}))


def test_page_chains_and_their_snapshots(spark, scratch):
    pages = [
        _page(1, "good", "g?limit=250", "g2", ids=[3, 1]), _page(2, "good", "g2", status=500), _page(3, "good", "g2", ids=[2], minute=5),
        _page(3, "good", "g2", ids=[2], minute=5),
        _page(4, "error", "e?limit=250", "e2", ids=[1]), _page(5, "error", "e2", status=404),
        _page(6, "gap", "m?limit=250", "m2", ids=[1]),
        _page(7, "ring", "r?limit=250", "r2", ids=[1]), _page(8, "ring", "r2", "r?limit=250", ids=[2]),
        _page(9, "none", "n?limit=250"),
    ]
    spark.createDataFrame(pages, SCHEMAS["api_pages"]).write.parquet(f"{scratch}/api_pages.parquet")
    got = {r.entity: (r.pages, r.records, r.outcome) for r in extract.follow_page_links(spark, scratch).collect()}
    assert got == {"good": (2, 3, "complete"), "error": (2, 1, "http_error"), "gap": (1, 1, "missing_page"),
                   "ring": (2, 2, "complete"), "none": (1, 0, "complete")}
    files = {r.entity: r for r in extract.land_entity_snapshots(spark, scratch, f"{scratch}/zone").collect()}
    assert {e: r.record_count for e, r in files.items()} == {"good": 3, "ring": 2}
    assert [x["id"] for x in json.loads(Path(f"{scratch}/zone/{files['good'].path}").read_text())] == [3, 1, 2]


def test_a_record_with_a_very_long_number_keeps_its_page(spark, scratch):
    body = '{"products": [{"id": 1}, {"id": 2, "n": %s}, {"id": 2}], "more": {"a": [1]}}' % ("9" * 1100)
    page = (*_page(1, "products", "p?limit=250")[:-1], body)
    spark.createDataFrame([page], SCHEMAS["api_pages"]).write.parquet(f"{scratch}/api_pages.parquet")
    assert [r.record[:8] for r in extract.extract_shop_entities(spark, scratch).orderBy("record_index").collect()] == ['{"id": 1', '{"id": 2', '{"id": 2']
    assert [(r.id, r.copies) for r in extract.extracted_duplicate_ids(spark, scratch).collect()] == [(2, 2)]
    assert [(r.envelope_key, r.record_count) for r in extract.unwrap_page_envelope(spark, scratch).collect()] == [("products", 3)]
