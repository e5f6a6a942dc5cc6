"""Customers, orders, shop mirror, price history and JSON Lines on small rows made up for these tests."""

import json
from datetime import datetime, timedelta
from pathlib import Path

from shopsieve.config import RunContext
from shopsieve.plans import csvjobs, history, jsonlines, landing, mirror
from shopsieve.plans.outputs import count_written, run_path
from shopsieve.sources.tables import SCHEMAS

WHEN = datetime(2026, 9, 1)


def _save(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def _land(spark, folder, bodies):
    _save(spark, folder, "landed_files", [(f"shops/s/{p}", 1, WHEN, b if b is None or isinstance(b, str) else json.dumps(b)) for p, b in bodies.items()])


def test_customers(spark, scratch):
    good = {"id": 1, "email": " A@B.com", "first_name": "Ann", "last_name": 5, "created_at": "2026-09-01"}
    _land(spark, scratch, {
        "processed/customers_1.json": [good, {**good, "created_at": "soon"}, {"id": "1"}, 7, {"id": 2, "email": "x"}],
        "failed/customers_2.json": [good], "incoming/customers_3.json": [], "incoming/Customers_4.json": [good],
        "incoming/customers_5.json": "[{", "incoming/customers_6.json": None})
    run = RunContext(run_id="r")
    rows = {(r.source_path[-6], r.record_pos): r for r in landing.cleanse_customers(spark, scratch, run, f"{scratch}/out").collect()}
    assert {k: r.reason for k, r in rows.items()} == {
        ("1", 0): None, ("1", 1): "Duplicate customer id", ("1", 2): "Missing id", ("1", 3): "Missing id", ("1", 4): "Invalid email", ("2", 0): None}
    first = rows["1", 0]
    assert (first.email, first.first_name, first.last_name, first.created_at) == ("a@b.com", "Ann", None, "01/09/2026 00:00")
    assert rows["1", 1].created_at is None
    assert [count_written(spark, run_path(f"{scratch}/out", zone, "customers", run)) for zone in ("processed", "invalid", "logs")] == [2, 4, 3]


def test_order_totals(spark, scratch):
    cases = [("10", None, "10"), (12.50, "INR", "12.5"), ("$2", "USD", "165"), (2, "USD", "165"), ("\t2 ", "USD", "165"), ("$2", "INR", "165"),
             ("5", "EUR", None), ("5", 3, None), (None, None, None), ([5], None, None), ("-1", "USD", None), (True, None, None)]
    _land(spark, scratch, {"failed/orders_1.json": [{"id": i, "total_price": t, "currency": c} for i, (t, c, _) in enumerate(cases)] + [{"id": 0, "total_price": "1"}]})
    rows = sorted(landing.cleanse_orders(spark, scratch).collect(), key=lambda r: r.record_pos)
    assert [r.total_inr for r in rows] == [want for *_, want in cases] + ["1"]
    assert [r.reason for r in rows] == [None if want else "Invalid price" for *_, want in cases] + ["Duplicate order id"]


def test_orders_of_unknown_products(spark, scratch):
    order = lambda key, *products: {"id": key, "line_items": [{"product_id": p} for p in products]}
    _land(spark, scratch, {
        "incoming/orders_2026-09-01T00-00-01.json": [order(1, 5, 5, 6, 7, "5", None), order(2, 5), {"id": 3, "line_items": 4}, 9],
        "failed/ORDERS_2026-09-01T00-00-02.json": [order(1, 5), order(None, 8)],
        "failed/products_2026-09-01T00-00-02.json": [order(1, 10)]})
    _save(spark, scratch, "product_records", [("p", 0, WHEN, 6, *[None] * 8)])
    _save(spark, scratch, "flat_records", [("f", WHEN, 7, *[None] * 5), ("f", WHEN, None, *[None] * 5)])
    got = {r.product_id: (r.orders, r.files) for r in landing.orders_of_unknown_products(spark, scratch).collect()}
    assert got == {5: (2, 2), 8: (0, 1)}


def test_price_history_in_any_order(spark, scratch):
    day = lambda n: WHEN + timedelta(hours=8 * n)
    flat = lambda product, at, price: ("f", day(at), product, "t", price, "2026-09-01", "a@b.com", "yes")
    rows = [flat(1, 0, "9"), flat(1, 0, "10"), flat(1, 1, "10.0"), flat(1, 4, "5"), flat(1, 5, "bad"), flat(1, 9, "10"), flat(1, 10, "10"), flat(2, 3, "1")]
    want = {(1, day(0), day(4), "10"), (1, day(4), day(9), "5"), (1, day(9), None, "10"), (2, day(3), None, "1")}
    for part in (rows[4:], rows[:5], rows[2:3]):
        _save(spark, scratch, "flat_records", part)
        got = history.product_price_history(spark, scratch, f"{scratch}/arrivals").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_mirror_takes_the_latest_complete_run(spark, scratch):
    def page(hour, entity, ids, status=200):
        at = WHEN + timedelta(hours=hour)
        return (hour, "s.example.com", entity, at, at, f"{entity}?limit=250", status, None, json.dumps({entity: [{"id": i, "run": hour} for i in ids]}))

    run = RunContext(run_id="r")
    loads = [[page(2, "a", [1, 2, "x", 1]), page(3, "a", [9], 500), page(1, "b", [4]), page(1, "c", [1], 404)], [page(1, "a", [7]), page(2, "b", [])]]
    for rows in loads:
        _save(spark, scratch, "api_pages", rows)
        got = mirror.mirror_shop_records(spark, scratch, f"{scratch}/mirror", run, f"{scratch}/out").collect()
        if rows is loads[0]:
            assert {(r.entity, r.id, json.loads(r.record)["run"]) for r in got} == {("a", 1, 2), ("a", 2, 2), ("b", 4, 1)}
            report = spark.read.json(run_path(f"{scratch}/out", "reports", "shop_mirror", run)).collect()
            assert {r.entity: (r.complete_runs, r.records_without_id) for r in report} == {"a": (1, 1), "b": (1, 0), "c": (0, 0)}
    assert {(r.entity, r.id) for r in got} == {("a", 1), ("a", 2)}


def test_torn_lines_change_no_other(spark, scratch):
    text = {"product_id": 5, "title": " é\n \"x\" ", "price": ""}
    lines = [json.dumps(text), json.dumps(text)[:-1], '{"product_id": 1} {}', "{'product_id': 1}", "", "[]", "{}", '{"product_id": 1},{"product_id": 2}']
    Path(f"{scratch}/lines").mkdir()
    Path(f"{scratch}/lines/a.jsonl").write_text("\n".join(lines) + "\n")
    run = RunContext(run_id="r")
    got = jsonlines.load_flat_json_lines(spark, f"{scratch}/lines", run, f"{scratch}/out").collect()
    assert [r.malformed for r in got] == [False, True, True, True, True, True, False, True]
    assert (got[0].product_id, got[0].title, got[0].price, got[0].email) == (5, text["title"], "", None)
    assert all(r.product_id is None and r.source_path.endswith("a.jsonl") for r in got[1:])
    torn = spark.read.json(run_path(f"{scratch}/out", "torn_lines", "flat_records", run)).collect()
    assert sorted(r.line for r in torn) == sorted(x for x, r in zip(lines, got, strict=True) if r.malformed)


def test_judged_files_are_copied_and_audited_rows_written(spark, scratch):
    _land(spark, scratch, {
        "incoming/locations_2026-09-01T00-00-01.json": [{"id": 1}], "incoming/locations_2026-09-01T00-00-02.json": "[ 1",
        "failed/locations_2026-09-01T00-00-03.json": "{", "failed/locations_2026-09-01T00-00-04.json": []})
    _save(spark, scratch, "entity_schemas", [("locations", '{"type": "object"}', 1)])
    _save(spark, scratch, "audit_rows", [("a,1", "NULL", None, "me", "5")])
    assert landing.gate_incoming_files(spark, scratch, f"{scratch}/out").count() == 2
    assert landing.triage_failed_files(spark, scratch, f"{scratch}/out").count() == 2
    copies = {str(f.relative_to(f"{scratch}/out/zones/shops/s")): f.read_text() for f in Path(f"{scratch}/out/zones").rglob("*.json")}
    assert copies == {"processed/locations_2026-09-01T00-00-01.json": '[{"id": 1}]', "failed/locations_2026-09-01T00-00-02.json": "[ 1",
                      "failed-again/locations_2026-09-01T00-00-03.json": "{"}
    for job in (csvjobs.audit_backfill, csvjobs.audit_force):
        rows = job(spark, scratch, out_dir=f"{scratch}/{job.__name__}").collect()
        written = spark.read.option("header", True).csv(f"{scratch}/{job.__name__}").collect()
        assert [tuple(r) for r in written] == [tuple(r) for r in rows] and written[0].record_ref == "a,1"


def test_records_with_very_long_values_count_everywhere(spark, scratch):
    long = "[%s]" % json.dumps({"id": 5, "email": "a@b.com", "total_price": "2", "line_items": [{"product_id": 6}], "N": 0}).replace("0}", "9" * 5000 + "}")
    _land(spark, scratch, {"failed/customers_2026-09-01T00-00-01.json": long, "failed/orders_2026-09-01T00-00-01.json": long})
    _save(spark, scratch, "entity_schemas", [("orders", '{"properties": {"id": {}, "email": {}, "line_items": {}}}', 1)])
    for table in ("product_records", "flat_records"):
        _save(spark, scratch, table, [])
    assert [(r.id, r.reason) for r in landing.cleanse_customers(spark, scratch).collect()] == [(5, None)]
    assert [(r.id, r.total_inr, r.reason) for r in landing.cleanse_orders(spark, scratch).collect()] == [(5, "2", None)]
    assert [tuple(r) for r in landing.orders_of_unknown_products(spark, scratch).collect()] == [(6, 1, 1)]
    assert sorted(tuple(r) for r in landing.schema_drift_keys(spark, scratch).collect()) == [("orders", "N", 1, 1), ("orders", "total_price", 1, 1)]


def test_flattened_gate_copies_bodies_and_cleanses_what_passes(spark, scratch):
    product = lambda **more: {"id": 1, "title": "T", "created_at": "2026-09-01", "variants": [{"id": 2, "price": 3.50}], **more}
    _land(spark, scratch, {
        "incoming/products_2026-09-01T00-00-01.json": [product(), product(variants=[{"price": "no"}])],
        "incoming/products_2026-09-01T00-00-02.json": [product(), product(variants=[])],
        "incoming/products_2026-09-01T00-00-03.json": [product(title=None)], "incoming/products_2026-09-01T00-00-04.json": {"a": 1}})
    flat = {"required": ["product_id"], "properties": {"product_id": {"type": "integer"}, "title": {"type": "string"}, "email": {"type": "string"}}}
    _save(spark, scratch, "entity_schemas", [("flat_products", json.dumps(flat), 1)])
    run = RunContext(run_id="r")
    got = landing.gate_flattened_products(spark, scratch, f"{scratch}/out", run).orderBy("path").collect()
    assert [(r.zone, r.reason_code, r.bad_index) for r in got] == [
        ("processed", None, None), ("failed", "no_price", 1), ("failed", "schema", 0), ("failed", "not_a_list", None)]
    assert len(list(Path(f"{scratch}/out/zones/shops/s/failed").iterdir())) == 3
    assert [count_written(spark, run_path(f"{scratch}/out", zone, "flattened_products", run)) for zone in ("processed", "invalid")] == [1, 1]
