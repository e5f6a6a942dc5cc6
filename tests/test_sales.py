"""Strict cleanse, salvage, revenue and sales on small rows made up for these tests, partly from broken bodies."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from shopsieve.config import RunContext
from shopsieve.plans import sales, salvage, strict
from shopsieve.plans.outputs import read_published
from shopsieve.sources.tables import SCHEMAS

WHEN = datetime(2026, 9, 1)


def _save(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_strict_mode_publishes_whole_files_only(spark, scratch):
    row = lambda path, key=1, price="5", when="2026-09-01", email="a@b.com", flag="yes": (path, WHEN, key, "t", price, when, email, flag)
    _save(spark, scratch, "flat_records", [row("good"), row("good", key=None), row("bad"), row("bad", price="-1", email="x"), row("null", flag=None)])
    run = RunContext(run_id="r")
    got = {r.source_path: tuple(r[1:]) for r in strict.strict_cleanse_files(spark, scratch, run, f"{scratch}/out").collect()}
    assert got == {
        "good": (2, 0, True, None), "bad": (2, 1, False, "Price cannot be negative."),
        "null": (1, 1, False, "Unsupported type for boolean conversion: <class 'NoneType'>")}
    assert [read_published(spark, f"{scratch}/out", zone, "flat_records").count() for zone in ("processed", "invalid", "logs")] == [1, 1, 1]
    with pytest.raises(strict.RefusedValueError, match="Price cannot be negative"):
        strict.strict_cleanse_files(spark, scratch, run, f"{scratch}/stopped", stop=True)
    assert not Path(f"{scratch}/stopped").exists()


def test_salvage(spark, scratch):
    bodies = {
        "a": '[{"id": 1}, 2, {"id": 3', "b": "﻿ [1, 2]", "c": "[1, 23", "d": '[1, "x"', "e": "[1] more", "f": "[1, 2]", "g": '{"a": [1,', "h": "[", "i": "[1, 'x', 2]",
        "j": "[NaN 5]", "k": "[true  ", "l": None, "m": "[1,2]]", "n": "[12 "}
    _save(spark, scratch, "landed_files", [(f"shops/s/failed/{k}.json", 1, WHEN, b) for k, b in bodies.items()])
    got = {}
    for r in salvage.salvage_broken_files(spark, scratch, f"{scratch}/out", RunContext(run_id="r")).orderBy("path", "record_index").collect():
        got.setdefault(r.path[-6], []).append(json.loads(r.record))
    assert got == {"a": [{"id": 1}, 2], "b": [1, 2], "c": [1], "d": [1, "x"], "e": [1], "i": [1], "k": [True], "m": [1, 2], "n": [12]}
    written = {p.stem: json.loads(p.read_text()) for p in Path(f"{scratch}/out/salvaged").rglob("*.json")}
    assert written == got


def test_revenue_and_sales_count_each_order_once(spark, scratch):
    line = lambda product, n: {"product_id": product, "quantity": n}
    order = lambda key, total, when, *lines: {"id": key, "total_price": total, "created_at": when, "line_items": [*lines, 7, line("5", 1), line(5, 0), line(5, 1.5)]}
    files = {
        "shops/s/failed/orders_2026-09-05T00-00-00.json": [order(1, "10", "2026-09-03 10:00", line(5, 2), line(5, 1), line(6, 1)), order(2, "bad", "2026-09-03")],
        "shops/s/incoming/orders_2026-09-04T00-00-00.json": [order(1, "99", "2026-09-02"), order(2, "$2", "2026-09-04", line(5, 4))],
        "shops/t/processed/orders_2026-09-04T00-00-00.json": [order(1, "1", "soon", line(5, 1)), order(3, "3", "2026-09-01", line(5, 1))]}
    _save(spark, scratch, "landed_files", [(p, 1, WHEN, json.dumps(b)) for p, b in files.items()])
    price = lambda at, text: ("f", at, 5, "t", text, "2026-09-01", "a@b.com", "yes")
    _save(spark, scratch, "flat_records", [price(datetime(2026, 9, 2), "0.0001234567891"), price(datetime(2026, 9, 3, 10), "7.25")])
    revenue = {(r.shop, r.day): (r.orders, r.revenue_inr) for r in sales.daily_shop_revenue(spark, scratch).collect()}
    assert revenue == {("s", date(2026, 9, 3)): (1, 10), ("s", date(2026, 9, 4)): (1, 165), ("t", None): (1, 1), ("t", date(2026, 9, 1)): (1, 3)}
    sold = {r.product_id: tuple(r[1:]) for r in sales.product_sales(spark, scratch).collect()}
    assert sold == {5: (4, 9, 7, Decimal("50.75")), 6: (1, 1, 0, None)}
