"""Values at the edges of what the cleaners and the gate accept. All bodies and rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from shopsieve.functions.datetimes import normalize_datetime
from shopsieve.functions.jsontext import inspect_body, inspect_json
from shopsieve.functions.prices import with_price
from shopsieve.functions.text import strip_ws
from shopsieve.operators.gate import judge_incoming, triage_failed, with_file_info
from shopsieve.operators.records import typed_products
from shopsieve.plans.landing import late_file_report
from shopsieve.sources.csvtext import read_csv_lines, write_csv_text


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, body string").withColumns(
        {"size_bytes": F.lit(1).cast("bigint"), "modified_at": F.lit(None).cast("timestamp_ntz")})


def test_very_long_values_are_judged_like_others(spark):
    schemas = {"locations": {"type": "object", "required": ["id"], "properties": {"id": {"type": "integer"}}}}
    path = "shops/s/incoming/locations_2026-09-0{}T00-00-00.json"
    files = _files(spark, [
        (path.format(1), '[{"id":"x"},{"id":' + "1" * 1100 + "}]"),
        (path.format(2), '[{"id":1},{"id":' + "1" * 1100 + ".5}]"),
        (path.format(5), '[{"id":1},{"id":' + "1" * 1100 + "}]"),
        (path.format(3), json.dumps([{"id": "x", "note": "n" * (20 << 20)}])),
        (path.format(4), '[{"id":1,"other":' + "1" * 1100 + ',"deep":' + "[" * 5000 + "]" * 5000 + "}]"),
        ("shops/s/incoming/notes.json", "[]")])
    got = {r.path: (r.zone, r.reason_code, r.bad_index) for r in judge_incoming(files, schemas).select("path", "zone", "reason_code", "bad_index").collect()}
    assert got == {
        path.format(1): ("failed", "schema", 0), path.format(2): ("failed", "schema", 1), path.format(3): ("failed", "schema", 0),
        path.format(4): ("processed", None, None), path.format(5): ("processed", None, None),
        "shops/s/incoming/notes.json": ("failed", "unknown_entity", None)}


def test_triage_of_a_file_without_a_time_in_its_name(spark):
    assert [r.cleansable for r in triage_failed(_files(spark, [("shops/s/failed/notes.json", "[]")])).collect()] == [False]


def test_number_text_is_kept_as_written(spark):
    files = _files(spark, [("shops/s/failed/products_2026-09-01T00-00-00.json", '[{"id":1,"variants":[{"id":2,"price":12.50},{"price":"7"},3]}]')])
    [row] = typed_products(with_file_info(files)).collect()
    assert [v and (v.id, v.price) for v in row.variants] == [(2, "12.50"), (None, "7"), None]


def test_nan_beside_a_lone_surrogate(spark):
    body = '[NaN, "\\ud800"]'
    assert inspect_body(body)[:3] == (True, "array", 2)
    assert spark.createDataFrame([(body,)], "b string").select(inspect_json("b")["size"]).first()[0] == 2


@pytest.mark.parametrize("text,price", [("$1000000000000", "82500000000000"), ("$5e12", "412500000000000"), ("$1e14", None)])
def test_large_dollar_prices(spark, text, price):
    df = with_price(spark.createDataFrame([(text,)], "raw string"), "raw", "p", outputs=("is_usd", "amount", "fixed", "significant"))
    assert df.first().p_fixed == price


@pytest.mark.parametrize("text,want", [
    ("March 5, 2024", "05/03/2024 00:00"), ("March 5 2024", None), ("5 March 2024", "05/03/2024 00:00"), ("5 Mar 2024", None)])
def test_named_month_forms(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(normalize_datetime(F.col("t"))).first()[0] == want


def test_csv_lines_keep_quoted_breaks_and_rows_like_the_header(spark, scratch):
    df = spark.createDataFrame([("a\nb", 'x"y'), ("one", "two"), (" p ", None)], "one string, two string")
    write_csv_text(df, f"{scratch}/csv")
    assert {r.line for r in read_csv_lines(spark, f"{scratch}/csv").collect()} == {'"a\nb","x""y"', "one,two", " p ,"}


def test_lag_ignores_the_session_time_zone(spark, scratch):
    files = _files(spark, [("shops/s/incoming/orders_2026-10-31T12-00-00.json", "[]")]).withColumn(
        "modified_at", F.lit("2026-11-01 12:30:00").cast("timestamp_ntz"))
    files.write.parquet(f"{scratch}/landed_files.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [float(r.lag_hours) for r in late_file_report(spark, scratch).collect()] == [24.5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_product_with_a_very_long_number(spark):
    body = '[{"id": 7, "title": "T", "created_at": "2026-09-01", "n": %s, "variants": [{"id": 8, "price": 12.50}, {"id": "9", "price": "3"}, 1]}, 5]' % ("9" * 1100)
    files = spark.createDataFrame([("shops/s/incoming/products_1.json", body)], "path string, body string")
    first, second = typed_products(with_file_info(files)).orderBy("record_pos").collect()
    assert (first.id, first.title, first.status, first.created_at) == (7, "T", None, "2026-09-01")
    assert first.variants == [(8, "12.50"), (None, "3"), None]
    assert (second.id, second.variants) == (None, None)


def test_long_texts_take_linear_time(spark):
    words, spaces = "word " * 1_000_000, " " * 1_000_000
    df = spark.createDataFrame([(1, words + "5 March 2024"), (2, words), (3, f"a{spaces}b"), (4, spaces + "2024-01-02\n"), (5, "x" * 1_000_000)], "k int, t string")
    got = {r.k: (r.date, r.size) for r in df.select("k", normalize_datetime(F.col("t")).alias("date"), F.length(strip_ws(F.col("t"))).alias("size")).collect()}
    assert got == {1: ("05/03/2024 00:00", 5_000_012), 2: (None, 4_999_999), 3: (None, 1_000_002), 4: ("02/01/2024 00:00", 10), 5: (None, 1_000_000)}


@pytest.mark.parametrize("text", ["100\nrs", "12\t$", "1 0\n usd"])
def test_prices_with_line_breaks_inside(spark, text):
    df = with_price(spark.createDataFrame([(text,)], "raw string"), "raw", "p", outputs=("amount",))
    assert df.first().p_amount is None


@pytest.mark.parametrize("text,want", [
    ("05/13/2024", "13/05/2024 00:00"), ("13/05/2024", "13/05/2024 00:00"), ("13/13/2024", None), ("12-1-24 5:07", "12/01/2024 05:07"),
    ("a-1 b 5 March 2024 at 12:30 am", "05/03/2024 00:30"), ("2024-01-02t03:04:05.678+05:30", "02/01/2024 03:04")])
def test_forms_of_dates(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(normalize_datetime(F.col("t"))).first()[0] == want
