"""Cleaner value tables: the expected values are worked out by hand from the cleaning rules."""

import pytest
from pyspark.sql import functions as F

from shopsieve.functions.datetimes import datetime_error, normalize_datetime
from shopsieve.functions.emails import email_error, normalize_email
from shopsieve.functions.flags import flag_error, normalize_flag
from shopsieve.functions.prices import with_price

PRICES = [
    ("₹1,200.00", "1200", "1200", False), ("001200.00", "1200", "1200", False),
    ("$15.50", "1278.75", "1278.75", True), ("USD 100", "8250", "8250", True),
    ("1200.50", "1200.5", "1200.5", False), ("0.00", "0", "0", False), ("usd 0", "0", "0", True),
    ("2000.000000", "2000", "2000", False), ("12.34000", "12.34", "12.34", False),
    ("Rs. 4500", "4500", "4500", False), ("15$", "15", "15", False), ("10 usd", "825", "825", True),
    ("1e3", "1000", "1000", False), ("-0", "0", "0", False),
    ("123456789.126", "123456789.126", "123456789.1", False),
    ("0.000123456789123", "0.000123", "0.0001234567891", False),
    ("0.00001234567", "0.000012", "0.000012", False),
    ("-100", None, None, False), ("abc", None, None, False), ("$", None, None, True), ("nan", None, None, False),
    ("inf", None, None, False), ("1_000", None, None, False), ("1e16", None, None, False), ("", None, None, False),
]


def test_prices(spark):
    df = spark.createDataFrame([(p,) for p, *_ in PRICES], "p string")
    got = {r.p: r for r in with_price(df, "p", "x").collect()}
    for raw, fixed, sig, usd in PRICES:
        assert got[raw].x_fixed == fixed, raw
        assert got[raw].x_significant == sig, raw
        assert got[raw].x_is_usd == usd, raw


def test_price_messages(spark):
    df = spark.createDataFrame([("-100",), ("abc",), ("$",), ("12",), (None,)], "p string")
    got = {r.p: r.x_message for r in with_price(df, "p", "x", outputs=("amount", "message")).collect()}
    assert got["-100"] == "Price cannot be negative."
    assert got["abc"] == "Cannot convert price to float: 'abc'"
    assert got["$"] == "Empty price after cleaning."
    assert got["12"] is None
    assert got[None] == "Cannot convert price to float: 'None'"


DATES = [
    ("05/03/2024 14:30", "05/03/2024 14:30"), ("5-3-2024", "05/03/2024 00:00"),
    ("March 5, 2024", "05/03/2024 00:00"), ("12/25/2023", "25/12/2023 00:00"),
    ("shipped on 5 March 2024 at 2:30 pm", "05/03/2024 14:30"), ("2024-03-25T10:30:00+05:30", "25/03/2024 10:30"),
    ("2024-03-05", "05/03/2024 00:00"), ("2024-03-25T10:30:00-05:00", "25/03/2024 10:30"),
    (" 01/09/2026 00:52 ", "01/09/2026 00:52"), ("01/09/26", "01/09/2026 00:00"),
    ("updated 10 October 2026 at 12:06 am", "10/10/2026 00:06"), ("2026-09-01T00:23:52Z", "01/09/2026 00:23"),
    ("31/02/2024", None), ("unknown", None), ("", None), (None, None), ("TBD", None), ("   ", None),
]


def test_datetimes(spark):
    df = spark.createDataFrame(DATES, "raw string, want string")
    for r in df.select("raw", "want", normalize_datetime(F.col("raw")).alias("got")).collect():
        assert r.got == r.want, r.raw


def test_datetime_is_idempotent(spark):
    outputs = [w for _, w in DATES if w is not None]
    df = spark.createDataFrame([(w,) for w in outputs], "a string")
    again = [r.b for r in df.select(normalize_datetime(F.col("a")).alias("b")).collect()]
    assert sorted(again) == sorted(outputs)


def test_datetime_messages(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("x",), ("2024-03-05",)], "raw string")
    got = {r.raw: r.m for r in df.select("raw", datetime_error(F.col("raw")).alias("m")).collect()}
    assert got[None] == got[""] == "Input must be a non-empty string."
    assert got["   "] == got["x"] == "Invalid datetime or cannot parse."
    assert got["2024-03-05"] is None


def test_emails(spark):
    rows = [(" John Doe@Example.COM ", "johndoe@example.com"), ("a@b.c", None), ("a.example.com", None),
            ("josé@x.com", None), ("a@@b.com", None), (None, None), (" ab@ex.org ", "ab@ex.org")]
    df = spark.createDataFrame(rows, "raw string, want string")
    for r in df.select("raw", "want", normalize_email(F.col("raw")).alias("got"),
                       email_error(F.col("raw")).alias("m")).collect():
        assert r.got == r.want, r.raw
        assert (r.m is None) == (r.want is not None)


@pytest.mark.parametrize("raw,want", [
    ("True", True), ("1", True), ("Yes", True), (" y ", True), ("t", True), ("False", False), ("0", False),
    ("No", False), ("n", False), ("f", False), ("", False), ("2", None), ("maybe", None), ("active", None),
    (None, None),
])
def test_flags(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "raw string")
    r = df.select(normalize_flag(F.col("raw")).alias("v"), flag_error(F.col("raw")).alias("m")).first()
    assert r.v == want
    if raw is None:
        assert r.m == "Unsupported type for boolean conversion: <class 'NoneType'>"
    elif want is None:
        assert r.m == f"Invalid string for boolean conversion: '{raw}'"
    else:
        assert r.m is None
