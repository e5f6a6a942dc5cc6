"""Columns that are read from long texts, a few rows of an Arrow batch at a time."""

import json

from pyspark.sql import functions as F

from shopsieve.functions.jsontext import PIECE_ROWS, element_texts, inspect_json


def test_rows_beyond_the_first_piece(spark):
    bodies = [None if i % 7 == 0 else "x" if i % 7 == 1 else json.dumps([i] * (i % 5)) for i in range(3 * PIECE_ROWS + 1)]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").coalesce(1)
    found = rows.select("i", inspect_json("body").alias("info"), element_texts("body").alias("texts")).orderBy("i").collect()
    for i, (row, body) in enumerate(zip(found, bodies, strict=True)):
        good = body not in (None, "x")
        assert row.info.wellformed == (None if body is None else good) and row.info.size == (i % 5 if good else None)
        assert row.texts == ([str(i)] * (i % 5) if good else None)
    assert rows.filter("i < 0").select(F.size(element_texts("body"))).collect() == []
