"""Verdicts on the elements of many files in one Arrow batch."""

from pyspark.sql import functions as F

from shopsieve.functions.jsontext import PIECE_ROWS
from shopsieve.operators.gate import element_verdicts, schema_problems


def test_each_file_is_judged_by_its_own_schema(spark):
    problems = schema_problems({"words": {"type": "string"}, "numbers": {"type": "integer"}})
    rows = spark.range(2 * PIECE_ROWS + 3, numPartitions=1).select("id", F.when(F.col("id") % 2 == 0, "words").otherwise("numbers").alias("entity"))
    found = rows.select("id", element_verdicts(F.col("entity"), F.lit('["a", 1, null]'), problems).alias("valid")).collect()
    assert [r.valid for r in found] == [[r.id % 2 == 0, r.id % 2 == 1, False] for r in found] and len(found) == 2 * PIECE_ROWS + 3
