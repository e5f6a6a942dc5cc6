"""Folders of JSON Lines read with an explicit schema; lines that are no JSON object stay visible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLAT_LINE_SCHEMA = "product_id bigint, title string, price string, created_at string, email string, is_active string"


def read_json_lines(spark: SparkSession, folder: str, schema: str = FLAT_LINE_SCHEMA) -> DataFrame:
    """One row per line: source_path, the columns of ``schema``, malformed and line (the text of malformed lines).

    A line must be one complete JSON object. It is parsed as the only element of an array, because the parser would
    overlook text behind an object. Missing keys and values of another type are NULL. source_path is the folder value
    of that name if the files lie in such folders, else the file's own path.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    if "source_path" not in lines.columns:
        lines = lines.select("value", F.col("_metadata.file_path").alias("source_path"))
    wrapped = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), f"array<struct<{schema}>>", {"allowSingleQuotes": "false"})
    whole = F.regexp_like("value", F.lit(r"(?s)^[ \t\r]*\{.*\}[ \t\r]*$"))
    found = lines.select("source_path", "value", F.when(whole, wrapped).alias("found"))
    good = F.coalesce(F.size("found") == 1, F.lit(False)) & F.get("found", F.lit(0)).isNotNull()
    return found.withColumn("malformed", ~good).select(
        "source_path", F.when(good, F.get("found", F.lit(0))).alias("record"), "malformed", F.when(~good, F.col("value")).alias("line")
    ).select("source_path", "record.*", "malformed", "line")
