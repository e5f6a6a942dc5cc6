"""Recovers the complete records of landed files that are cut short or carry stray text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.functions.jsontext import inspect_body, read_elements, skip_space, text_column
from shopsieve.operators.gate import not_marker
from shopsieve.plans.outputs import run_path
from shopsieve.sources.files import write_bodies
from shopsieve.sources.tables import read_table


def _salvage(text: str) -> list[str] | None:
    """Texts of the complete elements of a malformed array, None for other bodies."""
    at = skip_space(text, 1 if text.startswith("﻿") else 0)
    if text[at:at + 1] != "[" or inspect_body(text)[0]:
        return None
    return read_elements(text, at, lambda value, start, end: text[start:end])[0]


def complete_records(body: Column) -> Column:
    """The complete elements at the start of a malformed array, as JSON texts; NULL for other bodies."""
    return text_column("array<string>", _salvage, body)


def salvage_broken_files(spark: SparkSession, root: str, out_root: str | None = None, run: RunContext | None = None) -> DataFrame:
    """One row per record recovered from malformed files of any zone.

    The records of each file are also written as a well-formed array, under the file's path below the salvaged folder, where
    the gate can read them. The broken files stay as they are.
    """
    out, run = out_root or work_dir(spark, "runs"), run or RunContext()
    files = read_table(spark, root, "landed_files").filter(not_marker(F.col("path")) & F.col("body").isNotNull())
    found = files.select("path", complete_records(F.col("body")).alias("records")).filter(F.size("records") > 0)
    body = F.concat(F.lit("["), F.array_join("records", ",\n"), F.lit("]"))
    stored = run_path(out, "manifests", "salvage", run)
    write_bodies(found.select("path", "records", F.col("path").alias("dest_path"), body.alias("body")), run_path(out, "salvaged", "files", run)).select(
        "path", "records").write.mode("overwrite").parquet(stored)
    return spark.read.schema("path string, records array<string>").parquet(stored).select("path", F.posexplode("records").alias("record_index", "record"))
