"""Loads folders of flat records in JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsieve.config import RunContext, work_dir
from shopsieve.plans.outputs import run_path, write_json
from shopsieve.sources.jsonlines import read_json_lines


def load_flat_json_lines(spark: SparkSession, folder: str, run: RunContext | None = None, out_root: str | None = None) -> DataFrame:
    """Typed flat records, one row per line. The text of torn lines is set aside with the name of their file."""
    lines = read_json_lines(spark, folder)
    write_json(lines.filter("malformed").select("source_path", "line"),
               run_path(out_root or work_dir(spark, "runs"), "torn_lines", "flat_records", run or RunContext()))
    return lines.drop("line")
