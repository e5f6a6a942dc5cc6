"""Strict mode of the flat cleanse: a value that a strict cleaner refuses keeps its whole file back, or stops the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext
from shopsieve.functions.datetimes import datetime_error
from shopsieve.functions.emails import email_error
from shopsieve.functions.flags import flag_error
from shopsieve.functions.prices import with_price
from shopsieve.plans.cleanse import FLAT
from shopsieve.plans.outputs import write_cleanse
from shopsieve.sources.tables import read_table


class RefusedValueError(ValueError):
    """A strict cleaner refused a value; the message is the cleaner's."""


def with_refusal(records: DataFrame) -> DataFrame:
    """source_path and message: what the first strict cleaner that refuses a value of the row says, NULL if none does."""
    rows = with_price(records.select("source_path", "price", "created_at", "email", "is_active"), "price", "p", outputs=("message",))
    refusal = F.coalesce("p_message", datetime_error(F.col("created_at")), email_error(F.col("email")), flag_error(F.col("is_active")))
    return rows.select("source_path", refusal.alias("message"))


def strict_cleanse_files(spark: SparkSession, root: str, run: RunContext | None = None, out_root: str | None = None,
                         stop: bool = False) -> DataFrame:
    """One row per flat file: its rows, those with a refused value, whether it was published and why not.

    The outputs of all published files appear together, or not at all if the job stops before its end. With ``stop`` the
    first refused value ends the job with its message, and nothing is written.
    """
    records = read_table(spark, root, "flat_records")
    files = with_refusal(records).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"), F.count("message").alias("failed_rows"), F.min("message").alias("message")).checkpoint()
    refused = files.filter("failed_rows > 0")
    if stop and (first := refused.orderBy("source_path").first()):
        raise RefusedValueError(first.message)
    good = records.join(refused.select("source_path"), "source_path", "left_anti").select(*records.columns)
    write_cleanse(FLAT.labeller(good), FLAT, good, run, out_root)
    return files.select("source_path", "rows", "failed_rows", (F.col("failed_rows") == 0).alias("published"), "message")
