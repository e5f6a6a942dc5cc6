"""Takes extraction runs from a paged API through landing, the gate and the cleanse of what fails it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.plans.extract import RUN, envelope, snapshot_path, write_snapshots
from shopsieve.plans.landing import recover_files
from shopsieve.plans.landing_folder import sort_folder
from shopsieve.plans.outputs import run_path
from shopsieve.sources.files import read_files
from shopsieve.sources.pagedapi import Fetch, read_pages


def endpoint_name() -> Column:
    """Name of the endpoint of a run's entity."""
    return F.concat_ws("|", "shop_domain", F.date_format("run_started_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), "entity")


def ingest_runs(spark: SparkSession, starts: DataFrame, fetch: Fetch, schemas: dict[str, dict],
                out_root: str | None = None, run: RunContext | None = None) -> DataFrame:
    """One row for each start page (shop_domain, run_started_at, entity, url) with what became of its records.

    Pages are stored as they come. The records of each endpoint that was read to its end land as one file, which the gate
    copies to its zone; files that fail go to the cleanse of their entity. outcome is http_error, missing_page, empty,
    processed or failed. No endpoint affects another. The list of start pages is configuration and passes through the driver.
    """
    run, out = run or RunContext(), out_root or work_dir(spark, "runs")
    starts = starts.select(*RUN, "url", endpoint_name().alias("endpoint"))
    pages_path, landing = run_path(out, "pages", "api", run), run_path(out, "landing", "files", run)
    read_pages(spark, {r.endpoint: r.url for r in starts.select("endpoint", "url").collect()}, fetch).write.mode("overwrite").parquet(pages_path)
    pages = spark.read.parquet(pages_path)

    outcomes = pages.groupBy("endpoint").agg(
        F.when(F.bool_or(F.col("status") != 200), "http_error").when(F.bool_or(F.col("error").isNotNull()), "missing_page").alias("failure"))
    outcomes = starts.drop("url").join(outcomes, "endpoint").checkpoint()
    complete = pages.join(outcomes.filter("failure IS NULL").select("endpoint", *RUN), "endpoint")
    records = envelope(complete).select(*RUN, "page_number", F.posexplode("records").alias("record_index", "record"))
    landed = write_snapshots(records, landing).select(*RUN, "path").checkpoint()

    found = sort_folder(spark, landing, schemas, run_path(out, "ledger", "files", run), run) if not landed.isEmpty() else None
    rows = outcomes.withColumn("source_path", snapshot_path())
    if found is None:
        found = spark.createDataFrame([], "source_path string, path string, reason_code string, records bigint, bad_records bigint")
    failed = found.filter("reason_code IS NOT NULL").select("path")
    if not failed.isEmpty():
        recover_files(read_files(failed, landing), failed, out, run)
    rows = rows.join(found, "source_path", "left")
    outcome = F.coalesce("failure", F.when(F.col("path").isNull(), "empty").when(F.col("reason_code").isNull(), "processed").otherwise("failed"))
    return rows.select(
        *RUN[:2], "entity", outcome.alias("outcome"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "bad_records", F.col("path").alias("dest_path"))
