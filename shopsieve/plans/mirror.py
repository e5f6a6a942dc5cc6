"""Current copy of every shop's records, taken from the latest extraction that finished."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.plans.extract import records_of, walk_chains
from shopsieve.plans.outputs import run_path, write_json
from shopsieve.sources.files import path_exists
from shopsieve.sources.tables import read_table

MIRROR_SCHEMA = "id bigint, run_started_at timestamp_ntz, record string, shop_domain string, entity string"
SHOP = ["shop_domain", "entity"]


def read_mirror(spark: SparkSession, table_path: str) -> DataFrame:
    """All rows of the mirror. Each shop and entity also has one row without id, which names the run it holds."""
    return spark.read.schema(MIRROR_SCHEMA).parquet(table_path)


def mirror_shop_records(spark: SparkSession, root: str, table_path: str | None = None, run: RunContext | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Refresh the mirror from the recorded pages and return its records, one row per id.

    Only shops and entities with a newer complete run are replaced, so runs can be loaded in any order and twice. A
    report names what has no complete run, and how many records had no usable id. Without ``table_path`` the run
    starts a mirror of its own in the shared work folder.
    """
    run = run or RunContext()
    table_path = table_path or work_dir(spark, "tables", run.run_id, "shop_mirror")
    pages = read_table(spark, root, "api_pages")
    reached, outcome = walk_chains(pages)
    latest = outcome.filter("outcome = 'complete'").groupBy(*SHOP).agg(F.max("run_started_at").alias("run_started_at"))
    if path_exists(spark, table_path):
        stored = read_mirror(spark, table_path).filter("id IS NULL").select(*SHOP, F.col("run_started_at").alias("held"))
        latest = latest.join(stored, SHOP, "left").filter("held IS NULL OR held < run_started_at").drop("held")
    latest = latest.checkpoint()

    records = records_of(pages, reached, latest)
    best = F.max_by("record", F.struct("page_number", "record_index"))
    keys = [*SHOP, "run_started_at", "id"]
    found = records.groupBy(*keys).agg(best.alias("record"), F.count(F.lit(1)).alias("n")).checkpoint()
    marks = latest.select(*keys[:3], F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("string").alias("record"))
    rows = found.filter("id IS NOT NULL").select(*keys, "record").union(marks).hint("rebalance", *SHOP)
    rows.write.partitionBy(*SHOP).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table_path)

    report = outcome.groupBy(*SHOP).agg(F.count_if(F.col("outcome") == "complete").alias("complete_runs"))
    report = pages.select(*SHOP).distinct().join(report, SHOP, "left").fillna(0, ["complete_runs"])
    without_id = found.filter("id IS NULL").select(*SHOP, F.col("n").alias("records_without_id"))
    write_json(report.join(without_id, SHOP, "left").fillna(0, ["records_without_id"]),
               run_path(out_root or work_dir(spark, "runs"), "reports", "shop_mirror", run))
    return read_mirror(spark, table_path).filter("id IS NOT NULL").select(*SHOP, "id", "run_started_at", "record")
