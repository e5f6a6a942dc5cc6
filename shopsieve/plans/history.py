"""Price history of products: stored arrivals, from which the periods of every price follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.operators.merge import upsert
from shopsieve.plans.cleanse import FLAT
from shopsieve.plans.outputs import write_cleanse
from shopsieve.sources.tables import read_table


def _neighbour(rows: DataFrame, value: str, name: str, ahead: bool) -> DataFrame:
    """Add ``value`` of the product's row before (or, if ``ahead``, behind) each row in time.

    Windows span one day of one product; the border to other days is crossed by one row per day. So a product with a
    large share of all rows is spread over many tasks.
    """
    time = F.col("ingested_at").desc() if ahead else F.col("ingested_at")
    day = F.col("day").desc() if ahead else F.col("day")
    border = F.min_by if ahead else F.max_by
    days = rows.groupBy("product_id", "day").agg(border(value, "ingested_at").alias("border")).select(
        "product_id", "day", F.lag("border").over(Window.partitionBy("product_id").orderBy(day)).alias("beyond"))
    here: Column = F.lag(value).over(Window.partitionBy("product_id", "day").orderBy(time))
    return rows.withColumn(name, here).join(days, ["product_id", "day"]).withColumn(name, F.coalesce(name, "beyond")).drop("beyond")


def price_periods(arrivals: DataFrame) -> DataFrame:
    """Periods of equal price from arrivals (product_id, ingested_at, price), one row for each product and time."""
    rows = arrivals.select("product_id", "ingested_at", "price", F.col("ingested_at").cast("date").alias("day"))
    changes = _neighbour(rows, "price", "before", ahead=False).filter("before IS NULL OR before != price").drop("before")
    return _neighbour(changes, "ingested_at", "valid_to", ahead=True).select(
        "product_id", F.col("ingested_at").alias("valid_from"), "valid_to", "price")


def product_price_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Cleanse the flat records, merge the valid ones into the stored arrivals and return all price periods.

    Of several prices of a product at one time the greatest stays, so files can be merged in any order and more than
    once; a late file corrects the periods that it falls into. Without ``table_path`` the run starts a table of its
    own in the shared work folder.
    """
    records = read_table(spark, root, "flat_records")
    labelled, _ = write_cleanse(FLAT.labeller(records), FLAT, records)
    prices = labelled.filter("reason IS NULL AND ingested_at IS NOT NULL").select("product_id", "ingested_at", "price", F.col("price").cast("decimal(38,18)").alias("amount"))
    table_path = table_path or work_dir(spark, "tables", RunContext().run_id, "price_arrivals")
    return price_periods(upsert(spark, table_path, prices, ["product_id", "ingested_at"], ["amount"]))
