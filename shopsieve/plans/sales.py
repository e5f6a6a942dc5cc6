"""Orders and revenue from landed order files, each order counted once although snapshots overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.functions.datetimes import OUTPUT_PATTERN
from shopsieve.functions.text import last_segment, path_segment, snapshot_time
from shopsieve.operators.records import LINE_FIELDS, typed_records
from shopsieve.plans.history import product_price_history
from shopsieve.plans.landing import cleanse_orders
from shopsieve.sources.tables import read_table


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The valid row of every order (shop, id) from the latest snapshot that has one: its place, time and rupee total."""
    path = F.col("source_path")
    rows = cleanse_orders(spark, root).filter("reason IS NULL").select(
        path_segment(path, 2).alias("shop"), "id", snapshot_time(path).alias("snapshot_at"), "source_path", "record_pos",
        F.to_timestamp_ntz("created_at", F.lit(OUTPUT_PATTERN)).alias("created_at"), F.col("total_inr").cast("decimal(38,6)").alias("total_inr"))
    latest = F.max_by(F.struct("source_path", "record_pos", "created_at", "total_inr"), F.struct("snapshot_at", "source_path"))
    return rows.groupBy("shop", "id").agg(latest.alias("o")).select("shop", "id", "o.*")


def daily_shop_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and rupee revenue per shop and day; orders without a date form a group of their own."""
    return current_orders(spark, root).groupBy("shop", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_inr").cast("decimal(38,6)").alias("revenue_inr"))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per product, at the price in force when each order was placed.

    Price periods are laid out by day, so that an order line meets only the periods that touch its own day.
    """
    orders = current_orders(spark, root).checkpoint()
    name = last_segment(F.col("path"))
    files = read_table(spark, root, "landed_files").filter(name.startswith("orders") & name.endswith(".json") & F.col("body").isNotNull())
    lines = typed_records(files, LINE_FIELDS).select("source_path", "record_pos", F.inline("line_items"))
    lines = lines.filter("product_id IS NOT NULL AND quantity BETWEEN 1 AND 2147483647")
    lines = lines.join(orders.drop("total_inr"), ["source_path", "record_pos"]).withColumn("day", F.to_date("created_at")).checkpoint()

    last_day = lines.agg(F.max("day")).first()[0]
    periods = product_price_history(spark, root).join(lines.select("product_id").distinct(), "product_id", "left_semi")
    until = F.least(F.coalesce(F.to_date("valid_to"), F.lit(last_day).cast("date")), F.lit(last_day).cast("date"))
    periods = periods.filter(F.to_date("valid_from") <= until).select(
        "product_id", "valid_from", "valid_to", F.col("price").cast("decimal(28,13)").alias("price"),
        F.explode(F.sequence(F.to_date("valid_from"), until)).alias("day"))
    times = lines.select("product_id", "day", "created_at").distinct()
    prices = times.join(periods, ["product_id", "day"]).filter("valid_from <= created_at AND (valid_to IS NULL OR valid_to > created_at)")
    sold = lines.join(prices.select("product_id", "created_at", "price"), ["product_id", "created_at"], "left")

    # Whole rupees and their fractions are summed apart, so that no digit is lost before the end.
    count, whole = F.col("quantity").cast("decimal(10,0)"), F.floor("price").cast("decimal(15,0)")
    parts = sold.select("*", (count * whole).alias("rupees"), (count * (F.col("price") - whole).cast("decimal(13,13)")).alias("fractions"))
    units = parts.groupBy("product_id").agg(
        F.count_distinct("shop", "id").alias("orders"), F.sum("quantity").alias("units"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("quantity"))), F.lit(0)).cast("bigint").alias("priced_units"),
        (F.sum("rupees").cast("decimal(38,6)") + F.round(F.sum("fractions"), 6)).cast("decimal(38,6)").alias("revenue_inr"))
    return units
