"""Differences between consecutive snapshots of the same shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsieve.functions.text import path_segment, snapshot_time

COMPARED = ["name", "country", "country_code", "city"]


def snapshot_changes(records: DataFrame, compared=COMPARED) -> DataFrame:
    """Per file after a shop's first: ids added, removed or changed against the shop's previous file.

    Files are ordered per shop by snapshot time then path (a window over file
    metadata only); record rows are then matched with one equi-join on
    (previous file, id), so no shop's records meet in one task.
    """
    df = records.filter(F.col("id").isNotNull()).withColumn("shop", path_segment(F.col("source_path"), 2))
    first = df.groupBy("source_path", "id").agg(
        F.min_by(F.struct(*compared), F.col("record_pos")).alias("v"), F.first("shop").alias("shop")
    )
    files = records.select("source_path").distinct().withColumns({
        "shop": path_segment(F.col("source_path"), 2), "snap": snapshot_time(F.col("source_path")),
    })
    w = Window.partitionBy("shop").orderBy(F.col("snap").asc_nulls_first(), "source_path")
    pairs = files.withColumn("prev_path", F.lag("source_path").over(w)).filter(F.col("prev_path").isNotNull())
    cur = first.join(pairs.select("source_path", "prev_path"), "source_path")
    prev = first.select(F.col("source_path").alias("prev_path"), "id", F.col("v").alias("pv"))
    # Removed ids come from the previous file, keyed by the file that follows it.
    following = pairs.select(F.col("source_path").alias("cur_path"), "prev_path")
    removed = prev.join(following, "prev_path").join(
        cur.select(F.col("source_path").alias("cur_path"), "id"), ["cur_path", "id"], "left_anti"
    ).select(F.col("cur_path").alias("source_path"), "id", F.lit("removed").alias("change"))
    both = cur.join(prev, ["prev_path", "id"], "left")
    diff = F.lit(False)
    for c in compared:
        diff = diff | ~F.col("v").getField(c).eqNullSafe(F.col("pv").getField(c))
    added_or_changed = both.select(
        "source_path", "id",
        F.when(F.col("pv").isNull(), F.lit("added")).when(diff, F.lit("changed")).alias("change"),
    ).filter(F.col("change").isNotNull())
    return added_or_changed.unionByName(removed)
