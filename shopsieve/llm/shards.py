"""Sharding by longest-processing-time scheduling: equal texts stay together, shards get near equal bytes.

A heap deals items, largest first, to the shard with the fewest bytes. Groups that weigh something against a shard
are items of their own; all others are hashed into packs. There are at most `2 * shards * GRAIN` items, whatever the
size of the table, so the heap works on a bounded list while every row stays distributed.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window, functions as F

from shopsieve.llm.storage import checkpoint

ROW_OVERHEAD = 16
GRAIN = 256


def least_loaded(items: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Shard of each (size, name): sorted by size, each item goes to the shard with the least so far."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for size, name in sorted(items, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        out[name] = shard
    return out


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and gapless slot of every row: doc_id, size, text_crc32, shard, slot.

    Rows with equal texts share a shard; rows without text form one group of size 16 each. Repeated rows get slots
    of their own. An empty table gives an empty result. Slots follow hashed blocks, then doc_id.
    """
    spark = docs.sparkSession
    rows = checkpoint(docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        F.coalesce(F.sha2("text", 256), F.lit("no text")).alias("digest")))
    n_bytes, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    grains = shards * GRAIN
    heavy = rows.groupBy("digest").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * grains >= n_bytes).select("digest", F.col("digest").alias("own"))
    rows = rows.join(F.broadcast(heavy), "digest", "left").withColumn(
        "pack", F.coalesce("own", F.pmod(F.xxhash64("digest"), F.lit(grains)).cast("string")))

    packs = rows.groupBy("pack").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    placed = least_loaded([(p.bytes, p.pack) for p in packs], shards)
    blocks = [(p.pack, placed[p.pack], 1 + p.n * grains // max(1, n_rows)) for p in packs]
    plan = spark.createDataFrame(blocks, "pack string, shard int, n_blocks long")
    rows = rows.join(F.broadcast(plan), "pack").withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    earlier = Window.partitionBy("shard").orderBy("pack", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "pack", "block").count().select(
        "pack", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("pack", "block").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("position", within).join(F.broadcast(offsets), ["pack", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("position") - 1).cast("long").alias("slot"))
