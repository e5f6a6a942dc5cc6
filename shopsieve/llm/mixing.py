"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key scaled by its quality weight. A source whose target exceeds its size is taken
whole as often as it fits; the rest of the target is filled with the documents of the smallest keys. The running sum
over a source is split into key ranges, so the largest source never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopsieve.llm.textscan import WORD

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
RANGES = 4096


def quality_weight(labels: DataFrame) -> DataFrame:
    """Sampling weight by label (doc_id, weight): 2 for good documents, 0.5 for bad ones. Unlabelled ones count 1."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return known.select("doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("weight"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source (source, source_size -> target), which together are all words there are.

    Sources in code point order, null last, have the weights in turn. A target stops at `max_epochs` times the
    source's size and the excess is shared by weight among the others: sources fill up in the order of size per
    weight, so the common level follows from running sums. There is one row per source here, not per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(full), F.lit(0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("ratio", F.col("cap") / F.col("weight")).withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(every))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 5) -> DataFrame:
    """Words the mix takes of every document: doc_id, size, source_size, target, taken.

    `weights` has doc_id and weight; others count 1. Whole documents are taken, so a source misses its target by half
    a document at most. Texts without words have size 0 and take nothing. Keys come from hashes: reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = rows.join(weights.select("doc_id", "weight"), "doc_id", "left").withColumn(
        "key", -F.log(uniform) / F.coalesce("weight", F.lit(1.0))).drop("weight")
    rows = rows.withColumn("range", F.floor(RANGES * (1 - F.exp(-F.col("key")))))

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    here = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("running", F.sum("size").over(here))
    rows = _by_source(_by_source(rows, ranges, "range"), targets)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("offset") + F.col("running") - F.col("size") / 2
    taken = epochs + F.when(middle <= F.col("target") - epochs * F.col("source_size"), 1).otherwise(0)
    return rows.select("doc_id", "size", "source_size", "target", (taken * F.col("size")).cast("long").alias("taken"))


def _by_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
    """Inner join on source, where null equals null, and on the other columns."""
    on: Column = left["source"].eqNullSafe(right["source"])
    for c in also:
        on = on & (left[c] == right[c])
    return left.join(right, on).drop(right["source"], *(right[c] for c in also))


def draw_mix(docs: DataFrame, weights: DataFrame, seed: int = 5) -> DataFrame:
    """The rows of docs as often as the mix takes them, with all their columns.

    Rows that share a doc_id are drawn alike. Texts without words and rows without doc_id are not drawn.
    """
    times = mix_sources(docs, weights, seed).where("taken > 0").groupBy("doc_id").agg(F.max(F.expr("taken div size")).alias("times"))
    rows = docs.select(F.col("doc_id").alias("drawn"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    drawn = rows.join(times.withColumnRenamed("doc_id", "drawn"), "drawn")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")
