"""Counts, breakdowns and profiles over labelled or raw records.

Every report is an aggregation that Spark combines map-side first, so a hot key
(one product id can hold a tenth of all rows) is reduced inside each task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsieve.functions.text import NULL_LIKE_WORDS, path_segment, strip_ws


def _union_labelled(labelled: Mapping[str, DataFrame], extra: Sequence[str] = ()) -> DataFrame:
    frames = [df.select(F.lit(entity).alias("entity"), "reason", *extra) for entity, df in labelled.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def record_counts(labelled: Mapping[str, DataFrame]) -> DataFrame:
    """Total, valid and rejected rows per entity (one aggregation per entity, then a union)."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("records_total"),
            F.count_if(F.col("reason").isNull()).alias("records_valid"),
        ).select(
            F.lit(entity).alias("entity"),
            "records_total",
            "records_valid",
            (F.col("records_total") - F.col("records_valid")).alias("records_invalid"),
        )
        for entity, df in labelled.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reason_breakdown(labelled: Mapping[str, DataFrame], reasons: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rejected rows per entity and reason.

    Each entity's labels are known from its spec, so one global aggregation of
    ``count_if`` per label replaces a grouped aggregate on the derived reason.
    """
    parts = []
    for entity, df in labelled.items():
        labels = list(reasons[entity])
        agg = df.agg(*[F.count_if(F.col("reason") == r).alias(f"_n{i}") for i, r in enumerate(labels)])
        pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"_n{i}").alias("rows")) for i, r in enumerate(labels)])
        parts.append(agg.select(F.inline(pairs)).select(F.lit(entity).alias("entity"), "reason", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("rows") > 0)


def quality_scorecard(labelled: Mapping[str, DataFrame]) -> DataFrame:
    """Per shop and entity: rows, valid rows, valid share and the most common rejection reason."""
    parts = [
        df.groupBy(path_segment(F.col("source_path"), 2).alias("shop"), "reason").agg(F.count(F.lit(1)).alias("n"))
        .select("shop", F.lit(entity).alias("entity"), "reason", "n")
        for entity, df in labelled.items()
    ]
    per_reason = parts[0]
    for p in parts[1:]:
        per_reason = per_reason.unionByName(p)
    return per_reason.groupBy("shop", "entity").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n")).otherwise(0)).alias("valid_rows"),
        # Most frequent reason; ties go to the smaller reason text.
        F.min(F.when(F.col("reason").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("reason").alias("r"))))
        .getField("r")
        .alias("top_reason"),
    ).select(
        "shop", "entity", F.col("rows").cast("bigint"), F.col("valid_rows").cast("bigint"),
        (F.col("valid_rows") / F.col("rows")).cast("double").alias("valid_ratio"), "top_reason",
    )


def daily_outcomes(labelled: DataFrame, ts_col: str = "ingested_at") -> DataFrame:
    """Rows per arrival day and outcome (the reason, or 'valid')."""
    return labelled.groupBy(
        F.to_date(F.col(ts_col)).alias("day"), F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("rows"))


def top_keys(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-null keys, ties by key ascending, with a 1-based rank."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc("rows"), F.asc(key))
    return top.select(F.row_number().over(w).alias("rank"), key, "rows")


def presence_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: all rows, and values present under the null-like rule (numbers as decimal text)."""
    def present(c: str) -> Column:
        text = F.lower(strip_ws(F.col(c).cast("string")))
        return F.col(c).isNotNull() & ~text.isin(NULL_LIKE_WORDS)

    agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(present(c)).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("present")) for c in columns])
    return agg.select("rows", F.inline(pairs)).select("column_name", "rows", "present")


def distinct_pairs_count(df: DataFrame, group: Sequence[str], item: str, count_name: str,
                         rows_name: str | None = None) -> DataFrame:
    """Exact distinct count of ``item`` per group as two aggregations (both combine map-side)."""
    inner = df.groupBy(*group, item).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if rows_name:
        aggs.append(F.sum("_n").cast("bigint").alias(rows_name))
    return inner.groupBy(*group).agg(*aggs)
