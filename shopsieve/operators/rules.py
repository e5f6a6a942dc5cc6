"""Row rules: first failing reason, duplicate ranking, nullability, uniqueness."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsieve.functions.text import is_null_like, strip_ws


def first_failure_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """Label of the first rule whose condition holds, else NULL."""
    expr = None
    for label, cond in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rank_within_file(key: str, order: Sequence[Column], file_col: str = "source_path") -> Column:
    """Row number among rows of one file that share ``key`` (nulls share one group per file)."""
    return F.row_number().over(Window.partitionBy(file_col, key).orderBy(*order))


def flag_duplicates(df: DataFrame, key: str, order: Sequence[Column], file_col: str = "source_path") -> DataFrame:
    """Add ``row_num`` and ``is_duplicate`` (row_num > 1); nothing is dropped."""
    return df.withColumn("row_num", rank_within_file(key, order, file_col)).withColumn(
        "is_duplicate", F.col("row_num") > 1
    )


def split_valid_invalid(labelled: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    return labelled.filter(F.col(reason).isNull()), labelled.filter(F.col(reason).isNotNull())


NULLABILITY_MESSAGE = "Field '{}' is NOT nullable but received null/empty value."


def nullability_violations(df: DataFrame, keys: Sequence[str], fields: dict[str, bool],
                           null_only: Iterable[str] = ()) -> DataFrame:
    """One row per input row and non-nullable field holding a null-like value.

    ``fields`` maps field name to nullable. Fields in ``null_only`` (non-text, such
    as ids) count only when NULL.
    """
    null_only = set(null_only)
    checks = []
    for name, nullable in fields.items():
        if nullable:
            continue
        bad = F.col(name).isNull() if name in null_only else is_null_like(F.col(name))
        checks.append(
            F.when(bad, F.struct(F.lit(name).alias("field"), F.lit(NULLABILITY_MESSAGE.format(name)).alias("message")))
        )
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(*keys, F.explode(found).alias("v")).select(*keys, "v.field", "v.message")


def value_counts_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, occurrences) for stripped, non-empty values of each listed column.

    Built as unpivot then one aggregation, so a hot value is combined map-side.
    """
    present = [c for c in columns if c in df.columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in present])
    long = df.select(F.inline(pairs)).withColumn("value", strip_ws(F.col("value")))
    long = long.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def column_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per checked column: values checked, distinct values and whether they are equal."""
    counts = value_counts_by_column(df, columns)
    per_col = counts.groupBy("column_name").agg(
        F.sum("occurrences").alias("values_checked"), F.count(F.lit(1)).alias("distinct_values")
    )
    spark = df.sparkSession
    present = [c for c in columns if c in df.columns]
    names = spark.createDataFrame([(c, i) for i, c in enumerate(present)], "column_name string, pos int")
    out = names.join(per_col, "column_name", "left").select(
        "column_name",
        "pos",
        F.coalesce("values_checked", F.lit(0)).cast("bigint").alias("values_checked"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )
    return out.withColumn("is_unique", F.col("values_checked") == F.col("distinct_values")).orderBy("pos").drop("pos")
