"""CSV tables read and written as text.

Every cell is text. A cell becomes NULL only when it equals one of the CSV null
tokens exactly (case-sensitive, untrimmed), so blank text such as '  ' stays a
value. The writer keeps surrounding spaces and writes NULL as an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Cell values read as missing (the common CSV reader defaults), matched exactly.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_token_null(c: Column) -> Column:
    return c.isNull() | c.isin(CSV_NULL_TOKENS)


def apply_null_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns) if columns is not None else df.columns
    return df.withColumns({c: F.when(~is_token_null(F.col(c)), F.col(c)) for c in cols})


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, every cell as text, quoted line breaks allowed, then apply the tokens."""
    df = spark.read.options(**_CSV_OPTIONS, multiLine="true", inferSchema="false").csv(path)
    return apply_null_tokens(df)


def write_csv_text(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write with a header and no index column, values untrimmed, NULL as an empty field.

    ``single_file`` produces one CSV file (one writer task); leave it off for large
    tables and the folder holds one file per partition, each with its header.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a written CSV as lines: fields with a comma, quote or line break are quoted, NULL is empty.

    Rows are read as CSV, not as text, so a quoted line break stays within its row and the header is not data.
    """
    df = spark.read.options(**_CSV_OPTIONS, multiLine="true", inferSchema="false").csv(path)
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    fields = [F.when(F.regexp_like(F.col(c), F.lit('[,"\r\n]')), quoted(F.col(c))).otherwise(F.coalesce(F.col(c), F.lit(""))) for c in df.columns]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def null_token_counts(df: DataFrame) -> DataFrame:
    """Per column: all cells and the cells that are NULL under the token rule."""
    agg = df.agg(F.count(F.lit(1)).alias("_cells"), *[F.count_if(is_token_null(F.col(c))).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in df.columns])
    return agg.select(F.col("_cells").alias("cells"), F.inline(pairs)).select("column_name", "cells", "nulls")
