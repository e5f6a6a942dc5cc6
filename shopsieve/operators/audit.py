"""Audit columns: stamp valid rows, backfill missing values, or overwrite all three."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsieve.config import RunContext

AUDIT_COLUMNS = ("created_at", "updated_at", "created_by")
DEFAULT_FORMAT = "%Y-%m-%d %H:%M:%S"


def audit_backfill(df: DataFrame, run: RunContext, user: str = "system", fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Add absent audit columns; fill missing created_at/created_by; always set updated_at to the run time.

    Missing means NULL (after the CSV token rule) or the text 'nan'/'NaN'; blank text is kept.
    """
    now = F.lit(run.fmt(fmt))
    for c in AUDIT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))

    def missing(c: str):
        return F.col(c).isNull() | F.col(c).isin("nan", "NaN")

    return df.withColumns({
        "created_at": F.when(missing("created_at"), now).otherwise(F.col("created_at")),
        "created_by": F.when(missing("created_by"), F.lit(user)).otherwise(F.col("created_by")),
        "updated_at": now,
    })


def audit_force(df: DataFrame, run: RunContext, user: str = "system", fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Overwrite all three audit columns with the run time and user."""
    now = F.lit(run.fmt(fmt))
    return df.withColumns({"created_at": now, "updated_at": now, "created_by": F.lit(user)})


def audit_stamp(df: DataFrame, run: RunContext, fmt: str) -> DataFrame:
    """The cleanses' stamp on valid rows: created_by is the batch user, updated_at the run time."""
    return df.withColumns({"created_by": F.lit(run.user), "updated_at": F.lit(run.fmt(fmt))})
