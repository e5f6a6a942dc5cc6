"""Shape changes: variant explode, product flattening, guarded column updates."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, columns: Iterable[str], source: str = "input") -> DataFrame:
    """Fail before any action when a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks the columns {missing}")
    return df


def apply_if_present(df: DataFrame, columns: Iterable[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``fn`` in place to the listed columns that exist; absent ones are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: fn(F.col(c)) for c in present}) if present else df


def explode_variants(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``variants`` with ``variant_pos``, ``variant_id`` and raw ``variant_price``.

    Records with a null or empty list give no row unless ``keep_empty`` is set,
    in which case they give one row with null variant columns.
    """
    gen = F.posexplode_outer if keep_empty else F.posexplode
    rest = [c for c in df.columns if c != "variants"]
    out = df.select(*rest, gen("variants").alias("variant_pos", "variant"))
    return out.withColumns(
        {"variant_id": F.col("variant.id"), "variant_price": F.col("variant.price")}
    ).drop("variant")


def flatten_products(df: DataFrame) -> DataFrame:
    """Map nested product records to the flat record shape.

    title defaults to 'Untitled', created_at to '', is_active (from status) to
    'inactive'; price is the first variant's price; email is a placeholder built
    from the id, null when the id is null.
    """
    return df.select(
        "source_path",
        "record_pos",
        F.col("id").alias("product_id"),
        F.coalesce("title", F.lit("Untitled")).alias("title"),
        F.get(F.col("variants"), 0).getField("price").alias("price"),
        F.coalesce("created_at", F.lit("")).alias("created_at"),
        F.concat(F.lit("product_"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.coalesce("status", F.lit("inactive")).alias("is_active"),
    )
