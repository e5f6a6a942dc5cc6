"""Typed records from the elements of landed JSON arrays."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsieve.functions.jsontext import (
    any_text, element_texts, plain_text, read_records, whole_number, written_text)

Fields = dict[str, tuple[str, Callable[[Any], Any]]]

LONG, TEXT, ANY = ("bigint", whole_number), ("string", plain_text), ("string", any_text)


def _variants(value: Any) -> list[dict | None] | None:
    """Id and price of each variant; None for those that are no objects."""
    if not isinstance(value, list):
        return None
    return [{"id": whole_number(v.get("id")), "price": written_text(v.get("price"))} if isinstance(v, dict) else None for v in value]


def _order_lines(value: Any) -> list[dict] | None:
    """Product and quantity of each line of an order that is an object."""
    if not isinstance(value, list):
        return None
    return [{"product_id": whole_number(v.get("product_id")), "quantity": whole_number(v.get("quantity"))} for v in value if isinstance(v, dict)]


PRODUCT_FIELDS: Fields = {
    "id": LONG, "title": TEXT, "status": TEXT, "created_at": TEXT, "updated_at": TEXT, "published_at": TEXT,
    "variants": ("array<struct<id:bigint,price:string>>", _variants)}
LOCATION_FIELDS: Fields = {
    "id": LONG, "name": TEXT, "country": TEXT, "country_code": TEXT, "city": TEXT, "created_at": TEXT, "updated_at": TEXT}
COLLECTION_FIELDS: Fields = {
    "id": LONG, "title": TEXT, "handle": TEXT, "published_scope": TEXT, "updated_at": TEXT, "published_at": TEXT}
CUSTOMER_FIELDS: Fields = {"id": LONG, "email": TEXT, "first_name": TEXT, "last_name": TEXT, "created_at": TEXT}
ORDER_FIELDS: Fields = {"id": LONG, "email": TEXT, "created_at": TEXT, "total_price": ANY, "currency": ANY}
LINE_FIELDS: Fields = {"id": LONG, "line_items": ("array<struct<product_id:bigint,quantity:bigint>>", _order_lines)}


def exploded_records(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """source_path, record_pos and text of every element of the files' arrays.

    With ``keep_empty`` a file without elements gives one row whose ``record_pos`` is NULL.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return files.select(F.col("path").alias("source_path"), explode(element_texts("body")).alias("record_pos", "text"))


def with_fields(rows: DataFrame, fields: Fields) -> DataFrame:
    """source_path, record_pos and the typed fields of each record's text; unknown keys are ignored."""
    return rows.select("source_path", "record_pos", read_records(F.col("text"), fields).alias("r")).select("source_path", "record_pos", "r.*")


def typed_records(files: DataFrame, fields: Fields, keep_empty: bool = False) -> DataFrame:
    """One typed record per array element, ``record_pos`` its index."""
    return with_fields(exploded_records(files, keep_empty), fields)


def typed_products(files: DataFrame) -> DataFrame:
    return typed_records(files, PRODUCT_FIELDS)
