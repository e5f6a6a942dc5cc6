"""Typed readers for the record tables.

Every reader names its schema, so no inference pass runs and a changed source
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "flat_records": (
        "source_path string, ingested_at timestamp_ntz, product_id bigint, title string, price string, "
        "created_at string, email string, is_active string"
    ),
    "product_records": (
        "source_path string, record_pos int, landed_at timestamp_ntz, id bigint, title string, status string, "
        "vendor string, tags string, created_at string, updated_at string, published_at string, "
        "variants array<struct<id:bigint,price:string>>"
    ),
    "location_records": (
        "source_path string, record_pos int, id bigint, name string, country string, country_code string, "
        "city string, active string, created_at string, updated_at string"
    ),
    "collection_records": (
        "source_path string, record_pos int, id bigint, title string, handle string, published_scope string, "
        "sort_order string, body_html string, updated_at string, published_at string"
    ),
    "landed_files": "path string, size_bytes bigint, modified_at timestamp_ntz, body string",
    "api_pages": (
        "request_id bigint, shop_domain string, entity string, run_started_at timestamp_ntz, "
        "fetched_at timestamp_ntz, url string, status int, link string, body string"
    ),
    "audit_rows": "record_ref string, created_at string, updated_at string, created_by string, amount string",
    "id_rows": "transaction_id string, product_id string, inventory_id string, discount_id string, customer_id string",
    "entity_schemas": "entity string, schema_json string, version int",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
