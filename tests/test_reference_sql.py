"""Queries compared with their reference SQL run by DuckDB over the same tables at sf0.01."""

import duckdb
import pytest

from shopsieve.plans import csvjobs, extract, landing, queries
from shopsieve.sql import reference_sql

JOBS = {
    "csv_null_tokens": csvjobs.csv_null_tokens,
    "api_error_summary": extract.api_error_summary,
    "list_zone_files": landing.list_zone_files,
    "classify_file_entity": landing.classify_file_entity,
    "filter_entity_files": landing.filter_entity_files,
    "unreadable_files": landing.unreadable_files,
    "late_file_report": landing.late_file_report,
    "top_repeated_product_ids": queries.top_repeated_product_ids,
    "flag_duplicates": queries.flag_duplicates_query,
    "cross_file_duplicate_ids": queries.cross_file_duplicate_ids,
    "explode_variants": queries.explode_variants_query,
    "flatten_products": queries.flatten_products_query,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_duckdb(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ["flat_records", "product_records", "collection_records", "landed_files", "api_pages", "audit_rows"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(reference_sql()[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in JOBS[name](spark, root).collect()), key=repr)
    assert got == want
