"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state, keyed by query name."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from shopsieve.plans import csvjobs, extract, landing, queries

    return {
        "csv_null_tokens": csvjobs.CSV_NULL_TOKENS_SQL,
        "api_error_summary": extract.API_ERROR_SUMMARY_SQL,
        "list_zone_files": landing.LIST_ZONE_FILES_SQL,
        "classify_file_entity": landing.CLASSIFY_FILE_ENTITY_SQL,
        "filter_entity_files": landing.FILTER_ENTITY_FILES_SQL,
        "unreadable_files": landing.UNREADABLE_FILES_SQL,
        "late_file_report": landing.LATE_FILE_REPORT_SQL,
        "top_repeated_product_ids": queries.TOP_REPEATED_PRODUCT_IDS_SQL,
        "flag_duplicates": queries.FLAG_DUPLICATES_SQL,
        "cross_file_duplicate_ids": queries.CROSS_FILE_DUPLICATE_IDS_SQL,
        "explode_variants": queries.EXPLODE_VARIANTS_SQL,
        "flatten_products": queries.FLATTEN_PRODUCTS_SQL,
    }
