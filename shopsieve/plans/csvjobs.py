"""CSV jobs: null-token profile, audit columns, identifier uniqueness and the audit export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.operators import audit
from shopsieve.operators.rules import column_uniqueness as uniqueness
from shopsieve.operators.rules import value_counts_by_column
from shopsieve.sources.csvfolder import read_csv_folder
from shopsieve.sources.csvtext import apply_null_tokens, null_token_counts, read_csv_lines, write_csv_text
from shopsieve.sources.tables import read_table

AUDIT_ORDER = ["record_ref", "created_at", "updated_at", "created_by", "amount"]
# Identifier columns checked for repeats, each on its own, in this order.
ID_COLUMNS = ["product_id", "transaction_id", "inventory_id", "discount_id", "customer_id"]


def csv_null_tokens(spark: SparkSession, root: str) -> DataFrame:
    return null_token_counts(read_table(spark, root, "audit_rows"))


def _exported(rows: DataFrame, name: str, run: RunContext, out_dir: str | None) -> DataFrame:
    """Write the rows as CSV, one file with a header for each partition, and return them."""
    write_csv_text(rows, out_dir or work_dir(rows.sparkSession, "exports", run.run_id, name), single_file=False)
    return rows


def _backfilled(spark: SparkSession, root: str, run: RunContext, user: str) -> DataFrame:
    return audit.audit_backfill(apply_null_tokens(read_table(spark, root, "audit_rows")), run, user).select(*AUDIT_ORDER)


def audit_backfill(spark: SparkSession, root: str, run: RunContext | None = None, user: str = "system",
                   out_dir: str | None = None) -> DataFrame:
    """Rows with missing audit values filled in, also written as CSV."""
    run = run or RunContext()
    return _exported(_backfilled(spark, root, run, user), "audit_backfill", run, out_dir)


def audit_force(spark: SparkSession, root: str, run: RunContext | None = None, user: str = "system",
                out_dir: str | None = None) -> DataFrame:
    """Rows with all audit values replaced, also written as CSV."""
    run = run or RunContext()
    rows = apply_null_tokens(read_table(spark, root, "audit_rows"))
    return _exported(audit.audit_force(rows, run, user).select(*AUDIT_ORDER), "audit_force", run, out_dir)


def stamp_csv_folder(spark: SparkSession, folder: str, run: RunContext | None = None, user: str = "system",
                     out_dir: str | None = None) -> DataFrame:
    """The records of all CSV files of a folder with complete audit columns, also written back as CSV."""
    run = run or RunContext()
    rows = audit.audit_backfill(apply_null_tokens(read_csv_folder(spark, folder)), run, user)
    return _exported(rows, "stamped_folder", run, out_dir)


def column_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return uniqueness(apply_null_tokens(read_table(spark, root, "id_rows")), ID_COLUMNS)


def duplicate_values_by_column(spark: SparkSession, root: str) -> DataFrame:
    counts = value_counts_by_column(apply_null_tokens(read_table(spark, root, "id_rows")), ID_COLUMNS)
    return counts.filter(F.col("occurrences") > 1)


def export_audit_csv(spark: SparkSession, root: str, out_dir: str | None = None,
                     run: RunContext | None = None) -> DataFrame:
    """Write the backfilled rows as one CSV file and return its data lines as written."""
    run = run or RunContext()
    out_dir = out_dir or work_dir(spark, "exports", run.run_id, "audit_csv")
    write_csv_text(_backfilled(spark, root, run, "system"), out_dir)
    return read_csv_lines(spark, out_dir)


# Reference SQL (DuckDB dialect) for the null-token profile, used to test csv_null_tokens.
_TOKENS_SQL = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', " \
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
CSV_NULL_TOKENS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS cells, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS_SQL}) AS nulls FROM audit_rows"
    for c in AUDIT_ORDER
)
