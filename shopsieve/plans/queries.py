"""Named jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the entry points a scheduler calls. Each one reads only the tables it
needs, with their declared schemas, and leaves planning to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.functions.prices import with_price
from shopsieve.functions.text import path_segment, snapshot_time, strip_ws
from shopsieve.operators import report
from shopsieve.operators.reshape import explode_variants, flatten_products
from shopsieve.operators.rules import flag_duplicates, nullability_violations
from shopsieve.plans import cleanse as C
from shopsieve.plans.outputs import count_written, run_path, write_cleanse
from shopsieve.sources.tables import read_table

FLAT_COLUMNS = ["source_path", "product_id", "title", "price", "created_at", "email", "is_active", "reason"]
PRODUCT_LABEL_COLUMNS = [
    "source_path", "record_pos", "variant_pos", "id", "title", "variant_id", "price", "created_at", "published_at",
    "reason",
]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---- entity cleanses -------------------------------------------------------------------------
# Each writes its run's valid rows, rejected rows and log (see ``outputs``) and returns rows of the stored result.

def _cleanse(spark: SparkSession, root: str, table: str, spec: C.EntitySpec, run: RunContext | None,
             out_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    records = _t(spark, root, table)
    return write_cleanse(spec.labeller(records), spec, records, run, out_root)


def cleanse_products(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Labelled product variant rows (one row per variant)."""
    return _cleanse(spark, root, "product_records", C.PRODUCTS, run)[0].select(*PRODUCT_LABEL_COLUMNS)


def cleanse_locations(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Labelled location rows."""
    return _cleanse(spark, root, "location_records", C.LOCATIONS, run)[0].select(
        "source_path", "record_pos", "id", "name", "country", "country_code", "created_at", "reason"
    )


def cleanse_collections(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Labelled rows of custom collections."""
    return _cleanse(spark, root, "collection_records", C.COLLECTIONS, run)[0].select(
        "source_path", "record_pos", "id", "title", "handle", "published_scope", "published_at", "reason"
    )


def cleanse_flat_records(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Labelled flat records."""
    return _cleanse(spark, root, "flat_records", C.FLAT, run)[0].select(*FLAT_COLUMNS)


def cleanse_flattened_products(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Product records flattened and cleansed as flat records."""
    return _cleanse(spark, root, "product_records", C.FLATTENED, run)[0].select(
        "source_path", "record_pos", *FLAT_COLUMNS[1:]
    )


def processed_products_output(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Valid product rows as the run writes them."""
    run = run or RunContext()
    return C.valid_rows(_cleanse(spark, root, "product_records", C.PRODUCTS, run)[0], C.PRODUCTS, run).select(
        "source_path", "id", "title", "status", "vendor", "tags", "created_at", "updated_at", "published_at",
        "variant_id", "price", "created_by",
    )


def quarantine_products_output(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Rejected product rows as the run writes them."""
    return C.rejected_rows(_cleanse(spark, root, "product_records", C.PRODUCTS, run)[0], C.PRODUCTS)


def publish_cleanse_run(spark: SparkSession, root: str, run: RunContext | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Run all four cleanses and count what is in their stored outputs, one row per entity."""
    run, out_root = run or RunContext(), out_root or work_dir(spark, "runs")
    tables = {"product_records": C.PRODUCTS, "location_records": C.LOCATIONS,
              "collection_records": C.COLLECTIONS, "flat_records": C.FLAT}
    counts = []
    for table, spec in tables.items():
        _cleanse(spark, root, table, spec, run, out_root)
        valid, rejected, logs = (
            count_written(spark, run_path(out_root, zone, spec.entity, run)) for zone in ("processed", "invalid", "logs"))
        counts.append((spec.entity, valid, rejected, valid + rejected, logs))
    return spark.createDataFrame(
        counts, "entity string, valid_rows bigint, rejected_rows bigint, written_rows bigint, log_records bigint")


def _labelled_all(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    cols = ["reason", "source_path", *extra]
    return {
        "products": C.cleanse_products(_t(spark, root, "product_records")).select(*cols),
        "locations": C.cleanse_locations(_t(spark, root, "location_records")).select(*cols),
        "custom_collections": C.cleanse_collections(_t(spark, root, "collection_records")).select(*cols),
        "flat_records": C.cleanse_flat_records(_t(spark, root, "flat_records")).select(*cols),
    }


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.record_counts(_labelled_all(spark, root))


def reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return report.reason_breakdown(_labelled_all(spark, root), {e: s.reasons for e, s in C.SPECS.items()})


def quality_scorecard_by_shop(spark: SparkSession, root: str) -> DataFrame:
    return report.quality_scorecard(_labelled_all(spark, root))


def product_run_log(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Run log of the product cleanse, one row per source file; files without variants have zero counts."""
    return _cleanse(spark, root, "product_records", C.PRODUCTS, run)[1]


def location_run_log(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Run log of the location cleanse, one row per source file."""
    return _cleanse(spark, root, "location_records", C.LOCATIONS, run)[1]


def collection_run_log(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Run log of the collection cleanse, one row per source file."""
    return _cleanse(spark, root, "collection_records", C.COLLECTIONS, run)[1]


def flat_run_log(spark: SparkSession, root: str, run: RunContext | None = None) -> DataFrame:
    """Run log of the flat cleanse: one row for the run."""
    return _cleanse(spark, root, "flat_records", C.FLAT, run)[1]


def daily_reject_trend(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_outcomes(C.cleanse_flat_records(_t(spark, root, "flat_records")))


def top_repeated_product_ids(spark: SparkSession, root: str) -> DataFrame:
    return report.top_keys(_t(spark, root, "flat_records").select("product_id"), "product_id", 20)


def usd_price_share(spark: SparkSession, root: str) -> DataFrame:
    df = with_price(_t(spark, root, "flat_records").select("source_path", "price"), "price", "p", outputs=("is_usd", "amount"))
    priced = F.col("p_amount").isNotNull()
    agg = df.groupBy("source_path").agg(
        F.count_if(priced).alias("priced"), F.count_if(priced & F.col("p_is_usd")).alias("usd")
    )
    return agg.withColumn("usd_share", F.when(F.col("priced") > 0, F.col("usd") / F.col("priced")).cast("double"))


def presence_profile(spark: SparkSession, root: str) -> DataFrame:
    cols = ["product_id", "title", "price", "created_at", "email", "is_active"]
    return report.presence_profile(_t(spark, root, "flat_records").select(*cols), cols)


def approx_distinct_product_ids(spark: SparkSession, root: str) -> DataFrame:
    df = _t(spark, root, "flat_records").select(path_segment(F.col("source_path"), 2).alias("shop"), "product_id")
    # HyperLogLog++ with 1% standard error keeps every shop well inside a 5% band.
    return df.groupBy("shop").agg(F.approx_count_distinct("product_id", 0.01).cast("double").alias("estimated_ids"))


def price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    df = _t(spark, root, "flat_records").select(path_segment(F.col("source_path"), 2).alias("shop"), "price")
    df = with_price(df, "price", "p", outputs=("amount",)).filter(F.col("p_amount").isNotNull())
    value = F.round(F.col("p_amount"), 6).cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], 10000)
    return df.groupBy("shop").agg(F.count(F.lit(1)).alias("priced"), q.alias("q")).select(
        "shop", "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def explode_variants_query(spark: SparkSession, root: str) -> DataFrame:
    df = explode_variants(_t(spark, root, "product_records").select("source_path", "record_pos", "id", "variants"))
    return df.select("source_path", "record_pos", "variant_pos", "id", "variant_id", "variant_price")


def flatten_products_query(spark: SparkSession, root: str) -> DataFrame:
    return flatten_products(_t(spark, root, "product_records"))


def flag_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    df = _t(spark, root, "collection_records").select("source_path", "record_pos", "id", "title")
    out = flag_duplicates(df, "id", [F.col("title").asc_nulls_first(), F.col("record_pos")])
    return out.select("source_path", "record_pos", "id", "row_num", "is_duplicate")


def check_nullability(spark: SparkSession, root: str) -> DataFrame:
    df = _t(spark, root, "location_records")
    fields = {"id": False, "name": False, "country": False, "country_code": False, "city": True}
    return nullability_violations(df, ["source_path", "record_pos"], fields, null_only=["id"])


def cross_file_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    df = _t(spark, root, "product_records").select("id", "source_path").filter(F.col("id").isNotNull())
    out = report.distinct_pairs_count(df, ["id"], "source_path", "files", "records")
    return out.filter(F.col("files") >= 2)


def email_domain_profile(spark: SparkSession, root: str) -> DataFrame:
    from shopsieve.functions.emails import normalize_email

    df = _t(spark, root, "flat_records").select(normalize_email(F.col("email")).alias("email")).filter(
        F.col("email").isNotNull()
    )
    df = df.withColumn("domain", F.substring_index(F.col("email"), "@", -1))
    out = report.distinct_pairs_count(df, ["domain"], "email", "distinct_emails", "rows")
    return out.select("domain", "rows", "distinct_emails")


def variant_price_range(spark: SparkSession, root: str) -> DataFrame:
    df = explode_variants(_t(spark, root, "product_records").select("id", "variants")).filter(F.col("id").isNotNull())
    df = with_price(df, "variant_price", "p", outputs=("amount",)).filter(F.col("p_amount").isNotNull())
    v = F.round(F.col("p_amount"), 6).cast("decimal(28,6)")
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("variants"), F.min(v).alias("min_price"), F.max(v).alias("max_price")
    )


def collection_handle_conflicts(spark: SparkSession, root: str) -> DataFrame:
    df = _t(spark, root, "collection_records").select(
        path_segment(F.col("source_path"), 2).alias("shop"), strip_ws(F.col("handle")).alias("handle"), "id"
    ).filter(F.col("id").isNotNull() & F.col("handle").isNotNull() & (F.col("handle") != ""))
    out = report.distinct_pairs_count(df, ["shop", "handle"], "id", "ids")
    return out.filter(F.col("ids") >= 2)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    from shopsieve.operators.changes import snapshot_changes as changes

    return changes(_t(spark, root, "location_records"))


def upsert_product_catalog(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge valid product rows into the catalogue (latest landing wins) and return the catalogue.

    Without ``table_path`` the run starts a catalogue of its own in the shared work folder.
    """
    from shopsieve.operators.merge import upsert

    labelled = C.cleanse_products(_t(spark, root, "product_records"))
    rows = labelled.filter(F.col("reason").isNull()).select(
        "id", "title", "variant_id", "price", "created_at", "source_path", "landed_at", "record_pos", "variant_pos"
    )
    order = ["landed_at", "source_path", "record_pos", "variant_pos"]
    out_cols = ["id", "title", "variant_id", "price", "created_at", "source_path", "landed_at"]
    table_path = table_path or work_dir(spark, "tables", RunContext().run_id, "product_catalog")
    return upsert(spark, table_path, rows, "id", order).select(*out_cols)


def upsert_current_locations(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Merge valid locations into the current table (newest snapshot wins) and return it.

    Without ``table_path`` the run starts a table of its own in the shared work folder.
    """
    from shopsieve.operators.merge import upsert

    labelled = C.cleanse_locations(_t(spark, root, "location_records"))
    rows = labelled.filter(F.col("reason").isNull()).select(
        "id", "name", "country", "country_code", "created_at",
        snapshot_time(F.col("source_path")).alias("snapshot_at"), "source_path", "record_pos",
    )
    order = ["snapshot_at", "source_path", "record_pos"]
    out_cols = ["id", "name", "country", "country_code", "created_at", "snapshot_at", "source_path"]
    table_path = table_path or work_dir(spark, "tables", RunContext().run_id, "current_locations")
    return upsert(spark, table_path, rows, "id", order).select(*out_cols)


# Reference SQL (DuckDB dialect) for the record reports that need no text parsing.
TOP_REPEATED_PRODUCT_IDS_SQL = """
SELECT row_number() OVER (ORDER BY rows DESC, product_id) AS rank, product_id, rows
FROM (SELECT product_id, count(*) AS rows FROM flat_records WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY rows DESC, product_id LIMIT 20
"""
FLAG_DUPLICATES_SQL = """
SELECT source_path, record_pos, id, row_num, row_num > 1 AS is_duplicate
FROM (SELECT source_path, record_pos, id,
             row_number() OVER (PARTITION BY source_path, id ORDER BY title ASC NULLS FIRST, record_pos) AS row_num
      FROM collection_records)
"""
CROSS_FILE_DUPLICATE_IDS_SQL = """
SELECT id, count(DISTINCT source_path) AS files, count(*) AS records
FROM product_records WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT source_path) >= 2
"""
EXPLODE_VARIANTS_SQL = """
SELECT source_path, record_pos, u.pos - 1 AS variant_pos, id, u.v.id AS variant_id, u.v.price AS variant_price
FROM product_records,
     LATERAL (SELECT unnest(variants) AS v, generate_subscripts(variants, 1) AS pos) AS u
"""
FLATTEN_PRODUCTS_SQL = """
SELECT source_path, record_pos, id AS product_id, coalesce(title, 'Untitled') AS title,
       CASE WHEN len(variants) > 0 THEN variants[1].price END AS price, coalesce(created_at, '') AS created_at,
       'product_' || CAST(id AS VARCHAR) || '@example.com' AS email, coalesce(status, 'inactive') AS is_active
FROM product_records
"""
