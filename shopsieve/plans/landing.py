"""Jobs over the landing area: listing, well-formedness, schema checks, gate, triage and reports.

Each takes (spark, tables_dir) and returns a DataFrame. The landing area is read
as one row per listed file (``landed_files``); ``landing_folder`` sorts a real folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.functions.jsontext import element_column, record_keys
from shopsieve.functions.text import file_entity, last_segment, path_segment, snapshot_time
from shopsieve.operators import gate as G
from shopsieve.operators.records import (
    COLLECTION_FIELDS, CUSTOMER_FIELDS, LINE_FIELDS, LOCATION_FIELDS, ORDER_FIELDS, Fields, exploded_records,
    typed_products, typed_records)
from shopsieve.plans import cleanse as C
from shopsieve.plans.outputs import run_path, write_cleanse, write_json
from shopsieve.sources.files import write_bodies
from shopsieve.sources.tables import read_table

GATE_COLUMNS = ["path", "entity", "zone", "dest_path", "reason_code", "bad_index", "message"]


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def _schemas(spark: SparkSession, root: str) -> dict[str, dict]:
    return G.load_schemas(read_table(spark, root, "entity_schemas"))


def list_zone_files(spark: SparkSession, root: str) -> DataFrame:
    df = _files(spark, root).filter(G.not_marker(F.col("path")))
    name = last_segment(F.col("path"))
    return df.select(
        "path",
        path_segment(F.col("path"), 2).alias("shop"),
        path_segment(F.col("path"), 3).alias("zone"),
        name.alias("file_name"),
        name.endswith(".json").alias("is_json"),
        "size_bytes",
        F.col("body").isNotNull().alias("readable"),
    )


def classify_file_entity(spark: SparkSession, root: str) -> DataFrame:
    return _files(spark, root).select("path", G.classify_entity(F.col("path")).alias("entity"))


def filter_entity_files(spark: SparkSession, root: str) -> DataFrame:
    name = last_segment(F.col("path"))
    prefix = F.regexp_extract(name, r"^(products|locations|custom_collections)", 1)
    df = _files(spark, root).select("path").filter(
        (path_segment(F.col("path"), 3) == "failed") & (prefix != "") & name.endswith(".json")
    )
    return df.select("path", prefix.alias("entity"))


def check_json_wellformed(spark: SparkSession, root: str) -> DataFrame:
    df = _files(spark, root).filter(G.not_marker(F.col("path")) & F.col("body").isNotNull())
    df = G.with_file_info(df)
    return df.select("path", F.col("info").getField("wellformed").alias("wellformed"))


def check_top_level_array(spark: SparkSession, root: str) -> DataFrame:
    df = G.with_file_info(_files(spark, root).filter(G.not_marker(F.col("path")) & F.col("body").isNotNull()))
    df = df.filter(F.col("info").getField("wellformed"))
    arr = F.col("info").getField("kind") == "array"
    return df.select(
        "path",
        arr.alias("is_array"),
        F.when(arr, F.col("info").getField("size")).alias("element_count"),
        F.when(~arr, F.lit("Top-level structure should be a list")).alias("message"),
    )


def _readable(spark: SparkSession, root: str) -> DataFrame:
    return _files(spark, root).filter(G.not_marker(F.col("path")) & F.col("body").isNotNull())


def validate_records_schema(spark: SparkSession, root: str) -> DataFrame:
    """Whether each record of the files of known entities satisfies its entity's schema."""
    problems = G.schema_problems(_schemas(spark, root))
    files = G.with_names(_readable(spark, root)).filter(F.col("entity").isin(list(problems)))
    valid = G.element_verdicts(F.col("entity"), F.col("body"), problems)
    return files.select("path", F.posexplode(valid).alias("element_index", "valid"))


def unreadable_files(spark: SparkSession, root: str) -> DataFrame:
    df = _files(spark, root).filter(G.not_marker(F.col("path")) & F.col("body").isNull())
    return df.select("path", path_segment(F.col("path"), 3).alias("zone"), "size_bytes")


def _misses_variants(body: Column) -> Column:
    """True for an array with elements of which none is an object with the key variants; NULL for an empty or no array."""
    has_key = element_column("boolean", lambda e: isinstance(e, dict) and "variants" in e, body)
    return F.when(F.size(has_key) > 0, ~F.array_contains(has_key, True))


def product_files_missing_variants(spark: SparkSession, root: str) -> DataFrame:
    """Product files with records, and whether none of these has variants."""
    files = _readable(spark, root).filter(file_entity(F.col("path")) == "products")
    return files.select("path", _misses_variants(F.col("body")).alias("missing_variants")).filter("missing_variants IS NOT NULL")


def pending_entities(spark: SparkSession, root: str) -> DataFrame:
    df = _files(spark, root).filter(
        G.not_marker(F.col("path")) & (path_segment(F.col("path"), 3) == "failed") & F.col("body").isNotNull()
    )
    df = G.with_file_info(df).filter(F.col("info").getField("wellformed"))
    counts = df.groupBy(G.classify_entity(F.col("path")).alias("entity")).agg(F.count(F.lit(1)).alias("files"))
    names = spark.createDataFrame([(e,) for e in G.CLEANSED_ENTITIES], "entity string")
    out = names.join(counts, "entity", "left").select("entity", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))
    return out.withColumn("pending", F.col("files") > 0)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    df = G.with_file_info(_files(spark, root).filter(G.not_marker(F.col("path"))))
    records = F.when(G.is_array(F.col("info")), F.col("info").getField("size")).otherwise(0)
    return df.groupBy("zone", "entity").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(records).cast("bigint").alias("records"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
    )


def _route(verdicts: DataFrame, name: str, out: str, run: RunContext) -> DataFrame:
    """Copy each body unchanged to ``dest_path`` below the zones folder, and store the verdicts as a manifest.

    Both happen as the rows pass by, so that no body goes through a shuffle. Returns the stored verdicts.
    """
    path = run_path(out, "manifests", name, run)
    write_bodies(verdicts, f"{out}/zones").write.mode("overwrite").parquet(path)
    return verdicts.sparkSession.read.schema(verdicts.drop("body").schema).parquet(path)


def gate_incoming_files(spark: SparkSession, root: str, out_root: str | None = None, run: RunContext | None = None) -> DataFrame:
    """Verdict on every incoming file; bodies are copied to the zones they belong to."""
    verdicts = G.judge_incoming(_files(spark, root), _schemas(spark, root)).select(*GATE_COLUMNS, "body")
    return _route(verdicts, "gate", out_root or work_dir(spark, "runs"), run or RunContext())


def triage_failed_files(spark: SparkSession, root: str, out_root: str | None = None, run: RunContext | None = None) -> DataFrame:
    """Second verdict on every failed file; malformed ones are copied to failed-again."""
    verdicts = G.triage_failed(_files(spark, root)).select("path", "entity", "outcome", "dest_path", "cleansable", "body")
    return _route(verdicts, "triage", out_root or work_dir(spark, "runs"), run or RunContext())


def gate_flattened_products(spark: SparkSession, root: str, out_root: str | None = None, run: RunContext | None = None) -> DataFrame:
    """Verdict on incoming product files by their flattened records.

    Bodies are copied to their zones, and the flat records of the files that pass are cleansed.
    """
    run, out = run or RunContext(), out_root or work_dir(spark, "runs")
    verdicts = G.judge_flattened_products(_files(spark, root), _schemas(spark, root)["flat_products"])
    stored = _route(verdicts.select(*GATE_COLUMNS, "body"), "flat_gate", out, run)
    passed = _files(spark, root).join(stored.filter("zone = 'processed'").select("path"), "path", "left_semi")
    write_cleanse(C.FLATTENED.labeller(typed_products(passed)), C.FLATTENED, passed.select(F.col("path").alias("source_path")), run, out)
    return stored.select("path", "zone", "reason_code", "bad_index", "message")


def parse_landed_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the product files in the failed zone."""
    name = last_segment(F.col("path"))
    return typed_products(_readable(spark, root).filter(
        (path_segment(F.col("path"), 3) == "failed") & name.startswith("products") & name.endswith(".json")))


def _cleanse_landed(spark: SparkSession, root: str, spec: C.EntitySpec, fields: Fields, run: RunContext | None,
                    out_root: str | None) -> DataFrame:
    """Cleanse the records of an entity's landed files of every zone; each body is parsed once."""
    run, out = run or RunContext(), out_root or work_dir(spark, "runs")
    name = last_segment(F.col("path"))
    files = _readable(spark, root).filter(name.startswith(spec.entity) & name.endswith(".json"))
    path = run_path(out, "records", spec.entity, run)
    typed_records(G.array_files(files), fields, keep_empty=True).write.mode("overwrite").parquet(path)
    records = spark.read.parquet(path)
    return write_cleanse(spec.labeller(records.filter("record_pos IS NOT NULL")), spec, records, run, out)[0]


def cleanse_customers(spark: SparkSession, root: str, run: RunContext | None = None, out_root: str | None = None) -> DataFrame:
    """Labelled customer records of all landed customer files."""
    return _cleanse_landed(spark, root, C.CUSTOMERS, CUSTOMER_FIELDS, run, out_root).select(
        "source_path", "record_pos", "id", "email", "first_name", "last_name", "created_at", "reason")


def cleanse_orders(spark: SparkSession, root: str, run: RunContext | None = None, out_root: str | None = None) -> DataFrame:
    """Labelled order records of all landed order files, totals in rupees."""
    return _cleanse_landed(spark, root, C.ORDERS, ORDER_FIELDS, run, out_root).select(
        "source_path", "record_pos", "id", "email", "created_at", "total_inr", "reason")


def orders_of_unknown_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that landed orders refer to but no product record carries, with the orders and files concerned."""
    orders = typed_records(_readable(spark, root).filter(file_entity(F.col("path")) == "orders"), LINE_FIELDS)
    found = orders.select("source_path", F.col("id").alias("order_id"), F.explode("line_items.product_id").alias("product_id"))
    known = read_table(spark, root, "product_records").select("id").union(
        read_table(spark, root, "flat_records").select("product_id")).distinct()
    found = found.filter("product_id IS NOT NULL").distinct().join(known, F.col("product_id") == F.col("id"), "left_anti")
    return found.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("source_path").alias("files"))


def schema_drift_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of landed records that the schema of their entity does not declare, with the files and records that have them."""
    declared = {entity: sorted(schema.get("properties", {})) for entity, schema in _schemas(spark, root).items()}
    names = spark.createDataFrame(list(declared.items()), "entity string, declared array<string>")
    files = _readable(spark, root).withColumn("entity", file_entity(F.col("path"))).filter(F.col("entity").isin(list(declared)))
    keys = exploded_records(files).select("source_path", F.explode(record_keys("text")).alias("key_name"))
    per_file = keys.groupBy("source_path", "key_name").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_file.withColumn("entity", file_entity(F.col("source_path"))).join(F.broadcast(names), "entity")
    return per_file.filter(~F.array_contains("declared", F.col("key_name"))).groupBy("entity", "key_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("elements"))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    df = _files(spark, root).select("path", "modified_at").filter(G.not_marker(F.col("path")))
    df = df.withColumn("snapshot_at", snapshot_time(F.col("path"))).filter(F.col("snapshot_at").isNotNull())
    lag = F.expr("cast(cast(modified_at - snapshot_at as interval second) as decimal(18, 6))") / 3600
    return df.withColumn("lag_hours", lag.cast("double")).filter(F.col("lag_hours") > 24).select(
        "path", "snapshot_at", "modified_at", "lag_hours"
    )


def shop_entity_freshness(spark: SparkSession, root: str) -> DataFrame:
    df = _files(spark, root).select("path", "modified_at").filter(G.not_marker(F.col("path")))
    df = df.withColumn("snapshot_at", snapshot_time(F.col("path"))).filter(F.col("snapshot_at").isNotNull())
    return df.groupBy(path_segment(F.col("path"), 2).alias("shop"), file_entity(F.col("path")).alias("entity")).agg(
        F.count(F.lit(1)).alias("files"),
        F.max("snapshot_at").alias("latest_snapshot_at"),
        F.max("modified_at").alias("latest_modified_at"),
    )


def _recovery_plan(files: DataFrame, failed_now: DataFrame) -> DataFrame:
    """(path, entity, outcome) of every readable file that failed, in this run (``failed_now``: path) or earlier.

    Malformed bodies are copied to failed-again as they pass by.
    """
    files = files.filter(G.not_marker(F.col("path")) & F.col("body").isNotNull())
    earlier = files.filter(path_segment(F.col("path"), 3) == "failed").select("path")
    df = G.with_file_info(files.join(earlier.union(failed_now.select("path")), "path", "left_semi"))
    usable = (
        F.col("file_name").startswith(F.col("entity")) & F.col("file_name").endswith(".json")
        & G.is_array(F.col("info")) & ~((F.col("entity") == "products") & F.coalesce(_misses_variants(F.col("body")), F.lit(False)))
    )
    df = df.withColumn("outcome", (
        F.when(~F.col("info").getField("wellformed"), F.lit("failed-again"))
        .when(~F.coalesce(F.col("entity").isin(G.CLEANSED_ENTITIES), F.lit(False)), F.lit("no_job"))
        .when(F.coalesce(usable, F.lit(False)), F.lit("cleansed")).otherwise(F.lit("skipped"))
    ))
    again = F.regexp_replace("path", "^([^/]*/[^/]*)/[^/]*/", "$1/failed-again/")
    return df.select("path", "entity", "outcome", F.when(F.col("outcome") == "failed-again", again).alias("dest_path"), "body")


def recover_files(files: DataFrame, failed_now: DataFrame, out: str, run: RunContext) -> DataFrame:
    """Cleanse the usable failed files (path, body) and set malformed ones aside; one row per failed file.

    These are the files of ``failed_now`` (path) and those in the failed zone.

    The plan is stored without bodies, and each entity's cleanse reads only the bodies of its own files.
    """
    spark = files.sparkSession
    plan = _route(_recovery_plan(files, failed_now), "recovery", out, run)
    readers = {
        C.PRODUCTS: typed_products,
        C.LOCATIONS: lambda df: typed_records(df, LOCATION_FIELDS),
        C.COLLECTIONS: lambda df: typed_records(df, COLLECTION_FIELDS),
    }
    counts = []
    for spec, read in readers.items():
        chosen = plan.filter((F.col("outcome") == "cleansed") & (F.col("entity") == spec.entity)).select("path")
        typed = run_path(out, "records", spec.entity, run)
        read(files.join(chosen, "path", "left_semi")).write.mode("overwrite").parquet(typed)
        records = spark.read.parquet(typed)
        _, log = write_cleanse(spec.labeller(records), spec, chosen.withColumnRenamed("path", "source_path"), run, out)
        counts.append(log.select(F.col("source_path").alias("path"), F.col("records_total").alias("labelled_rows")))
    return plan.join(counts[0].union(counts[1]).union(counts[2]), "path", "left").select(
        "path", "entity", "outcome", "labelled_rows")


def recover_failed_files(spark: SparkSession, root: str, out_root: str | None = None,
                         run: RunContext | None = None) -> DataFrame:
    """Cleanse the files that the gate fails now together with those that failed earlier, and account for each.

    Malformed files are copied to failed-again, files of other entities have no job, and files that no cleanse can
    read are skipped.
    """
    judged = G.judge_incoming(_files(spark, root), _schemas(spark, root))
    return recover_files(_files(spark, root), judged.filter("zone = 'failed'"), out_root or work_dir(spark, "runs"), run or RunContext())


def gate_and_cleanse(spark: SparkSession, root: str, out_root: str | None = None,
                     run: RunContext | None = None) -> DataFrame:
    """One run: gate incoming files, copy them to their zones, and cleanse what failed now or earlier.

    Writes under ``out_root`` (default: the shared work folder): copies of judged bodies at their destination paths,
    manifests, and each entity's valid rows, rejected rows and run log. Input is never moved or deleted. Returns the
    number of files for each stage and outcome.
    """
    run, out = run or RunContext(), out_root or work_dir(spark, "runs")
    verdicts = gate_incoming_files(spark, root, out, run)
    recovered = recover_files(_files(spark, root), verdicts.filter("zone = 'failed'"), out, run)
    stages = verdicts.select(F.lit("gate").alias("stage"), F.col("zone").alias("outcome")).union(
        recovered.select(F.lit("recovery"), "outcome"))
    return stages.groupBy("stage", "outcome").agg(F.count(F.lit(1)).alias("files"))


# Reference SQL (DuckDB dialect) for the listing-level reports.
LIST_ZONE_FILES_SQL = """
SELECT path, split_part(path, '/', 2) AS shop, split_part(path, '/', 3) AS zone,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       ends_with(regexp_extract(path, '([^/]*)$', 1), '.json') AS is_json, size_bytes, body IS NOT NULL AS readable
FROM landed_files WHERE NOT ends_with(path, '/')
"""
CLASSIFY_FILE_ENTITY_SQL = """
SELECT path, CASE WHEN contains(lower(path), 'product') THEN 'products'
                  WHEN contains(lower(path), 'location') THEN 'locations'
                  WHEN contains(lower(path), 'custom_collections') THEN 'custom_collections' END AS entity
FROM landed_files
"""
FILTER_ENTITY_FILES_SQL = """
SELECT path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(products|locations|custom_collections)', 1) AS entity
FROM landed_files
WHERE split_part(path, '/', 3) = 'failed' AND ends_with(path, '.json')
  AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^(products|locations|custom_collections)')
"""
UNREADABLE_FILES_SQL = """
SELECT path, split_part(path, '/', 3) AS zone, size_bytes FROM landed_files
WHERE NOT ends_with(path, '/') AND body IS NULL
"""
LATE_FILE_REPORT_SQL = """
SELECT path, snapshot_at, modified_at, epoch_us(modified_at - snapshot_at) / 3.6e9 AS lag_hours
FROM (SELECT path, modified_at,
             try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1),
                          '(\\d{4}-\\d{2}-\\d{2}T\\d{2}-\\d{2}-\\d{2})', 1), '%Y-%m-%dT%H-%M-%S') AS snapshot_at
      FROM landed_files WHERE NOT ends_with(path, '/'))
WHERE snapshot_at IS NOT NULL AND epoch_us(modified_at - snapshot_at) > 24 * 3.6e9
"""
