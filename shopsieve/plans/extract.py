"""Extraction from the shop's paged REST API, replayed from recorded responses.

A run is (shop_domain, run_started_at). For each run and entity the chain starts
at the page whose url ends in '?limit=250' and follows ``rel="next"`` links to
recorded pages of the same run and entity. A url recorded twice counts once,
taking the later fetch. An error status or a link to an unrecorded page fails
that entity of that run; other entities and runs are unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.functions.jsontext import next_link, open_envelopes, read_records
from shopsieve.operators.chains import reach_from_start
from shopsieve.operators.records import LONG
from shopsieve.sources.files import write_arrays
from shopsieve.sources.tables import read_table

RUN = ["shop_domain", "run_started_at", "entity"]
START_SUFFIX = "?limit=250"


def envelope(pages: DataFrame) -> DataFrame:
    """Add whether the body is an object, its envelope key and the texts of the records under it (``records``)."""
    return pages.withColumn("opened", open_envelopes("body")).select("*", "opened.*").drop("opened")


def unwrap_page_envelope(spark: SparkSession, root: str) -> DataFrame:
    """The first key of every response that is an object, and the number of records in the array under it."""
    df = envelope(read_table(spark, root, "api_pages").select("request_id", "body")).filter("is_object")
    return df.select("request_id", "envelope_key", F.when(F.col("records").isNotNull(), F.size("records")).alias("record_count"))


def parse_next_link(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages").select("request_id", next_link(F.col("link")).alias("next_url"))


def api_error_summary(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "api_pages")
    per_url = pages.groupBy("shop_domain", "entity", "run_started_at", "url").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") != 200).alias("err")
    )
    return per_url.groupBy("shop_domain", "entity").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.sum("err").cast("bigint").alias("errors"),
        F.count_if(F.col("n") > 1).alias("retried_urls"),
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (run, entity, url), without its body: the later fetch (then the larger request id)."""
    order = F.struct("fetched_at", "request_id")
    facts = F.struct("fetched_at", "request_id", "status", next_link(F.col("link")).alias("next_url"))
    return pages.groupBy(*RUN, "url").agg(F.max_by(facts, order).alias("p")).select(*RUN, "url", "p.*")


def walk_chains(pages: DataFrame, checkpoint: bool = True) -> tuple[DataFrame, DataFrame]:
    """Walk every run's chains. Returns (reached pages with page_number, per-chain outcome).

    Only urls, states and links take part; ``with_bodies`` adds the bodies of the pages that are wanted.
    """
    df = latest_pages(pages)
    df = df.checkpoint() if checkpoint else df
    targets = df.select(*RUN, F.col("url").alias("next_url"), F.lit(True).alias("next_recorded"))
    df = df.join(targets, [*RUN, "next_url"], "left").withColumn("next_recorded", F.coalesce("next_recorded", F.lit(False)))
    nodes = df.select(
        *RUN,
        F.col("url").alias("node"),
        F.when((F.col("status") == 200) & F.col("next_recorded"), F.col("next_url")).alias("succ"),
        F.col("url").endswith(START_SUFFIX).alias("is_start"),
    )
    reached = reach_from_start(nodes, RUN, checkpoint=checkpoint).withColumnRenamed("node", "url")
    reached = reached.join(df, [*RUN, "url"]).withColumn("page_number", (F.col("dist") + 1).cast("int")).drop("dist")
    failed = F.coalesce(F.col("status") != 200, F.lit(True))
    outcome = reached.groupBy(*RUN).agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.when(F.bool_or(failed), "http_error")
        .when(F.bool_or(~failed & F.col("next_url").isNotNull() & ~F.col("next_recorded")), "missing_page")
        .otherwise("complete").alias("outcome"),
    )
    return reached, outcome


def with_bodies(reached: DataFrame, pages: DataFrame) -> DataFrame:
    """Reached pages with their bodies; a response recorded twice counts once."""
    keys = [*RUN, "url", "fetched_at", "request_id"]
    bodies = pages.select(*[F.col(c).alias(f"_{c}") for c in keys], "body")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return reached.join(bodies, same).drop(*[f"_{c}" for c in keys]).dropDuplicates(keys)


def follow_page_links(spark: SparkSession, root: str) -> DataFrame:
    """Pages and records reached from each start page, and how the chain ended."""
    pages = read_table(spark, root, "api_pages")
    reached, outcome = walk_chains(pages)
    counts = envelope(with_bodies(reached.filter(F.col("status") == 200), pages)).groupBy(*RUN).agg(
        F.sum(F.coalesce(F.size("records"), F.lit(0)).cast("long")).alias("records")
    )
    out = outcome.join(counts, RUN, "left")
    return out.select(*RUN[:2], "entity", "pages", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "outcome")


def extracted_records(pages: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Records of every complete chain: (run..., page_number, record_index, id, record as JSON text)."""
    reached, outcome = walk_chains(pages, checkpoint)
    return records_of(pages, reached, outcome.filter(F.col("outcome") == "complete"))


def records_of(pages: DataFrame, reached: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of the reached pages of the given runs, with the text they came with."""
    rows = envelope(with_bodies(reached.join(runs, RUN, "left_semi"), pages))
    rows = rows.select(*RUN, "page_number", F.posexplode("records").alias("record_index", "record"))
    return rows.withColumn("id", read_records(F.col("record"), {"id": LONG})["id"])


def extract_shop_entities(spark: SparkSession, root: str) -> DataFrame:
    df = extracted_records(read_table(spark, root, "api_pages"))
    return df.select(*RUN, "page_number", F.col("record_index").cast("int"), "record")


def extracted_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    df = extracted_records(read_table(spark, root, "api_pages"))
    return df.filter(F.col("id").isNotNull()).groupBy(*RUN, "id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("page_number").alias("first_page")
    ).filter(F.col("copies") >= 2)


def snapshot_path() -> Column:
    """Landing path of the snapshot of a run's entity."""
    label = F.substring_index(F.col("shop_domain"), ".", 1)
    time = F.date_format(F.col("run_started_at"), "yyyy-MM-dd'T'HH-mm-ss")
    return F.concat(F.lit("shops/"), label, F.lit("/incoming/"), F.col("entity"), F.lit("_"), time, F.lit(".json"))


def snapshot_manifest(records: DataFrame) -> DataFrame:
    """One landing file per non-empty (run, entity): its path and record count."""
    counts = records.groupBy(*RUN).agg(F.count(F.lit(1)).alias("record_count"))
    return counts.select(
        *RUN,
        snapshot_path().alias("path"),
        "record_count",
    )


def write_snapshots(records: DataFrame, root: str) -> DataFrame:
    """Write each non-empty entity of a run as one JSON-array file under ``root``; returns the manifest.

    Records are sorted by file, page and position, and a file is written record by record as they stream by, so no
    task holds a whole file.
    """
    manifest = snapshot_manifest(records)
    rows = records.withColumn("path", snapshot_path()).select("path", "page_number", "record_index", "record")
    rows = rows.repartition("path").sortWithinPartitions("path", "page_number", "record_index")
    written = write_arrays(rows.select("path", "record"), root)
    return manifest.join(written, "path").select(*manifest.columns)


def land_entity_snapshots(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the extracted entities of every run as snapshot files; one row per file."""
    out = out_root or work_dir(spark, "landing", RunContext().run_id)
    written = write_snapshots(extracted_records(read_table(spark, root, "api_pages")), out)
    return written.checkpoint()


# Reference SQL (DuckDB dialect): requests, errors and retried urls per shop and entity.
API_ERROR_SUMMARY_SQL = """
SELECT shop_domain, entity, sum(n) AS requests, sum(err) AS errors, count(*) FILTER (WHERE n > 1) AS retried_urls
FROM (SELECT shop_domain, entity, run_started_at, url, count(*) AS n, count(*) FILTER (WHERE status <> 200) AS err
      FROM api_pages GROUP BY ALL)
GROUP BY shop_domain, entity
"""
