"""Outputs of a cleanse run: valid rows, rejected rows and run logs.

Every output goes to the run's own partition, ``<root>/<zone>/<entity>/run_id=<id>``. A mark written behind the last of
them publishes all at once: readers (``read_published``) see the outputs of marked runs only. A run that stopped before
its mark can be repeated and replaces what it wrote; a published run stays as it is. Labelled rows are stored once; everything else is read from that table, so the
cleaning expressions run once and a lost executor costs no second cleanse.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext, work_dir
from shopsieve.plans.cleanse import EntitySpec, per_file_log, rejected_rows, valid_rows
from shopsieve.sources.files import path_exists


def run_path(root: str, zone: str, entity: str, run: RunContext) -> str:
    return f"{root.rstrip('/')}/{zone}/{entity}/run_id={run.run_id}"


def write_json(rows: DataFrame, path: str) -> None:
    """Write rows as JSON. An empty result writes nothing, unless it replaces what the same run wrote before."""
    if not rows.isEmpty() or path_exists(rows.sparkSession, path):
        rows.write.mode("overwrite").json(path)


def count_written(spark: SparkSession, path: str) -> int:
    """Rows of a stored JSON output, 0 when nothing was written."""
    return spark.read.schema("reason string").json(path).count() if path_exists(spark, path) else 0


def _mark(spark: SparkSession, root: str, entity: str, run: RunContext) -> JavaObject:
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_path(root, "published", entity, run))


def publish(spark: SparkSession, root: str, entity: str, run: RunContext) -> None:
    """Show the outputs of an entity's run to readers, all at once."""
    mark = _mark(spark, root, entity, run)
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(mark)


def read_published(spark: SparkSession, root: str, zone: str, entity: str, schema: str | None = None) -> DataFrame | None:
    """The rows of one output over all published runs, with their run_id; None while there are none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/published/{entity}")
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []
    base = f"{root.rstrip('/')}/{zone}/{entity}"
    paths = [f"{base}/{name}" for name in runs if path_exists(spark, f"{base}/{name}")]
    reader = spark.read.option("basePath", base)
    return (reader.schema(schema) if schema else reader).json(paths) if paths else None


def file_log(labelled: DataFrame, spec: EntitySpec, files: DataFrame) -> DataFrame:
    """One log row for every ``source_path`` of ``files``, those without labelled rows included."""
    rows = labelled.select("source_path", "reason", F.lit(True).alias("labelled")).unionByName(
        files.select("source_path", F.lit(None).cast("string").alias("reason"), F.lit(False).alias("labelled")).distinct())
    return per_file_log(rows, spec, present=F.col("labelled"))


def run_totals(labelled: DataFrame) -> DataFrame:
    """One log row for a whole run."""
    valid = F.count_if(F.col("reason").isNull())
    return labelled.agg(
        F.count(F.lit(1)).alias("records_total"), valid.alias("records_valid"),
        (F.count(F.lit(1)) - valid).alias("records_invalid"))


def write_cleanse(labelled: DataFrame, spec: EntitySpec, files: DataFrame, run: RunContext | None = None,
                  root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write all outputs of one entity's cleanse and publish them. Returns the stored labelled rows and the run log.

    ``files`` names every source file of the run in ``source_path``. ``root`` defaults to the shared work folder.
    """
    spark = labelled.sparkSession
    run = run or RunContext()
    root = root or work_dir(spark, "runs")
    processed, invalid = (run_path(root, zone, spec.entity, run) for zone in ("processed", "invalid"))
    stored = run_path(root, "labelled", spec.entity, run)
    published = path_exists(spark, run_path(root, "published", spec.entity, run))
    if not published:
        labelled.write.mode("overwrite").parquet(stored)
    labelled = spark.read.schema(labelled.schema).parquet(stored)
    log = file_log(labelled, spec, files) if spec.per_file_log else run_totals(labelled)
    if published:
        return labelled, log
    write_json(valid_rows(labelled, spec, run), processed)
    write_json(rejected_rows(labelled, spec), invalid)
    write_json(log.withColumns({
        "timestamp": F.lit(run.run_ts.isoformat()), "job_name": F.lit(run.job_name),
        "processed_path": F.lit(processed), "invalid_path": F.lit(invalid),
    }), run_path(root, "logs", spec.entity, run))
    publish(spark, root, spec.entity, run)
    return labelled, log
