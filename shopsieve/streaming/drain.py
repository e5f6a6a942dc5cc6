"""File-stream drains for flat records, product files, the incoming gate and hourly counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext
from shopsieve.operators import gate as G
from shopsieve.plans import cleanse as C
from shopsieve.plans.outputs import file_log, run_totals
from shopsieve.sources.files import write_bodies
from shopsieve.sources.tables import SCHEMAS

# The outputs of a batch by name. A function makes its output from the stored rows of the first one.
BatchOutputs = Callable[[DataFrame, int], dict[str, DataFrame | Callable[[DataFrame], DataFrame]]]

# The JVM never compiles longer methods. Cleaning rules fused into one method exceed that and would be interpreted for
# every row; with this limit Spark generates them as several short methods instead.
JIT_METHOD_BYTES = 8000


def run_drain(
    spark: SparkSession,
    source: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    outputs: BatchOutputs,
    fmt: str = "parquet",
) -> None:
    """Process every file waiting in ``source`` once (``availableNow``), then stop.

    Each of ``outputs(batch, batch_id)`` is written to ``<out_dir>/<name>/batch_id=<id>``
    with overwrite, so replays are idempotent. The others are usually projections or
    aggregates of the first, which is computed once and then read from where it was stored.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream has a session of its own, so this holds for its batches only.
        batch.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", JIT_METHOD_BYTES)
        first = None
        for name, output in outputs(batch, batch_id).items():
            df = output(first) if callable(output) else output
            path = f"{out_dir}/{name}/batch_id={batch_id}"
            df.write.mode("overwrite").format(fmt).save(path)
            if first is None:
                first = spark.read.schema(df.schema).format(fmt).load(path)

    query = (
        source.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_output(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """All batches of one output (the ``batch_id`` partition column is dropped)."""
    return spark.read.format(fmt).load(f"{out_dir}/{name}").drop("batch_id")


def file_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "json",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows from files arriving in ``folder``, read with an explicit schema.

    A batch takes so many files or bytes at most. Every batch has a fixed cost, so many small files are best limited by bytes.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.load(folder)


def flat_outputs(run: RunContext) -> BatchOutputs:
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame | Callable[[DataFrame], DataFrame]]:
        return {
            "labelled": C.label_flat(batch),
            "processed": lambda labelled: C.valid_rows(labelled, C.FLAT, run),
            "invalid": lambda labelled: C.rejected_rows(labelled, C.FLAT),
            "logs": lambda labelled: run_totals(labelled).withColumns(
                {"timestamp": F.lit(run.run_ts.isoformat()), "job_name": F.lit(run.job_name)}),
        }
    return outputs


def product_outputs(run: RunContext) -> BatchOutputs:
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame | Callable[[DataFrame], DataFrame]]:
        return {
            "labelled": C.cleanse_products(batch),
            "processed": lambda labelled: C.valid_rows(labelled, C.PRODUCTS, run),
            "invalid": lambda labelled: C.rejected_rows(labelled, C.PRODUCTS),
            "logs": lambda labelled: file_log(labelled, C.PRODUCTS, batch),
        }
    return outputs


def gate_outputs(schemas: dict[str, dict], zones: str) -> BatchOutputs:
    """Verdicts of each batch. Bodies are copied to their destination below ``zones`` as the verdicts are written."""
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"manifest": write_bodies(G.judge_incoming(batch, schemas), zones)}
    return outputs


def hourly_outputs() -> BatchOutputs:
    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        labelled = C.label_flat(batch)
        return {"hourly": labelled.groupBy(F.date_trunc("hour", F.col("ingested_at")).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))}
    return outputs


def hourly_totals(partials: DataFrame) -> DataFrame:
    """Running hourly counts: the per-batch partial counts summed per hour."""
    return partials.groupBy(F.col("hour_start").cast("timestamp_ntz").alias("hour_start")).agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("rejected").cast("bigint").alias("rejected")
    )


FLAT_FEED_SCHEMA = SCHEMAS["flat_records"]
PRODUCT_FEED_SCHEMA = SCHEMAS["product_records"]
LANDED_FEED_SCHEMA = SCHEMAS["landed_files"]
