"""Keyed upserts into a current-state table, latest version winning.

The table lives as numbered versions under one folder (``v=<n>``). A merge reads the newest version, unions the
updates, keeps one winner per key with a single ``max_by`` aggregation (combined map-side, so a hot key never gathers
in one task), writes the result aside and renames it to the next version. If another merge took that number first, the
merge starts again from the version it finds, so no update is lost. Merging the same rows again changes nothing,
because the winner rule is a total order on the rows. Old versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (a column or several): the row with the greatest ``order`` tuple."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("w"))
    return best.select(*keys, "w.*")


def newest_version(spark: SparkSession, table_path: str) -> int:
    """Number of the newest version, 0 while the table does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(n[2:]) for n in names if n.startswith("v=")), default=0)


def publish_version(spark: SparkSession, written: str, target: str) -> bool:
    """Rename a finished folder to ``target``. False if another merge published that version first."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (written, target))
    keep_existing = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
    try:
        files.rename(source, target, keep_existing)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest version of the table, None while it does not exist."""
    version = newest_version(spark, table_path)
    return spark.read.parquet(f"{table_path}/v={version}") if version else None


def upsert(spark: SparkSession, table_path: str, updates: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the table at ``table_path`` and return the version this made."""
    while True:
        version = newest_version(spark, table_path)
        merged = updates
        if version:
            current = spark.read.parquet(f"{table_path}/v={version}")
            merged = current.unionByName(updates.select(*current.columns))
        written = f"{table_path}/next-{uuid.uuid4().hex}"
        latest_per_key(merged, key, order).write.parquet(written)
        if publish_version(spark, written, f"{table_path}/v={version + 1}"):
            return spark.read.parquet(f"{table_path}/v={version + 1}")
