"""Landed files: listing a real landing folder, and writing bodies to exact paths from executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """path (below ``root``), size_bytes and modified_at of every file in a folder, files without content included.

    The two upper levels are listed here, everything below them by the executors, one folder at a time.
    """
    store, base = open_store(root)
    upper = store.get_file_info(fs.FileSelector(base))
    upper += [f for folder in upper if folder.type == fs.FileType.Directory for f in store.get_file_info(fs.FileSelector(folder.path))]
    depth = base.count("/") + 2
    starts = [(f.path, f.type == fs.FileType.Directory) for f in upper if f.path.count("/") == depth or f.type != fs.FileType.Directory]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(root)
        for batch in batches:
            for path, is_folder in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = store.get_file_info(fs.FileSelector(path, recursive=True)) if is_folder else [store.get_file_info(path)]
                files = [f for f in found if f.type == fs.FileType.File]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f.path[len(base) + 1:] for f in files], pa.string()), pa.array([f.size for f in files], pa.int64()),
                    pa.array([f.mtime_ns // 1000 for f in files], pa.int64())], ["path", "size_bytes", "modified"])

    folders = spark.createDataFrame(starts, "path string, is_folder boolean").repartition(spark.sparkContext.defaultParallelism)
    listed = folders.mapInArrow(expand, "path string, size_bytes bigint, modified bigint")
    return listed.select("path", "size_bytes", F.timestamp_micros("modified").alias("modified_at"))


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Add the ``body`` of each file ``<root>/<path>``: its text, or NULL if it can't be read or is no text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            for k, path in enumerate(batch.column("path").to_pylist()):
                try:
                    with store.open_input_stream(f"{base}/{path}") as source:
                        body = source.read().decode("utf-8")
                except (OSError, UnicodeDecodeError):
                    body = None
                yield pa.RecordBatch.from_arrays([*batch.slice(k, 1).columns, pa.array([body], pa.string())], [*batch.schema.names, "body"])

    return files.mapInArrow(read, StructType([*files.schema.fields, StructField("body", StringType())]))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that its path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder lies on, and the folder's path there."""
    return fs.FileSystem.from_uri(root.rstrip("/"))


@contextmanager
def new_file(store: fs.FileSystem, target: str) -> Iterator[fs.NativeFile]:
    """A stream to a file that takes its name only once it is complete, so that readers never see half of it.

    Until then the name starts with a point, which Spark's readers pass over.
    """
    folder, name = target.rsplit("/", 1)
    store.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(part, buffer_size=1 << 18) as out:
        yield out
    store.move(part, target)


def write_bodies(files: DataFrame, root: str) -> DataFrame:
    """Write each ``body`` unchanged to ``<root>/<dest_path>`` as rows pass by; returns all columns but the body.

    Rows without a destination or a body pass as they are. A repeated task writes the same bytes again.
    """
    kept = [f for f in files.schema.fields if f.name != "body"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            for path, body in zip(batch.column("dest_path").to_pylist(), batch.column("body"), strict=True):
                if path is not None and body.is_valid:
                    with new_file(store, f"{base}/{path}") as out:
                        out.write(body.as_buffer())
            yield batch.select([f.name for f in kept])

    return files.mapInArrow(write, StructType(kept))


def _write_joined(records: DataFrame, root: str, start: bytes, between: bytes, end: bytes) -> DataFrame:
    """Write the records of each path as one file; returns the paths written.

    ``records`` has (path, record) with the rows of each path together in one partition, in the order of the file.
    A file is written beside its target and renamed when it is complete, so a repeated task does no harm.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(root)
        rows = ((p, r) for batch in batches for p, r in zip(batch["path"], batch["record"], strict=True))
        for path, own in groupby(rows, key=lambda row: row[0]):
            with new_file(store, f"{base}/{path}") as out:
                before = start
                for _, record in own:
                    out.write(before + record.encode("utf-8"))
                    before = between
                out.write(end)
            yield pd.DataFrame({"path": [path]})

    return records.mapInPandas(write, "path string")


def write_arrays(records: DataFrame, root: str) -> DataFrame:
    """Write JSON records (path, record) as one array file per path; see `_write_joined`."""
    return _write_joined(records, root, b"[", b",\n", b"]")


def write_lines(records: DataFrame, root: str) -> DataFrame:
    """Write JSON records (path, record) as one JSON Lines file per path; see `_write_joined`."""
    return _write_joined(records, root, b"", b"\n", b"\n")
