"""Sorts a real folder of landed files into its zones, file to file.

An executor reads each file once, judges it and writes it to the zone it belongs to. A ledger records where every file
went. Sources are never deleted: a file that the ledger shows as sorted counts as gone, so a repeated run copies nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsieve.config import RunContext
from shopsieve.functions.jsontext import inspect_body
from shopsieve.operators.gate import Problem, judge_body, schema_problems, with_names
from shopsieve.operators.records import PRODUCT_FIELDS, with_fields
from shopsieve.sources.files import list_files, new_file, open_store, path_exists
from shopsieve.sources.jsonfolder import RANGE_BYTES, read_json_arrays

SORTED_SCHEMA = (
    "source_path string, path string, size_bytes bigint, sha256 string, reason_code string, records bigint, bad_records bigint, "
    "listed_bytes bigint, modified_at timestamp")


def _place(path: str, zone: str | None, entity: str | None, text: str | None, problems: dict[str, Problem]) -> tuple[str, tuple]:
    """The path that a file belongs to after the gate and the triage of failed files, and the gate's verdict."""
    verdict = None, None, None, None
    if zone == "incoming":
        verdict = judge_body(entity, text or "", problems)
        path = path.replace("incoming/", "failed/" if verdict[0] else "processed/")
    if verdict[0] == "malformed" or zone == "failed" and not inspect_body(text or "")[0]:
        path = path.replace("failed/", "failed-again/")
    return path, verdict


def sort_folder(spark: SparkSession, folder: str, schemas: dict[str, dict], ledger: str, run: RunContext | None = None) -> DataFrame:
    """Gate the incoming files of a folder, triage the failed ones and copy each to its zone in the same folder.

    Returns one row for each file: source_path, its path before; path, its path after; size_bytes and sha256 of its
    content; and for incoming files reason_code, records and bad_records as the gate found them. A file that can't be read
    stays in place with null size and digest. ``ledger`` is a folder for the record of sorted files.
    """
    problems = schema_problems(schemas)
    files = with_names(list_files(spark, folder))
    if path_exists(spark, ledger):
        known = ["source_path", "listed_bytes", "modified_at"]
        gone = spark.read.schema(SORTED_SCHEMA).parquet(ledger).filter("path != source_path").select(*known).distinct()
        files = files.join(gone.toDF("path", "size_bytes", "modified_at"), ["path", "size_bytes", "modified_at"], "left_anti")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            rows = []
            for path, zone, entity in zip(*(batch.column(c).to_pylist() for c in ("path", "zone", "entity")), strict=True):
                try:
                    with store.open_input_stream(f"{base}/{path}") as source:
                        data = source.read()
                except OSError:
                    rows.append((path, path, None, None, "unreadable", None, None))
                    continue
                try:
                    text = data.decode("utf-8")
                except UnicodeDecodeError:
                    text = None
                target, (reason, _, records, bad) = _place(path, zone, entity, text, problems)
                if target != path:
                    with new_file(store, f"{base}/{target}") as out:
                        out.write(data)
                rows.append((path, target, len(data), hashlib.sha256(data).hexdigest(), reason, records, bad))
            kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [*columns, batch.column("size_bytes"), batch.column("modified_at")], [c.split()[0] for c in SORTED_SCHEMA.split(", ")])

    written = f"{ledger.rstrip('/')}/run_id={(run or RunContext()).run_id}"
    files.select("path", "zone", "entity", "size_bytes", "modified_at").mapInArrow(sort, SORTED_SCHEMA).write.mode("append").parquet(written)
    return spark.read.schema(SORTED_SCHEMA).parquet(written).drop("listed_bytes", "modified_at")


def parse_product_folder(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Typed records of the product files in a real folder's failed zone. A large file is read by many tasks."""
    name = F.col("file_name")
    files = with_names(list_files(spark, folder)).filter((F.col("zone") == "failed") & name.startswith("products") & name.endswith(".json"))
    return with_fields(read_json_arrays(spark, folder, files, range_bytes), PRODUCT_FIELDS)
