"""Folders of CSV files read in parallel, also files whose fields hold line breaks.

Files are cut into ranges of bytes. Whether a range starts inside a quoted field follows from the number of quotes before it,
so a first pass counts quotes and a second one reads the records that start in each range. Files may differ in columns.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsieve.functions.text import last_segment
from shopsieve.sources.files import list_files, open_store

RANGE_BYTES = 64 << 20
_BLOCK = 1 << 20


def _record_end(source: pa.NativeFile, at: int, inside: bool) -> int | None:
    """The place behind the first line feed at or after ``at`` that ends a record, None at the end of the file.

    ``inside`` tells whether ``at`` lies within quotes.
    """
    source.seek(at)
    while block := source.read(_BLOCK):
        start = 0
        while True:
            if inside:
                quote = block.find(b'"', start)
                if quote < 0:
                    break
                start, inside = quote + 1, False
            feed = block.find(b"\n", start)
            quote = block.find(b'"', start, feed if feed >= 0 else None)
            if quote >= 0:
                start, inside = quote + 1, True
            elif feed >= 0:
                return at + feed + 1
            else:
                break
        at += len(block)
    return None


def _records(data: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return (r for r in csv.reader(io.StringIO(data.decode("utf-8", "replace"), newline="")) if r)


def _header(source: pa.NativeFile) -> tuple[list[str], int]:
    """Column names of a file, and the place where its rows start."""
    end = _record_end(source, 0, False)
    source.seek(0)
    data = source.read(end)
    return next(_records(data.removeprefix(b"\xef\xbb\xbf")), []), len(data)


def _rows_of_range(store: fs.FileSystem, path: str, start: int, end: int, quotes_before: int) -> tuple[list[str], Iterator[list[str]]]:
    """Column names, and the records whose first byte lies between ``start`` and ``end``."""
    with store.open_input_file(path) as source:
        names, first = _header(source)
        if start >= first:
            # A record starts at ``start`` itself if the byte before it ends one.
            source.seek(start - 1)
            inside = (quotes_before - (source.read(1) == b'"')) % 2 == 1
            first = _record_end(source, start - 1, inside)
        if first is None or first >= end:
            return names, iter(())
        source.seek(first)
        data = source.read(end - 1 - first)
        last = _record_end(source, end - 1, data.count(b'"') % 2 == 1)
        source.seek(first)
        return names, _records(source.read(None if last is None else last - first))


def read_csv_folder(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of a folder's CSV files with headers, every cell as text, repeated rows included.

    Columns are matched by name and stand in the order in which the files, by name, bring them up. What a file or a short
    record lacks is NULL. Fields that hold a comma, a quote or a line break must be quoted, inner quotes doubled. Files whose
    names start with _ or . are left out, as Spark's own readers do.
    """
    files = list_files(spark, folder).filter(~last_segment(F.col("path")).rlike("^[_.]") & (F.col("size_bytes") > 0)).select("path", "size_bytes")

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_file(f"{base}/{path}") as source:
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([_header(source)[0]], pa.list_(pa.string()))], ["path", "names"])

    found = files.mapInArrow(headers, "path string, names array<string>").groupBy("names").agg(F.min("path").alias("path")).orderBy("path")
    columns = list(dict.fromkeys(name for row in found.collect() for name in row.names))
    if not columns:
        raise ValueError(f"no CSV file with a header in {folder}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            quotes = []
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{base}/{path}") as source:
                    source.seek(start)
                    sizes = [_BLOCK] * ((end - start) // _BLOCK) + [(end - start) % _BLOCK]
                    quotes.append(sum(source.read(n).count(b'"') for n in sizes))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(quotes, pa.int64())], [*batch.schema.names, "quotes"])

    starts = files.select("path", "size_bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + range_bytes, "size_bytes").alias("end")).repartition("path", "start")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.mapInArrow(count, "path string, start long, end long, quotes long").select(
        "path", "start", "end", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            for path, start, end, quotes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names, rows = _rows_of_range(store, f"{base}/{path}", start, end, quotes)
                places = [names.index(c) if c in names else sys.maxsize for c in columns]
                take = lambda rows, place: [r[place] if place < len(r) else None for r in rows]
                for some in iter(partial(lambda it: [r for _, r in zip(range(10_000), it)], rows), []):
                    yield pa.RecordBatch.from_arrays([pa.array(take(some, p), pa.string()) for p in places], columns)

    quoted = ", ".join("`" + c.replace("`", "``") + "` string" for c in columns)
    return ranges.repartition("path", "start").mapInArrow(read, quoted)
