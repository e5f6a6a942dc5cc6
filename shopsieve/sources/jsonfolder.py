"""Folders of JSON-array files whose elements are read in parallel, also those of a single very large file.

Files are cut into ranges of bytes. What a byte means depends on the quotes and brackets before it, so a first pass notes for
each range how it changes both, once for a start outside of a string and once for a start within one. Running sums then
give the state at each range's start, and every task finds the elements that begin in its own range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsieve.functions.jsontext import read_value, skip_space
from shopsieve.sources.files import list_files, open_store

RANGE_BYTES = 64 << 20
_BLOCK = 1 << 20
_SPACES = b" \t\n\r"
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_STEP = np.zeros(256, np.int8)
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1


@dataclass
class _Reader:
    """Walks through the structure of a file from a place whose state is known."""

    source: pa.NativeFile
    at: int
    inside: bool = False  # within a string
    depth: int = 0
    escaped: bool = False  # an odd number of backslashes stands before

    def __post_init__(self) -> None:
        back = self.at
        while back and not self.escaped:
            self.source.seek(max(0, back - 64))
            before = self.source.read(back - max(0, back - 64))
            run = len(before) - len(before.rstrip(b"\\"))
            if run < len(before) or len(before) < 64:
                self.escaped = (self.at - back + run) % 2 == 1
                break
            back -= 64
        self.source.seek(self.at)

    def blocks(self, end: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bytes up to ``end``, whether each lies within a string, and the depth behind it. The state moves along."""
        while data := self.source.read(_BLOCK if end is None else min(_BLOCK, end - self.at)):
            block = np.frombuffer(data, np.uint8)
            quotes = np.flatnonzero(block == ord('"'))
            plain = np.flatnonzero(block != ord("\\"))
            before = np.searchsorted(plain, quotes) - 1
            run = quotes - 1 - np.where(before >= 0, plain[before], -1 - self.escaped)
            flips = np.zeros(len(block), bool)
            flips[quotes[run % 2 == 0]] = True
            inside = np.logical_xor.accumulate(flips) ^ self.inside
            depth = self.depth + np.cumsum(np.where(inside, 0, _STEP[block]), dtype=np.int64)
            tail = len(block) - 1 - (int(plain[-1]) if len(plain) else -1 - self.escaped)
            self.at, self.inside, self.depth, self.escaped = self.at + len(block), bool(inside[-1]), int(depth[-1]), tail % 2 == 1
            yield block, inside, depth


@dataclass
class _Range:
    """What a range of a file holds: the texts of the elements that begin in it, and whether it keeps to the form of an array."""

    texts: list[str | None]
    opened: int = 0
    closed: int = 0
    sound: bool = True


def _read_range(source: pa.NativeFile, start: int, end: int, inside: bool, depth: int) -> _Range:
    """The elements that follow a bracket or comma between two places, each read to its own end."""
    found = _Range([])
    marks: list[tuple[int, int]] = []  # places of the outer array's brackets and commas, and the depth behind them
    reader = _Reader(source, start, inside, depth)
    while reader.at < end or marks and marks[-1][0] < end and marks[-1][1] == 1:
        first, was, own = reader.at, reader.depth, reader.at < end
        block, within, after = next(reader.blocks(end if own else None), (None, None, None))
        if block is None:
            break
        before = np.append(was, after[:-1])
        opens, closes = (before == 0) & (after == 1), (before == 1) & (after == 0)
        at = np.flatnonzero(opens | closes | (block == ord(",")) & (after == 1) & ~within)
        marks += zip((first + at).tolist(), after[at].tolist())
        if own:
            found.opened += int(opens.sum())
            found.closed += int(closes.sum())
            stray = (before <= 0) & ~opens & ~_IS_SPACE[block]
            found.sound &= not stray.any() and bool((block[opens] == ord("[")).all() and (block[closes] == ord("]")).all())
    for (place, level), following in zip(marks, [*marks[1:], None]):
        if place >= end or level == 0:
            break
        if following is None:
            found.texts.append(None)
            break
        source.seek(place)
        mark, text = source.read(1), source.read(following[0] - place - 1).strip(_SPACES)
        if text or mark == b"," or following[1] == 1:
            found.texts.append(text.decode("utf-8", "replace"))
    return found


def _is_value(text: str | None) -> bool:
    try:
        at = skip_space(text or "", 0)
        return skip_space(text or "", read_value(text or "", at)[1]) == len(text or "")
    except ValueError:
        return False


def read_json_arrays(spark: SparkSession, folder: str, files: DataFrame | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """source_path, record_pos and text of every element of a folder's JSON-array files.

    ``files`` (path, size_bytes) chooses some of them. A file that is no well-formed array gives no rows.
    """
    files = (list_files(spark, folder) if files is None else files).filter("size_bytes > 0")
    width = F.lit(range_bytes).cast("long")
    ranges = files.select("path", "size_bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, width)).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + width, "size_bytes").alias("end")).repartition("path", "start")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            rows = []
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{base}/{path}") as source:
                    reader, within = _Reader(source, start), 0
                    for block, inside, _ in reader.blocks(end):
                        within += int(_STEP[block][inside].sum(dtype=np.int64))
                    rows.append((reader.inside, reader.depth, within))
            columns = [pa.array([int(r[i]) for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "flips", "outer", "inner"])

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    found = ranges.mapInArrow(scan, "path string, start long, end long, flips long, outer long, inner long")
    found = found.withColumn("inside", F.coalesce(F.sum("flips").over(before), F.lit(0)) % 2 == 1)
    found = found.withColumn("change", F.when(F.col("inside"), F.col("inner")).otherwise(F.col("outer")))
    found = found.select("path", "start", "end", "inside", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("depth"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            for path, start, end, inside, depth in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_file(f"{base}/{path}") as source:
                    found = _read_range(source, start, end, inside, depth)
                # The row behind the last element speaks for the range.
                sound = [*map(_is_value, found.texts), found.sound]
                counts = [[0] * len(found.texts) + [n] for n in (found.opened, found.closed)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(sound)), pa.array([start] * len(sound), pa.int64()), pa.array(range(len(sound)), pa.int64()),
                    pa.array([*found.texts, None], pa.string()), pa.array(sound), *(pa.array(c, pa.int64()) for c in counts)], names)

    names = ["source_path", "start", "place", "text", "sound", "opened", "closed"]
    rows = found.repartition("path", "start").mapInArrow(
        read, "source_path string, start long, place long, text string, sound boolean, opened long, closed long").checkpoint()
    sizes = rows.groupBy("source_path", "start").agg(
        (F.count(F.lit(1)) - 1).alias("n"), F.bool_and("sound").alias("sound"), F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    whole = Window.partitionBy("source_path")
    one_array = F.bool_and("sound").over(whole) & (F.sum("opened").over(whole) == 1) & (F.sum("closed").over(whole) == 1)
    offset = F.coalesce(F.sum("n").over(whole.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("source_path", "start", "n", offset.alias("offset"), one_array.alias("whole")).filter("whole")
    return rows.join(offsets, ["source_path", "start"]).filter("place < n").select(
        "source_path", (F.col("offset") + F.col("place")).cast("int").alias("record_pos"), "text")
