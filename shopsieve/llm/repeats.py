"""Exact search for long passages that occur more than once, over texts as sequences of words or of bytes.

Seeds: every window of `length` units has an anchor, its k-gram of least hash, so equal windows have equal anchors at
the same place. Consecutive windows with one anchor form a run, the widest stretch around it, and only runs whose
anchor occurs again are looked at. Extension: equal runs match as a whole; where runs around the same anchor differ,
their windows are compared one by one, which finds the exact ends of a match. Copies of a run are counted, never
paired, so a passage in a third of all documents costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopsieve.llm.storage import write_and_read
from shopsieve.llm.textscan import Texts, Words, byte_values, mix, slices

_ODD = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(24)
_PLACE = np.uint64((1 << 24) - 1)


class Units:
    """Hashes of any stretch of a sequence of unit values; text i has the units starts[i] to ends[i]."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        n = len(values) + 1
        powers, self._back = (np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64)), dtype=np.uint64) for b in (_ODD, pow(_ODD, -1, 1 << 64)))
        self._sums = np.append(np.uint64(0), np.cumsum(values * powers[:-1], dtype=np.uint64))
        self.starts, self.ends = starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


def word_units(column: pa.Array) -> Units:
    words = Words(Texts(column))
    return Units(words.hashes, words.first, words.first + words.counts)


def byte_units(column: pa.Array) -> Units:
    texts = Texts(column)
    return Units(byte_values(texts.data), texts.starts, texts.ends)


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage: `length` units, seeded by k-grams of `seed` units.

    With `keep_first` the first occurrence (least doc_id, then start) is no repeat; otherwise all occurrences are.
    """

    read: Callable[[pa.Array], Units]
    length: int
    seed: int
    keep_first: bool


def find_runs(units: Units, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, anchor hash and content hash of every run."""
    wide = length - seed + 1
    sizes = np.maximum(units.ends - units.starts - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    if not len(doc):
        return doc, doc, doc, np.empty(0, np.uint64), np.empty(0, np.uint64)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes - units.starts, sizes)
    places = np.arange(len(units._sums) - seed)
    grams = units.hashes(places, places + seed)
    least = grams >> _PLACE_BITS << _PLACE_BITS | places.astype(np.uint64) & _PLACE
    reach = 1
    while 2 * reach <= wide:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(least) - wide + reach], least[wide - reach:])
    anchor = at + ((least[at] - at.astype(np.uint64)) & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])))
    n = np.diff(np.append(new, len(doc)))
    first = at[new]
    return doc[new], first - units.starts[doc[new]], n, grams[anchor[new]], units.hashes(first, first + n - 1 + length)


def _runs(docs: DataFrame, what: Passages) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            doc, first, n, anchor, content = find_runs(what.read(part.column("text")), what.length, what.seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), part.column("doc_id").take(pa.array(doc)),
                 pa.array(first, pa.int32()), pa.array(n, pa.int32())], ["anchor", "content", "doc_id", "start", "n"])

    return docs.mapInArrow(find, "anchor long, content long, doc_id long, start int, n int")


def _windows(marked: DataFrame, what: Passages) -> DataFrame:
    """Hash and place of every window of the runs that need a closer look."""
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            units = what.read(part.column("text"))
            spans = [(i, r["start"], r["n"]) for i, runs in enumerate(part.column("runs").to_pylist()) for r in runs if r["open"]]
            doc, start, n = np.array(spans, np.int64).reshape(-1, 3).T
            at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
            doc = np.repeat(doc, n)
            h = units.hashes(units.starts[doc] + at, units.starts[doc] + at + what.length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(h.view(np.int64)), part.column("doc_id").take(pa.array(doc)), pa.array(at, pa.int32())], ["window", "doc_id", "start"])

    return marked.mapInArrow(hash_windows, "window long, doc_id long, start int")


def find_repeats(docs: DataFrame, what: Passages) -> DataFrame:
    """Every row of docs (doc_id, text) with the window ranges that are repeats: runs and single starts.

    `runs` is an array of (start, n, whole, open), of which those marked whole are repeats; `single` an array of
    starts; both can be null. Null texts have neither. Rows without doc_id are left as they are and not searched.
    """
    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null")
    runs = _runs(known, what)
    again = write_and_read(runs.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"))
    runs = write_and_read(runs.join(again, "anchor"))

    place = F.struct("doc_id", "start")
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    differing = contents.groupBy("anchor").agg((F.count("*") > 1).alias("differs"))
    contents = contents.join(differing, "anchor").where("copies > 1 or differs")
    is_first = place == F.col("first")
    whole = ~is_first if what.keep_first else F.col("copies") > 1
    marked = runs.join(contents, ["anchor", "content"]).select(
        "doc_id", "start", "n", whole.alias("whole"), (is_first & F.col("differs")).alias("open")).where("whole or open")
    marked = write_and_read(marked.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "whole", "open")).alias("runs")))

    windows = _windows(texts.join(marked.where(F.exists("runs", lambda r: r["open"])), "doc_id"), what)
    several = windows.groupBy("window").agg(F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1")
    single = windows.join(several, "window")
    if what.keep_first:
        single = single.where(place != F.col("first"))
    single = write_and_read(single.groupBy("doc_id").agg(F.collect_list("start").alias("single")))
    return texts.join(marked.join(single, "doc_id", "left"), "doc_id", "left").select("doc_id", "text", "runs", "single")


def covered_units(units: Units, runs: list[list[dict] | None], single: list[list[int] | None], length: int) -> list[np.ndarray]:
    """For each text a flag for every unit: whether a repeated window covers it."""
    out = []
    for size, some, starts in zip((units.ends - units.starts).tolist(), runs, single, strict=True):
        change = np.zeros(size + 1, np.int64)
        spans = [(r["start"], r["start"] + r["n"] - 1 + length) for r in some or [] if r["whole"]] + [(s, s + length) for s in starts or []]
        if spans:
            first, end = np.array(spans).T
            np.add.at(change, first, 1)
            np.add.at(change, end, -1)
        out.append(np.cumsum(change[:-1]) > 0)
    return out
