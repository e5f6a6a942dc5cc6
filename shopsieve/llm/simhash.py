"""Document fingerprints by SimHash, and a search for all fingerprints within a Hamming radius.

Words and pairs of neighbouring words are hashed to 128 bits; each distinct one votes on every bit, weighted by
its length and damped frequency, and the fingerprint keeps the winning signs. Texts that share most terms differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopsieve.llm.textscan import Texts, Words, mix, slices

BITS = 128
ROWS_PER_RANGE, MOST_RANGES = 5_000, 100_000
_SIGNS = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1)


def fingerprint_bytes(column: pa.Array) -> np.ndarray:
    """A row of 16 bytes for each text; a text without words has all bits unset."""
    texts = Texts(column)
    words = Words(texts)
    at, pairs = words.windows(2)
    sizes = (words.ends - words.starts).astype(float)
    doc = np.concatenate([words.doc, words.doc[at]])
    weight = np.concatenate([sizes, sizes[at] + sizes[at + 1] if len(at) else sizes[:0]])
    h = np.concatenate([words.hashes, pairs])
    _, one, times = np.unique(mix(h ^ mix(doc.astype(np.uint64))), return_index=True, return_counts=True)
    doc, h, weight = doc[one] * 256, h[one], weight[one] * (1 + np.log(times))
    votes = np.stack([h, mix(h + np.uint64(0x9E3779B97F4A7C15))], axis=1).view(np.uint8)
    n = len(texts.texts)
    out = np.empty((n, BITS // 8), np.uint8)
    for k in range(BITS // 8):
        total = np.bincount(doc + votes[:, k], weights=weight, minlength=n * 256).reshape(n, 256) @ _SIGNS
        out[:, k] = np.packbits(total > 0, axis=1)[:, 0]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of two rows of fingerprints, from 0 to 1."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint (hex) of every whole text; null counts as empty, repeated rows repeat."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = fingerprint_bytes(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([f.tobytes().hex() for f in found])], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint string")


def find_close(queries: DataFrame, fingerprints: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs of a query and a stored fingerprint that differ in at most `radius` bits.

    Both tables have doc_id and fingerprint (hex). Returns doc_id, near_doc_id and distance, without a document's own
    row. The bits are cut into radius + 2 blocks, of which two at least must agree; one table for each two blocks
    finds these pairs, and a pair counts in the first table that has it. Equal fingerprints are joined once and
    expanded at the end. Null fingerprints match nothing.
    """
    blocks = radius + 2
    edges = [BITS // 4 * k // blocks for k in range(blocks + 1)]  # in hex digits

    def tables(df: DataFrame, name: str) -> DataFrame:
        part = lambda k: F.substring(name, edges[k] + 1, edges[k + 1] - edges[k])
        keys = [F.struct(F.lit(t).alias("t"), part(a).alias("a"), part(b).alias("b")) for t, (a, b) in enumerate(combinations(range(blocks), 2))]
        return df.where(F.col("fingerprint").isNotNull()).select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(F.array(*keys)).alias("k")).select(name, "k.*")

    pairs = tables(queries, "mine").join(tables(fingerprints, "near"), ["t", "a", "b"])
    same = lambda k: F.substring("mine", edges[k] + 1, edges[k + 1] - edges[k]) == F.substring("near", edges[k] + 1, edges[k + 1] - edges[k])
    first = F.coalesce(*(F.when(same(a) & same(b), F.lit(t)) for t, (a, b) in enumerate(combinations(range(blocks), 2))))
    differing = lambda at: F.bit_count(F.conv(F.substring("mine", at, 8), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring("near", at, 8), 16, 10).cast("long")))
    distance = sum((differing(at) for at in range(1, BITS // 4, 8)), F.lit(0))
    pairs = pairs.where(F.col("t") == first).select("mine", "near", distance.alias("distance")).where(F.col("distance") <= radius)
    return (
        pairs.join(queries.select("doc_id", F.col("fingerprint").alias("mine")), "mine")
        .join(fingerprints.select(F.col("doc_id").alias("near_doc_id"), F.col("fingerprint").alias("near")), "near")
        .where("doc_id != near_doc_id").select("doc_id", "near_doc_id", "distance"))


def _with_following(docs: DataFrame) -> DataFrame:
    """Rows dealt into ranges of doc_id (range, ahead, doc_id, text).

    Every range also holds the first row of the next one, marked as ahead; behind the last range comes the first.
    Range borders are values of doc_id that occur, picked by their hash, so a range's first row is known without another
    pass. Ranges hold about ROWS_PER_RANGE rows, more if there would be over MOST_RANGES of them.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    n, low = docs.agg(F.count("*"), F.min("doc_id")).first()
    one_in = max(ROWS_PER_RANGE, n // MOST_RANGES)
    inner = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("doc_id").distinct().collect()
    borders = np.unique(np.array([low or 0, *(r.doc_id for r in inner)], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("doc_id").to_numpy(zero_copy_only=False)
            own = np.searchsorted(borders, ids, "right") - 1
            first = np.flatnonzero(borders[own] == ids)
            for rows, place, ahead in ((np.arange(len(ids)), own, False), (first, (own[first] - 1) % len(borders), True)):
                if len(rows):
                    part = b.take(pa.array(rows)) if ahead else b
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place, pa.int64()), pa.array([ahead] * len(rows)), part.column("doc_id"), part.column("text")],
                        ["range", "ahead", "doc_id", "text"])

    return docs.mapInArrow(deal, "range long, ahead boolean, doc_id long, text string")


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text, of its edited text and their likeness to each other and to the next document.

    The edited text has its last quarter of code points replaced by as many first ones of the next document in
    ascending doc_id (after the last comes the first). Rows without doc_id have no place in this order and are left
    out; rows that share a doc_id are ordered by text; a null text is empty.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for part in slices(batches):
            rows = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks().to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            texts = [t or "" for t in rows.column("text").to_pylist()]
            edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(texts, texts[1:])]
            own, changed = fingerprint_bytes(pa.array(texts)), fingerprint_bytes(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id")[:-1], pa.array(map(len, texts[:-1]), pa.int64()),
                pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([f.tobytes().hex() for f in own[:-1]], pa.string()), pa.array([f.tobytes().hex() for f in changed], pa.string()),
                pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:])),
            ], names).filter(pa.array(~rows.column("ahead").to_numpy(zero_copy_only=False)[:-1].astype(bool)))

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return _with_following(docs).repartition("range").sortWithinPartitions("range", "ahead", "doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
