"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Equal shingle sets are one class from the start. The sketches of classes are cut into bands; classes that share a
band are candidates. Within a band every class is first compared with the most widely shared one, which in a family of
edited copies is the text that the others come from, and this links most of a family. Pairs that share a band and are
still in different groups are then compared by the parities of their shingles, which rule out most of them for certain.
Each link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopsieve.llm.components import connected_components
from shopsieve.llm.sketches import ShingleSets, shingle_sets, similarity_sketch
from shopsieve.llm.storage import checkpoint, write_and_read
from shopsieve.llm.textscan import mix, slices

BANDS, ROWS_EACH = 32, 4
PARITY_BITS = 1024
BLOCK_CLASSES = 4096


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    parts = sketch.reshape(len(sketch), BANDS, ROWS_EACH)
    h = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), parts.shape[:2])
    for k in range(ROWS_EACH):
        h = mix(h + parts[:, :, k])
    return h


def parities(sets: ShingleSets) -> np.ndarray:
    """For each set, whether an odd number of its shingles falls on each of PARITY_BITS bits, packed into bytes.

    A shingle in both of two sets changes neither bit, so two rows differ in no more bits than the sets in shingles.
    """
    n = len(sets.sizes)
    cells = np.repeat(np.arange(n), sets.sizes) * PARITY_BITS + (sets.values % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=n * PARITY_BITS) & 1).astype(bool).reshape(n, PARITY_BITS), axis=1)


def _sketch_rows(docs: DataFrame, words_each: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), words_each)
            keys = band_keys(similarity_sketch(sets, BANDS * ROWS_EACH)).view(np.int64)
            digests = sets.digests().view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
            odd = pa.array([row.tobytes() for row in parities(sets)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sets.sizes, pa.int64()), pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()), bands, odd],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "parities"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, parities binary")


def _shared_bands(classes: DataFrame) -> DataFrame:
    """Classes of every band that more than one class has: band, first_id, n_shingles, n_classes.

    Counts are written before they are joined, so that Spark can split a very common band over tasks.
    """
    bands = classes.select("first_id", "n_shingles", F.explode("bands").alias("band"))
    sizes = write_and_read(bands.groupBy("band").agg(F.count("*").alias("n_classes")).where("n_classes > 1"))
    return write_and_read(bands.join(sizes, "band"))


def _hub_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (doc_id, hub) of each class and its bands' most widely shared ones, if their set sizes allow the similarity."""
    reach = shared.groupBy("first_id").agg(F.sum("n_classes").alias("reach"))
    hubs = write_and_read(shared.join(reach, "first_id").groupBy("band").agg(F.max(F.struct("reach", "first_id", "n_shingles")).alias("hub")))
    fits = F.least("n_shingles", "hub.n_shingles") * 100 >= F.greatest("n_shingles", "hub.n_shingles") * percent
    return shared.join(hubs, "band").where((F.col("first_id") != F.col("hub.first_id")) & fits).select(
        F.col("first_id").alias("doc_id"), F.col("hub.first_id").alias("hub")).distinct()


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by block, cut so that no block is torn."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column("block").to_numpy()
        start = int(np.searchsorted(blocks, blocks[-1]))
        if held and (start or held[-1].column("block")[-1].as_py() != blocks[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _similar_parities(rows: pa.Table, percent: int, pairs_each: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of the pairs within a block, from different groups, whose sizes and parities allow the similarity."""
    ids, size, group, side = (rows.column(c).to_numpy() for c in ("first_id", "n_shingles", "component", "side"))
    odd = np.frombuffer(b"".join(rows.column("parities").to_pylist()), np.uint64).reshape(len(ids), -1)
    blocks = rows.column("block").to_numpy()
    block = np.concatenate([[0], np.cumsum(blocks[1:] != blocks[:-1])]) << 40
    following = np.searchsorted(block + size, block + size * 100 // percent, "right") - np.arange(len(ids)) - 1
    total = np.concatenate([[0], np.cumsum(following)])
    lo = 0
    while lo < len(ids):
        hi = max(lo + 1, int(np.searchsorted(total, total[lo] + pairs_each, "right")) - 1)
        a = np.repeat(np.arange(lo, hi), following[lo:hi])
        b = a + 1 + np.arange(total[lo], total[hi]) - total[a]
        apart = (group[a] != group[b]) & ((side[a] != side[b]) | (side[a] < 0))
        a, b = a[apart], b[apart]
        differ = np.bitwise_count(odd[a] ^ odd[b]).sum(axis=1, dtype=np.int64)
        near = differ * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
        yield ids[a[near]], ids[b[near]]
        lo = hi


def _pairs_across(shared: DataFrame, classes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (doc_id, hub) that share a band, lie in different groups and may be similar enough.

    The classes of a common band are dealt to parts, and every two parts meet in a block of their own, so that no task
    has to hold the whole band and no pair is left out. Pairs are rows only after their parities are compared.
    """
    members = write_and_read(shared.select("band", "first_id").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "band", "first_id", F.coalesce("component", "first_id").alias("component")))
    mixed = write_and_read(members.groupBy("band").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.count("*") / BLOCK_CLASSES).alias("n_parts")
    ).where("least < most").select("band", "n_parts"))
    dealt = members.join(mixed, "band").withColumn("part", F.pmod(F.xxhash64("first_id"), "n_parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)))
    blocks = dealt.join(classes.select("first_id", "n_shingles", "parities"), "first_id").select(
        F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).alias("side"), "first_id", "component", "n_shingles", "parities")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            for a, b in _similar_parities(rows, percent):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["doc_id", "hub"])

    return blocks.repartition("block").sortWithinPartitions("block", "n_shingles").mapInArrow(compare, "doc_id long, hub long").distinct()


def _confirm(pairs: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough, as edges (a, b)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=1 << 20):
            sets = [shingle_sets(part.column(c), words_each) for c in ("text", "hub_text")]
            row = [np.repeat(np.arange(part.num_rows, dtype=np.uint64), s.sizes) for s in sets]
            _, at, _ = np.intersect1d(*(mix(s.values ^ mix(r)) for s, r in zip(sets, row, strict=True)), assume_unique=True, return_indices=True)
            common = np.bincount(row[0][at].astype(np.int64), minlength=part.num_rows)
            similar = 100 * common >= percent * (sets[0].sizes + sets[1].sizes - common)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("hub")], ["a", "b"]).filter(pa.array(similar & (common > 0)))

    texts = docs.select("doc_id", "text")
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub")
    return both.select("doc_id", "hub", "text", "hub_text").mapInArrow(compare, "a long, b long")


def group_near_copies(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id (its smallest doc_id) and kept (true for that one).

    Documents are linked when their sets of `words_each`-word shingles share `percent` % of their union; A-Z count as
    a-z. Shorter texts are one shingle. Null texts and texts without words are linked with nothing. Rows with the
    same doc_id count as one document; a row without doc_id is its own group and is kept.
    """
    rows = checkpoint(_sketch_rows(docs, words_each))
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("parities").alias("parities"))
    shared = _shared_bands(classes)
    links = checkpoint(_confirm(_hub_pairs(shared, percent), docs, words_each, percent))
    across = _confirm(_pairs_across(shared, classes, connected_components(links), percent), docs, words_each, percent)
    groups = connected_components(links.union(across))
    members = classes.select("set_a", "set_b", "first_id").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component"))
    found = rows.select("doc_id", "n_shingles", "set_a", "set_b").join(members, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_copies(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The rows of the first document of every group, with all their columns."""
    copies = group_near_copies(docs, words_each, percent).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
