"""Removes passages that repeat across documents: by words, keeping first occurrences, or by bytes, keeping none."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopsieve.llm.repeats import Passages, byte_units, covered_units, find_repeats, word_units
from shopsieve.llm.textscan import slices


def cut_repeated_words(docs: DataFrame, length: int = 20) -> DataFrame:
    """Texts without the words of any `length`-word passage that starts earlier: doc_id, n_words, n_removed, kept.

    Earlier means in a smaller doc_id, or before it in the same text. `kept` has the remaining words joined by one
    space. Passages are judged on the texts as they come in. Null and empty texts have no words; rows that share a
    doc_id count as one document.
    """
    what = Passages(word_units, length, seed=max(1, length // 4), keep_first=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            flags = covered_units(what.read(part.column("text")), part.column("runs").to_pylist(), part.column("single").to_pylist(), length)
            texts = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
            kept = [b" ".join([w for w, gone in zip(t, f.tolist(), strict=True) if not gone]) for t, f in zip(texts, flags, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, flags), pa.int64()), pa.array([int(f.sum()) for f in flags], pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return find_repeats(docs, what).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def cut_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Texts without the bytes of any `length`-byte string that starts anywhere else too, be it in the same text.

    Returns doc_id, n_bytes, n_removed, n_spans (longest removed stretches) and kept, the remaining bytes, which may
    break characters apart. A null text is empty. Repeated rows are repeats of each other.
    """
    what = Passages(byte_units, length, seed=max(1, length // 2), keep_first=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            flags = covered_units(what.read(part.column("text")), part.column("runs").to_pylist(), part.column("single").to_pylist(), length)
            texts = [np.frombuffer(t or b"", np.uint8) for t in part.column("text").cast(pa.binary()).to_pylist()]
            spans = [int(np.count_nonzero(f[1:] & ~f[:-1]) + (len(f) > 0 and f[0])) for f in flags]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array([int(f.sum()) for f in flags], pa.int64()),
                 pa.array(spans, pa.int64()), pa.array([t[~f].tobytes() for t, f in zip(texts, flags, strict=True)], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return find_repeats(docs, what).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
