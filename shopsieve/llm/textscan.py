"""Whole-column text scanning with numpy: word spans, 64-bit span hashes and counts per document.

Arrow batches are cut into slices of a few megabytes at document borders, so memory follows the slice (or the
longest single document), not the table. Words are the longest runs without space, tab, line feed, vertical tab,
form feed or carriage return; these are single bytes in UTF-8, so all scanning is done on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
WORD = r"[^\x20\x09-\x0D]+"

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, _BLOCK)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches at row borders so that each slice holds about `size` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def prefix_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Polynomial hash of data[:p] for each p of the ascending positions `at`, in blocks of bounded memory."""
    out = np.empty(len(at), np.uint64)
    carry, scale, step, lo = np.uint64(0), 1, pow(_BASE, _BLOCK, 1 << 64), 0
    for b in range(0, len(data) + 1, _BLOCK):
        part = data[b:b + _BLOCK]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[:len(part)], out=sums[1:])
        hi = lo + int(np.searchsorted(at[lo:], b + _BLOCK))
        out[lo:hi] = carry + sums[at[lo:hi] - b] * np.uint64(scale)
        carry = carry + sums[-1:] * np.uint64(scale)
        scale, lo = scale * step & _MASK, hi
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for ascending starts and ascending ends; equal bytes have equal hashes."""
    blocks = _powers(pow(_BASE, -_BLOCK, 1 << 64), len(data) // _BLOCK + 1)
    shift = _INVERSES[starts % _BLOCK] * blocks[starts // _BLOCK]
    h = (prefix_hashes(data, ends) - prefix_hashes(data, starts)) * shift
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class Texts:
    """The texts of one slice as one byte array, with a line feed before, between and after them."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        self.texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        joined = b"\n" + b"\n".join(self.texts) + b"\n"
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.starts = 1 + np.concatenate([[0], np.cumsum(self.sizes + 1)])[:-1]
        self.ends = self.starts + self.sizes

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.ends] - total[self.starts]


class Words:
    """Words of the texts of one slice: byte spans, hashes, and for each text the index of its first word."""

    def __init__(self, texts: Texts) -> None:
        self.space = _SPACE[texts.data]
        edges = np.flatnonzero(self.space[1:] != self.space[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, texts.starts)
        self.counts = np.diff(np.append(self.first, len(self.starts)))
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        self.hashes = span_hashes(texts.data, self.starts, self.ends)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n consecutive words that lies within one text."""
        if len(self.doc) < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        last = len(self.doc) - n + 1
        h = np.zeros(last, np.uint64)
        for k in range(n):
            h = h * np.uint64(0x2545F4914F6CDD1D) + self.hashes[k:last + k]
        at = np.flatnonzero(self.doc[:last] == self.doc[n - 1:])
        return at, mix(h[at])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether an equal key stands before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _BYTE_VALUES[data]
