"""Byte-level BPE encoding and decoding against a public rank file.

Every pre-token gets a segment tree over its byte positions. A leaf holds the rank of the pair that starts at that
position and each inner node the leftmost minimum of its children, so the root names the next merge. A merge then
updates only the two leaves whose pairs changed and their ancestors. All distinct pre-tokens of one length class are
worked on together as the rows of numpy arrays; one step merges one pair in each row.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from shopsieve.llm.textscan import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_NONE = np.int64(1 << 30)
_PLACE_BITS = 32
FEW_ROWS = 12  # blocks of fewer words are merged one word at a time


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, lines: bytes, cache_words: int = 400_000) -> None:
        self.cache_words = cache_words
        self._forget()
        ranks = {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines.splitlines() if x.strip())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(SPLIT_PATTERN)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted(
            (ranks[t[:k]] << 32 | ranks[t[k:]], rank)
            for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self._pairs, self._merged = np.array(pairs, np.int64).T.copy()
        self._rank_of = dict(pairs)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or a value above all ranks where the pair is no token."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where((self._pairs[at] == keys) & (right >= 0), self._merged[at], _NONE)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to rows of byte ids (-1 behind the end); merged-away positions become -1."""
        n, width = ids.shape
        row = np.arange(n)
        position = np.arange(width)
        nxt, prv = np.tile(position + 1, (n, 1)), np.tile(position - 1, (n, 1))
        tree = np.full((n, 2 * width), _NONE << _PLACE_BITS)
        right = np.concatenate([ids[:, 1:], np.full((n, 1), -1)], axis=1)
        tree[:, width:] = self._pair_ranks(ids, right) << _PLACE_BITS | position
        for k in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1], out=tree[:, k])
        tree, flat, nxt, prv = tree.ravel(), ids.ravel(), nxt.ravel(), prv.ravel()
        while len(row := row[tree[row * 2 * width + 1] < _NONE << _PLACE_BITS]):
            line, root = row * width, row * 2 * width
            best = tree[root + 1]
            at = best & ((1 << _PLACE_BITS) - 1)
            gone = nxt[line + at]
            merged = best >> _PLACE_BITS
            flat[line + at], flat[line + gone] = merged, -1
            after, before = nxt[line + gone], prv[line + at]
            nxt[line + at] = after
            inside = np.flatnonzero(after < width)
            following = np.full(len(row), -1)
            following[inside] = flat[line[inside] + after[inside]]
            prv[line[inside] + after[inside]] = at[inside]
            self._update(tree, root, gone + width, _NONE << _PLACE_BITS, width)
            self._update(tree, root, at + width, self._pair_ranks(merged, following) << _PLACE_BITS | at, width)
            inside = np.flatnonzero(before >= 0)
            before = before[inside]
            pair = self._pair_ranks(flat[line[inside] + before], merged[inside]) << _PLACE_BITS | before
            self._update(tree, root[inside], before + width, pair, width)
        return ids

    @staticmethod
    def _update(tree: np.ndarray, root: np.ndarray, node: np.ndarray, value: np.ndarray | int, width: int) -> None:
        """Set one leaf in each row's tree and renew the minima above it."""
        tree[root + node] = value
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            pair = root + 2 * node
            tree[root + node] = np.minimum(tree[pair], tree[pair + 1])

    def _merge_word(self, ids: np.ndarray) -> np.ndarray:
        """`_merge_rows` for a single row. Plain lists are faster here, and a change stops where it alters no minimum."""
        width, none = len(ids), int(_NONE) << _PLACE_BITS
        leaves = self._pair_ranks(ids, np.append(ids[1:], -1)) << _PLACE_BITS | np.arange(width)
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).min(axis=1))
        tree = [none, *np.concatenate(levels[::-1]).tolist()]
        found, nxt, prv, rank_of = ids.tolist(), list(range(1, width + 1)), list(range(-1, width - 1)), self._rank_of

        def renew(place: int, following: int) -> None:
            rank = rank_of.get(found[place] << 32 | found[following]) if following < width and found[following] >= 0 else None
            value = none if rank is None else rank << _PLACE_BITS | place
            node = place + width
            tree[node] = value
            while node > 1:
                beside = tree[node ^ 1]
                node >>= 1
                value = min(value, beside)
                if tree[node] == value:
                    break
                tree[node] = value

        while (best := tree[1]) < none:
            at = best & ((1 << _PLACE_BITS) - 1)
            gone = nxt[at]
            after = nxt[at] = nxt[gone]
            found[at], found[gone] = best >> _PLACE_BITS, -1
            if after < width:
                prv[after] = at
            renew(gone, width)
            renew(at, after)
            if prv[at] >= 0:
                renew(prv[at], at)
        return np.array(found)

    def encode_words(self, words: list[bytes], cells: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the n + 1 offsets of the words in it. `cells` bounds a block of rows."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts, parts = np.zeros(len(words), np.int64), []
        classes = np.maximum(1, np.ceil(np.log2(np.maximum(sizes, 1)))).astype(int)
        for c in np.unique(classes):
            width, members = 1 << int(c), np.flatnonzero(classes == c)
            for lo in range(0, len(members), step := max(1, cells >> int(c))):
                some = members[lo:lo + step]
                ids = np.full((len(some), width), -1, np.int64)
                filled = np.arange(width) < sizes[some][:, None]
                ids[filled] = self._byte_ids[np.frombuffer(b"".join([words[i] for i in some]), np.uint8)]
                ids = self._merge_rows(ids) if len(some) >= FEW_ROWS else np.stack([self._merge_word(row) for row in ids])
                counts[some] = (ids >= 0).sum(axis=1)
                parts.append((some, ids[ids >= 0]))
        offsets = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(offsets[-1], np.int64)
        for some, ids in parts:
            out[_ranges(offsets[some], counts[some])] = ids
        return out, offsets

    def _codes(self, word_lists: list[list[str]]) -> list[np.ndarray]:
        """Number each pre-token; new ones are encoded and kept until there are `cache_words` of them."""
        if len(self._index) > self.cache_words:
            self._forget()
        known, index = len(self._index), self._index
        codes = [np.fromiter(map(index.__getitem__, w), np.int64, len(w)) for w in word_lists]
        ids, offsets = self.encode_words([w.encode() for w in islice(index, known, None)])
        self._offsets = np.append(self._offsets, offsets[1:] + len(self._ids))
        self._ids = np.append(self._ids, ids)
        return codes

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        codes = self._codes(list(map(self.split.findall, texts)))
        return [self._ids[_ranges(self._offsets[c], self._offsets[c + 1] - self._offsets[c])] for c in codes]

    def count_batch(self, word_lists: list[list[str]]) -> list[np.ndarray]:
        """Number of tokens of each pre-token in each list."""
        return [self._offsets[c + 1] - self._offsets[c] for c in self._codes(word_lists)]

    def _forget(self) -> None:
        self._index: defaultdict[str, int] = defaultdict()
        self._index.default_factory = self._index.__len__
        self._ids, self._offsets = np.empty(0, np.int64), np.zeros(1, np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + counts, counts)


@lru_cache(maxsize=2)
def _shipped(name: str) -> ByteBpe:
    with open(SparkFiles.get(name), "rb") as f:
        return ByteBpe(f.read())


def ship_ranks(spark: SparkSession, folder: str | None = None, name: str = RANK_FILE) -> str:
    """Send the rank file to every executor; returns the name under which `shipped_bpe` finds it there."""
    spark.sparkContext.addFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return name


def shipped_bpe(name: str) -> ByteBpe:
    """The encoder for a shipped rank file, built once in each Python worker."""
    return _shipped(name)


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each whole text and the bytes they decode to: doc_id, ids array<int>, decoded binary.

    A null or empty text has no ids. Repeated rows give repeated results; columns other than doc_id and text are
    not read. The split pattern's matches are encoded separately and no special tokens are recognised.
    """
    name = ship_ranks(spark, tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shipped_bpe(name)
        for part in slices(batches):
            found = bpe.encode_batch([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found, pa.list_(pa.int32())), pa.array([bpe.decode(i) for i in found], pa.binary())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text of each document.

    Same rules as `encode_documents`, but only the digests leave the Python worker.
    """
    name = ship_ranks(spark, tokenizer_dir)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shipped_bpe(name)
        numbers = [str(i) for i in range(len(bpe.tokens))]
        for part in slices(batches):
            found = bpe.encode_batch([t or "" for t in part.column("text").to_pylist()])
            ids = [hashlib.sha256(" ".join(map(numbers.__getitem__, i.tolist())).encode()).hexdigest() for i in found]
            decoded = [hashlib.sha256(bpe.decode(i)).hexdigest() for i in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(ids), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
