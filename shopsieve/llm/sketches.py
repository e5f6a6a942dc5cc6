"""Shingle sets of texts and their fast similarity sketches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopsieve.llm.textscan import Texts, Words, mix

_TURNS = mix(np.arange(1, 4097, dtype=np.uint64))


@dataclass
class ShingleSets:
    """Distinct shingle hashes of every text: text i has values[first[i]:first[i + 1]], ascending."""

    values: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def digests(self) -> np.ndarray:
        """Two 64-bit sums for each set, equal for equal sets."""
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.values ^ np.uint64(k)))]) for k in (1, 2)]
        return np.stack([s[self.first[1:]] - s[self.first[:-1]] for s in sums], axis=1)


def shingle_sets(column: pa.Array, words_each: int) -> ShingleSets:
    """Sets of word shingles with A-Z in lower case. A text with fewer words has them all as one shingle, if any."""
    texts = Texts(column, lower=True)
    words = Words(texts)
    at, h = words.windows(words_each)
    short = np.flatnonzero((words.counts > 0) & (words.counts < words_each))
    whole = np.zeros(len(short), np.uint64)
    for k in range(words_each - 1):
        more = words.counts[short] > k
        whole[more] = mix(whole[more] + words.hashes[words.first[short[more]] + k] + np.uint64(k))
    doc, h = np.concatenate([words.doc[at], short]), np.concatenate([h, whole])
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
    return ShingleSets(h[new], np.searchsorted(doc[new], np.arange(len(texts.texts) + 1)))


def similarity_sketch(sets: ShingleSets, size: int) -> np.ndarray:
    """Fast similarity sketch of each set: `size` coordinates that agree with probability of the sets' similarity.

    In each round every element is hashed to a bin with a value, and a bin keeps the least value of the first round
    that reaches it. The first `size` rounds choose bins freely; round `size` + k sends all elements to bin k, so
    that every bin of a non-empty set is filled at the end. Sets that are full leave early.
    """
    n = len(sets.sizes)
    out = np.full((n, size), np.iinfo(np.uint64).max)
    doc = np.repeat(np.arange(n), sets.sizes)
    values = sets.values
    for turn in range(2 * size):
        if not len(values):
            break
        h = mix(values ^ _TURNS[turn])
        bins = (h % np.uint64(size)).astype(np.int64) if turn < size else np.full(len(h), turn - size)
        cells = doc * size + bins
        value = (h >> np.uint64(9)) | np.uint64(min(turn, 255) % 256) << np.uint64(55)
        free = out.ravel()[cells] >> np.uint64(55) >= turn
        np.minimum.at(out.ravel(), cells[free], value[free])
        left = (out == np.iinfo(np.uint64).max).any(axis=1)[doc]
        values, doc = values[left], doc[left]
    return out
