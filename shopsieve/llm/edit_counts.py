"""Edit-aware token counts: after an edit only the touched part of a document is encoded again.

A document is a segment tree whose leaves are short runs of pre-tokens and whose nodes hold the characters and tokens
below them. An edit finds its leaves by character offset, splits them and as much context as the split pattern can
see, and renews the sums above. Documents of a slice take their n-th edits together, so that new pre-tokens are
encoded in bulk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopsieve.llm.byte_bpe import ByteBpe, ship_ranks, shipped_bpe
from shopsieve.llm.textscan import slices

LEAF_WORDS = 64
#: A match of the split pattern depends on at most so many characters behind its end.
LOOKAHEAD = 2


class CountTree:
    """Token counts of one text, kept by run of pre-tokens."""

    def __init__(self, words: list[str], counts: np.ndarray) -> None:
        starts = range(0, len(words), LEAF_WORDS)
        self.leaves = ["".join(words[i:i + LEAF_WORDS]) for i in starts] or [""]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        self.chars[self.width:self.width + len(self.leaves)] = map(len, self.leaves)
        if words:
            self.tokens[self.width:self.width + len(self.leaves)] = np.add.reduceat(counts, starts).tolist()
        for k in range(self.width - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character `at`, and the offset of its first character."""
        k, start = 1, 0
        while k < self.width:
            k *= 2
            if at >= start + self.chars[k] and self.chars[k + 1]:
                start += self.chars[k]
                k += 1
        return k - self.width, start

    def edit(self, bpe: ByteBpe, start: int, removed: int, inserted: str) -> tuple[int, int, list[str]]:
        """Replace text; returns the first and last leaf concerned and the pre-tokens that they now hold together."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(removed, 0), self.chars[1])
        first, offset = self._find(max(0, start - LOOKAHEAD))
        last, last_offset = self._find(max(end - 1, start))
        old = "".join(self.leaves[first:last + 1])
        text = old[:start - offset] + inserted + old[end - offset:]
        while True:
            following = last + 1
            ahead = ""
            while following < len(self.leaves) and len(ahead) < LOOKAHEAD:
                ahead += self.leaves[following]
                following += 1
            words, size = [], 0
            for match in bpe.split.finditer(text + ahead):
                if size >= len(text):
                    break
                words.append(match.group())
                size += len(words[-1])
            if size == len(text):
                return first, last, words
            last += 1
            text += self.leaves[last]

    def store(self, first: int, last: int, words: list[str], n_tokens: int) -> None:
        """Put the pre-tokens into the first leaf, empty the others and renew the sums above them."""
        for leaf in range(first, last + 1):
            self.leaves[leaf] = "".join(words) if leaf == first else ""
            k = leaf + self.width
            self.chars[k], self.tokens[k] = len(self.leaves[leaf]), n_tokens if leaf == first else 0
            while k := k >> 1:
                self._sum(k)


def count_edited(bpe: ByteBpe, texts: list[str], edits: list[list[dict]]) -> tuple[list[int], list[int], list[int]]:
    """Tokens before and after the edits of each text, and the number of pre-tokens encoded again."""
    words = list(map(bpe.split.findall, texts))
    trees = [CountTree(w, c) for w, c in zip(words, bpe.count_batch(words), strict=True)]
    before, again = [t.tokens[1] for t in trees], [0] * len(trees)
    for turn in range(max(map(len, edits), default=0)):
        some = [i for i, e in enumerate(edits) if turn < len(e)]
        spans = [trees[i].edit(bpe, (e := edits[i][turn])["start"] or 0, e["removed"] or 0, e["inserted"] or "") for i in some]
        for i, span, counts in zip(some, spans, bpe.count_batch([s[2] for s in spans]), strict=True):
            trees[i].store(*span, int(counts.sum()))
            again[i] += len(counts)
    return before, [t.tokens[1] for t in trees], again


def count_with_edits(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of whole texts before and after their edits: doc_id, n_tokens, n_tokens_edited, n_encoded_again.

    `docs` has doc_id, text and edits, an array of (start, removed, inserted) in characters that are applied in order,
    each to the result of the one before. Offsets outside the text are moved to its border. A null text is empty,
    null edits are none, and other columns are not read.
    """
    name = ship_ranks(spark, tokenizer_dir)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shipped_bpe(name)
        for part in slices(batches):
            edits = [[e for e in x or [] if e] for x in part.column("edits").to_pylist()]
            found = count_edited(bpe, [t or "" for t in part.column("text").to_pylist()], edits)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in found)],
                ["doc_id", "n_tokens", "n_tokens_edited", "n_encoded_again"])

    return docs.select("doc_id", "text", "edits").mapInArrow(
        count, "doc_id long, n_tokens long, n_tokens_edited long, n_encoded_again long")
