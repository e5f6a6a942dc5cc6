"""Quality rules: an isolation forest over rule statistics rejects anomalous documents.

Each tree splits a small sample at random features and values; documents that few random splits set apart are
anomalous. The forest is small and fitted on a bounded sample of labelled rows; statistics and verdicts cover every
document and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopsieve.llm.textscan import Texts, Words, mix, repeated, slices, span_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), list(range(65, 91)))
_MARK = np.isin(np.arange(256), list(b"!?"))


def count_statistics(column: pa.Array) -> np.ndarray:
    """One row of `COUNTS` for each text of a slice; a null text counts as empty."""
    texts = Texts(column)
    words = Words(texts)
    data, n = texts.data, len(texts.texts)
    at, keys = words.windows(3)
    twice, _ = repeated(mix(keys + words.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    covered = np.zeros(len(words.doc) + 2, bool)
    for k in range(3):
        covered[at[twice] + k] = True

    breaks = np.flatnonzero(data == 10)
    starts, ends = breaks[:-1] + 1, breaks[1:]
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    doc = np.searchsorted(texts.starts, starts, "right") - 1
    _, later = repeated(mix(span_hashes(data, starts, ends) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return np.stack([
        words.counts,
        texts.count(((data & 0xC0) != 0x80) & ~words.space),
        texts.count(_SYMBOL[data]),
        np.bincount(doc[later], minlength=n),
        np.bincount(words.doc[covered[:-2]], minlength=n),
        texts.count(_CAPITAL[data]),
        texts.count(_MARK[data]),
    ], axis=1)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Documents with fewer than 50 words, or with over half of their words in repeated three-word runs."""
    n_words, n_repeat = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)


def features(counts: np.ndarray) -> np.ndarray:
    """Word length and the rates of symbols, capitals and marks. Repetition is left to the base rules: as a rate it
    would single out short documents for one repeated line."""
    n_words, chars, symbols, _, _, capitals, marks = np.maximum(counts, 0).T.astype(float)
    w, c = np.maximum(n_words, 1), np.maximum(chars, 1)
    return np.stack([chars / w, symbols / w, capitals / c, marks / w], axis=1)


def _expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a binary tree of n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Trees as arrays: feature (-1 at a leaf), split value, left child (the right one follows) and path length."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    min_path: float = -1.0

    @classmethod
    def fit(cls, x: np.ndarray, margin: np.ndarray, n_trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
        """Grow trees on samples of x. Splits fall up to `margin` outside a node's rows, so that values which x never
        shows, such as symbols in clean prose, are set apart too."""
        rng = np.random.default_rng(seed)
        trees = []
        for _ in range(n_trees):
            nodes: list[list[float]] = [[-1, 0, 0, 0]]
            todo = [(0, x[rng.permutation(len(x))[:sample]], 0)]
            while todo:
                at, rows, depth = todo.pop()
                if len(rows) <= 1 or depth >= np.ceil(np.log2(sample)):
                    nodes[at][3] = depth + float(_expected_path(len(rows)))
                    continue
                f = int(rng.integers(x.shape[1]))
                cut = rng.uniform(rows[:, f].min() - margin[f], rows[:, f].max() + margin[f])
                nodes[at][:3] = [f, cut, len(nodes)]
                todo += [(len(nodes), rows[rows[:, f] <= cut], depth + 1), (len(nodes) + 1, rows[rows[:, f] > cut], depth + 1)]
                nodes += [[-1, 0, 0, 0], [-1, 0, 0, 0]]
            a = np.array(nodes)
            trees.append((a[:, 0].astype(int), a[:, 1], a[:, 2].astype(int), a[:, 3]))
        return cls(trees)

    def path(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short paths mean anomalies."""
        total = np.zeros(len(x))
        for feature, cut, left, length in self.trees:
            node = np.zeros(len(x), int)
            while len(row := np.flatnonzero(feature[node] >= 0)):
                at = node[row]
                node[row] = left[at] + (x[row, feature[at]] > cut[at])
            total += length[node]
        return total / max(1, len(self.trees))

    def calibrate(self, x: np.ndarray, good: np.ndarray, max_loss: float = 0.002) -> None:
        """Reject as many bad rows as possible while losing at most `max_loss` of the good ones."""
        path = self.path(x)
        cuts = np.unique(path[~good]) if (~good).any() and good.any() else np.empty(0)
        allowed = cuts[np.searchsorted(np.sort(path[good]), cuts, "right") <= max_loss * good.sum()]
        self.min_path = float(allowed[-1]) if len(allowed) else -1.0

    def accepts(self, counts: np.ndarray) -> np.ndarray:
        return self.path(features(counts)) > self.min_path


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the `COUNTS` of every whole text; a null text counts as empty, repeated rows repeat."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = count_statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T)], ["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def fit_quality_forest(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> IsolationForest:
    """Fit and calibrate the forest on at most `max_rows` labelled documents (doc_id, quality 0 or 1).

    The sample is the labelled rows with the smallest hash, so reruns agree. Good documents that pass the base rules
    grow the trees; these and the bad ones set the threshold. Without good ones the forest rejects nothing.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = text_statistics(docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id")).join(F.broadcast(sample), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", *COUNTS])
    counts, good = rows[COUNTS].to_numpy(), rows["quality"].to_numpy() > 0
    passed = ~base_failed(counts)
    counts, good = counts[passed], good[passed]
    if not good.any():
        return IsolationForest([])
    x = features(counts)
    forest = IsolationForest.fit(x[good], 0.1 * np.ptp(x, axis=0))
    forest.calibrate(x, good)
    return forest


def judge_documents(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """Statistics, base verdict and final verdict of every document.

    Null and empty texts have no words and fail the base rules. Only doc_id and text are read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = count_statistics(part.column("text"))
            failed = base_failed(counts)
            columns = [part.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(~failed & forest.accepts(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """The rows that pass the base rules and the forest, with all their columns as they are."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = count_statistics(part.column("text"))
            yield part.filter(pa.array(~base_failed(counts) & forest.accepts(counts)))

    return docs.mapInArrow(keep, docs.schema)
