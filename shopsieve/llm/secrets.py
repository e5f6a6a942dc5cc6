"""Secret scans: fixed patterns, extended by a character convolutional network over all other candidates.

A candidate is a run of at least 12 characters that keys are written with, without what a pattern finds in it. The network
reads all of it in overlapping windows with their surrounding text, and its highest score counts, so that a key at the end
of a long address or path is seen. It is trained on all labelled findings; its threshold keeps the recall that is asked for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopsieve.llm.storage import write_and_read
from shopsieve.llm.textscan import slices

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_PART = re.compile(r"[A-Za-z0-9]{12,}")
MIN_LENGTH = 12
BATCH = 128
BEFORE, INSIDE, AFTER = 24, 40, 8
STEP = 16

Span = tuple[int, int, int]  # start, end (exclusive) in code points, index in KINDS


def find_patterns(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each fixed pattern, by start and kind."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12] if "=" in text or ":" in text else []
    found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def find_candidates(text: str, known: list[Span]) -> list[tuple[int, int, bool]]:
    """Start and end of every candidate, and whether it is part of a known span. Runs are cut at the borders of these."""
    covered: list[list[int]] = []
    for start, end, _ in sorted(known):
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    out, at = [], 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        parts, k = [], at
        while k < len(covered) and covered[k][0] < end:
            inner, outer = max(start, covered[k][0]), min(end, covered[k][1])
            parts += [(start, inner, False), (inner, outer, True)]
            start, k = outer, k + 1
        out += [p for p in (*parts, (start, end, False)) if p[1] - p[0] >= MIN_LENGTH]
    return out


def windows(text: str, start: int, end: int) -> list[str]:
    """Overlapping pieces of the whole candidate, and of its long parts between marks, with fixed room before and after."""
    parts = dict.fromkeys([(start, end), *(m.span() for m in _PART.finditer(text, start, end))])
    out = []
    for first, last in parts:
        for at in range(first, max(first + 1, last - INSIDE + STEP), STEP):
            stop = min(last, at + INSIDE)
            out.append(text[max(0, at - BEFORE):at].rjust(BEFORE) + text[at:stop].ljust(INSIDE) + text[stop:stop + AFTER].ljust(AFTER))
    return out


def _codes(windows: list[str]) -> np.ndarray:
    flat = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(flat, 127).astype(np.int64).reshape(len(windows), BEFORE + INSIDE + AFTER)


@dataclass
class CharacterNetwork:
    """Character embedding, one convolution, the maxima over the text before and from the candidate, and a logistic unit."""

    width: int = 5
    min_logit: float = np.inf
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        parts = np.lib.stride_tricks.sliding_window_view(x, self.width, axis=1)
        # What each character adds to every filter at each of its places, so that the convolution is a sum of lookups.
        added = np.einsum("ve,kef->kvf", w["embed"], w["filters"].reshape(self.width, w["embed"].shape[1], -1))
        y = np.take(added[0] + w["bias"], parts[..., 0], axis=0)
        for k in range(1, self.width):
            y += np.take(added[k], parts[..., k], axis=0)
        best = np.stack([y[:, :BEFORE].argmax(axis=1), y[:, BEFORE:].argmax(axis=1) + BEFORE], axis=1)
        rows = np.arange(len(x))[:, None, None]
        top = np.maximum(y[rows, best, np.arange(y.shape[2])], 0)
        return parts, best, top, top.reshape(len(x), -1) @ w["out"] + w["shift"]

    def logits(self, windows: list[str]) -> np.ndarray:
        return np.concatenate([np.empty(0), *(self._forward(_codes(windows[i:i + 512]))[-1] for i in range(0, len(windows), 512))])

    @classmethod
    def untrained(cls, filters: int = 24, seed: int = 3) -> CharacterNetwork:
        """A network with random weights that accepts nothing."""
        rng, size = np.random.default_rng(seed), 8
        return cls(weights={
            "embed": rng.normal(0, 0.5, (128, size)), "filters": rng.normal(0, (size * cls.width) ** -0.5, (size * cls.width, filters)),
            "bias": np.zeros(filters), "out": rng.normal(0, 0.1, 2 * filters), "shift": np.zeros(1)})

    def train(self, batches: Iterator[tuple[list[str], np.ndarray]], balance: np.ndarray, seed: int) -> int:
        """Go once through labelled windows and return their number; `balance` is the weight of each label.

        Half of the rows lose their surroundings, and some positives get other letters and digits, so that the network
        judges the candidate itself and not only the word before it.
        """
        rng, step, rows = np.random.default_rng(seed), 0, 0
        self.weights = {k: v.copy() for k, v in self.weights.items()}
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for windows, labels in batches:
            x, y = _codes(windows), labels.astype(float)
            rows += len(x)
            for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // BATCH)):
                step += 1
                self._step(self._vary(x[part], y[part], rng), y[part], balance[labels[part]], moments, step)
        return rows

    def bare_logits(self, windows: list[str]) -> np.ndarray:
        """Scores of candidates without their surroundings."""
        return self.logits([" " * BEFORE + w[BEFORE:BEFORE + INSIDE] + " " * AFTER for w in windows])

    @staticmethod
    def _vary(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        x = x.copy()
        bare = rng.random(len(x)) < 0.5
        x[bare, :BEFORE] = 32
        x[bare, BEFORE + INSIDE:] = 32
        letters = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
        inside = np.zeros(x.shape, bool)
        inside[:, BEFORE:BEFORE + INSIDE] = True
        new = inside & np.isin(x, letters) & ((y > 0) & (rng.random(len(x)) < 0.3))[:, None]
        x[new] = rng.choice(letters, new.sum())
        return x

    def _step(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, moments: dict[str, tuple[np.ndarray, np.ndarray]], step: int) -> None:
        w = self.weights
        parts, best, top, logit = self._forward(x)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * weight / len(x)
        back = error[:, None, None] * w["out"].reshape(top.shape[1:]) * (top > 0)
        rows = np.arange(len(x))[:, None, None]
        used = w["embed"][parts[rows, best]].reshape(*best.shape, -1)
        grad = {
            "out": error @ top.reshape(len(x), -1), "shift": error.sum(keepdims=True), "bias": back.sum(axis=(0, 1)),
            "filters": np.einsum("nzf,nzfc->cf", back, used, optimize=True), "embed": np.zeros_like(w["embed"])}
        to_cells = (back[..., None] * w["filters"].T).reshape(*back.shape, self.width, -1)
        codes = parts[rows, best].ravel()
        for k, cells in enumerate(to_cells.reshape(len(codes), -1).T):
            grad["embed"][:, k] = np.bincount(codes, cells, len(grad["embed"]))
        for k, g in grad.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w[k] -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def label_findings(docs: DataFrame) -> DataFrame:
    """Every candidate of every text with its surroundings (window) and label: 1 if a fixed pattern finds it, else 0."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            rows = [(w, int(known)) for t in texts for s, e, known in find_candidates(t, find_patterns(t)) for w in windows(t, s, e)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())], ["window", "label"])

    return docs.select("text").mapInArrow(collect, "window string, label int")


def fit_secret_network(findings: DataFrame, min_recall: float = 0.95, rows_each: int = 1 << 16) -> CharacterNetwork:
    """Train on all findings (window, label); the threshold keeps `min_recall` of all positives without their surroundings.

    Equal windows count once. In each pass every task trains on its own share, of about `rows_each` windows or more, and
    the mean of their weights starts the next pass. Few findings take more passes, so that the weights have time to
    settle. Without findings of both labels the network adds nothing.
    """
    unique = findings.where("window is not null").groupBy("window").agg(F.max("label").alias("label"))
    stored = write_and_read(unique.sortWithinPartitions(F.xxhash64("window"), "window"))
    counts = {r.label: r["count"] for r in stored.groupBy("label").count().collect()}
    if len(counts) < 2:
        return CharacterNetwork()
    total = sum(counts.values())
    shares = stored.coalesce(-(-total // rows_each))
    balance = np.array([total / (2 * counts[label]) for label in (0, 1)])
    network = CharacterNetwork.untrained()
    for number in range(min(12, max(3, (12 << 15) // total))):
        network = _train_once(shares, network, balance, number)
    network.min_logit = _threshold(stored.where("label = 1"), network, min_recall)
    return network


def _train_once(findings: DataFrame, start: CharacterNetwork, balance: np.ndarray, seed: int) -> CharacterNetwork:
    """One pass over all findings, each partition from the same start; returns the mean network, weighted by rows."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CharacterNetwork(weights=start.weights)
        rows = own.train(((b.column("window").to_pylist(), b.column("label").to_numpy()) for b in batches if b.num_rows), balance, seed)
        flat = np.concatenate([v.ravel() for v in own.weights.values()])
        yield pa.RecordBatch.from_arrays([pa.array([rows], pa.int64()), pa.array([flat], pa.list_(pa.float64()))], ["rows", "weights"])

    parts = findings.select("window", "label").mapInArrow(train, "rows long, weights array<double>").collect()
    mean = np.average([p.weights for p in parts], axis=0, weights=[p.rows for p in parts])
    cuts = np.cumsum([v.size for v in start.weights.values()])[:-1]
    return CharacterNetwork(weights={k: w.reshape(v.shape) for (k, v), w in zip(start.weights.items(), np.split(mean, cuts), strict=True)})


def _threshold(positives: DataFrame, network: CharacterNetwork, min_recall: float) -> float:
    """The highest score, in hundredths, that `min_recall` of all positives reach. They are counted by score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(100 * network.bare_logits(batch.column("window").to_pylist())).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps)], ["step"])

    bins = positives.select("window").mapInArrow(score, "step long").groupBy("step").count().orderBy("step").collect()
    below = np.cumsum([0, *(b["count"] for b in bins)])
    return bins[int(np.searchsorted(below, below[-1] * (1 - min_recall), "right")) - 1].step / 100


def find_secrets(texts: list[str], network: CharacterNetwork) -> list[list[Span]]:
    """Spans of the fixed patterns, and those candidates outside them that the network accepts."""
    found = [find_patterns(t) for t in texts]
    if np.isfinite(network.min_logit):
        other = [(i, s, e) for i, t in enumerate(texts) for s, e, known in find_candidates(t, found[i]) if not known]
        pieces = [windows(texts[i], s, e) for i, s, e in other]
        accepted = network.logits([w for p in pieces for w in p]) >= network.min_logit
        at = 0
        for (i, s, e), p in zip(other, pieces, strict=True):
            at += len(p)
            if accepted[at - len(p):at].any():
                found[i].append((s, e, 3))
    return [sorted(f, key=lambda s: (s[0], s[2])) for f in found]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in spans)


def scan_documents(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """Secrets of every whole text: counts by pattern, a digest of the pattern spans, and all spans.

    Null and empty texts have no spans; repeated rows repeat. Only doc_id and text are read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = find_secrets([t or "" for t in part.column("text").to_pylist()], network)
            counts = [pa.array([sum(s[2] == k for s in f) for f in found], pa.int64()) for k in range(3)]
            base = [sha256(_joined([s for s in f if s[2] < 3]).encode()).hexdigest() for f in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *counts, pa.array(base, pa.string()), pa.array(map(_joined, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, network: CharacterNetwork, mark: str = "[secret]") -> DataFrame:
    """All rows and columns, with `mark` in place of every secret in text. n_chars, if there, is counted anew."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            clean = []
            for text, spans in zip(texts, find_secrets([t or "" for t in texts], network), strict=True):
                pieces, at = [], 0
                for start, end, _ in spans:
                    if start >= at:
                        pieces += [text[at:start], mark]
                    at = max(at, end)
                clean.append("".join([*pieces, text[at:]]) if spans else text)
            columns = {name: part.column(name) for name in part.schema.names}
            columns["text"] = pa.array(clean, part.schema.field("text").type)
            if "n_chars" in columns:
                kind = part.schema.field("n_chars").type
                columns["n_chars"] = pa.array([n if c is t else len(c) for n, c, t in zip(part.column("n_chars").to_pylist(), clean, texts, strict=True)], kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema=part.schema)

    return docs.mapInArrow(redact, docs.schema)
