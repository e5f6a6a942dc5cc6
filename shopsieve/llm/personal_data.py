"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, card and phone numbers, and drop a match that fails its check. The field
labels every word that holds a digit or an @, which is where such data can be. Neighbouring words share potentials, and so
do equal or similar words anywhere in a document, so that a number written in full in one place gives away its other
mentions. Loopy message passing settles the labels. The field learns from what the patterns find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shopsieve.llm.textscan import WORD, slices

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(WORD)
_MARKED = "[0-9@]"
_NO_DIGIT = re.compile("[^0-9]+")

_LABELLED = pa.list_(pa.struct([("place", pa.int64()), ("word", pa.string()), ("label", pa.int64())]))

Span = tuple[int, int, int]  # index in KINDS, start, end (exclusive) in code points


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def find_patterns(text: str, failed: list[Span] | None = None) -> list[Span]:
    """Leftmost non-overlapping matches of each pattern that pass its check, by kind and start.

    Number matches of several words that fail are added to `failed`: two numbers may have been read as one.
    """
    found, last = [], 0
    failed = [] if failed is None else failed
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            last = m.end()
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if len(digits) >= 13:
            fits = len(digits) <= 19 and passes_luhn(digits)
            (found if fits else failed).append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        fits = 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15
        (found if fits else failed).append((3, *m.span()))
    return found


# ---- words and the graph that joins them -------------------------------------------------------

@dataclass
class MarkedWords:
    """Words with a digit or an @ of several texts, in order: text number, word number in it, span, and the word."""

    rows: list[tuple[int, int, int, int, str]] = field(default_factory=list)

    def add(self, number: int, text: str) -> None:
        for k, m in enumerate(_WORD.finditer(text)):
            if not m[0].isalpha() and ("@" in m[0] or _NO_DIGIT.sub("", m[0])):
                self.rows.append((number, k, *m.span(), m[0]))

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of neighbouring words, and of words with the next equal or similar one of the same text."""
        chain = [i for i, (a, b) in enumerate(zip(self.rows, self.rows[1:])) if a[0] == b[0] and a[1] + 1 == b[1]]
        skip, last = [], {}
        for i, (number, *_, word) in enumerate(self.rows):
            key = number, _similar_form(word)
            if key in last and last[key] + 1 < i:
                skip.append((last[key], i))
            last[key] = i
        return np.array([(i, i + 1) for i in chain], np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2)


def _similar_form(word: str) -> str:
    """What similar words have in common: their digits if they have four or more and no @, else the word without marks around it."""
    digits = _NO_DIGIT.sub("", word)
    return digits if len(digits) >= 4 and "@" not in word else word.lower().strip(".,;:!?()<>\"'")


def word_features(words: list[str]) -> np.ndarray:
    """Shape of each word as numbers from 0 to 1."""
    out = np.zeros((len(words), 22))
    for row, word in zip(out, words, strict=True):
        core = word.strip(".,;:!?<>\"'")
        digits = _NO_DIGIT.sub("", core)
        parts = core.split(".")
        count = min(len(digits), 20)
        row[:] = (
            1, "@" in core, "." in core.partition("@")[2], len(parts) == 4 and all(p.isdigit() for p in parts), len(parts) > 2,
            core.isdigit(), len(digits) == len(core), any(c.isalpha() for c in core), core.startswith("+"), "(" in core or ")" in core,
            "-" in core, count <= 2, count == 3, count == 4, 5 <= count <= 6, count == 7, 8 <= count <= 12, 13 <= count <= 19, count > 19,
            13 <= len(digits) <= 19 and passes_luhn(digits), "/" in core or "=" in core or "_" in core, len(core) > 24)
    return out


# Potential of equal labels on similar words before training, which only texts with such words can change.
_AGREE = 2.0
# What a pattern has found counts as settled.
_SETTLED = 20.0


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


@dataclass
class SkipChainField:
    """Weights of word features for each label, and potentials of label pairs on neighbours and on similar words."""

    unary: np.ndarray = field(default_factory=lambda: np.zeros((22, OTHER + 1)))
    chain: np.ndarray = field(default_factory=lambda: np.zeros((OTHER + 1, OTHER + 1)))
    skip: np.ndarray = field(default_factory=lambda: _AGREE * np.eye(OTHER + 1))
    least: float = np.inf  # probability from which a label counts

    def beliefs(self, own: np.ndarray, chain: np.ndarray, skip: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's labels and of each edge's label pairs (chain edges first), by message passing.

        `own` has the score of each word's labels by itself.
        """
        edges = np.concatenate([chain, skip])
        pair = np.concatenate([np.broadcast_to(p, (len(e), *p.shape)) for p, e in ((self.chain, chain), (self.skip, skip))])
        ahead, back = np.zeros((2, len(edges), own.shape[1]))
        a, b = edges.T
        for _ in range(rounds if len(edges) else 0):
            total = self._gather(own, a, b, ahead, back)
            new = _log_sum((total[a] - back)[:, :, None] + pair, 1), _log_sum((total[b] - ahead)[:, None, :] + pair, 2)
            ahead, back = (0.5 * old + 0.5 * (m - _log_sum(m, 1)[:, None]) for old, m in zip((ahead, back), new, strict=True))
        total = self._gather(own, a, b, ahead, back)
        joint = (total[a] - back)[:, :, None] + (total[b] - ahead)[:, None, :] + pair
        joint -= _log_sum(joint.reshape(len(edges), -1), 1)[:, None, None] if len(edges) else 0
        return np.exp(total - _log_sum(total, 1)[:, None]), np.exp(joint)

    @staticmethod
    def _gather(own: np.ndarray, a: np.ndarray, b: np.ndarray, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        total = own.copy()
        np.add.at(total, b, ahead)
        np.add.at(total, a, back)
        return total

    def fit(self, words: MarkedWords, labels: np.ndarray, steps: int = 120, penalty: float = 1e-3) -> SkipChainField:
        """Train on two thirds of the texts. The threshold is the least one that accepts no wrong label in the others."""
        x, (chain, skip) = word_features([r[4] for r in words.rows]), words.edges()
        number = np.array([r[0] for r in words.rows])
        held = number % 3 == 0
        start = 0, 0, _AGREE * np.eye(OTHER + 1)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.unary, self.chain, self.skip)]
        train = ~held
        on = [e[train[e[:, 0]]] for e in (chain, skip)]
        truth = np.eye(OTHER + 1)[labels]
        seen = [truth[e[:, 0]].T @ truth[e[:, 1]] for e in on]
        for step in range(1, steps + 1):
            single, joint = self.beliefs(x @ self.unary, *on)
            expected = joint[:len(on[0])].sum(axis=0), joint[len(on[0]):].sum(axis=0)
            slopes = [x[train].T @ (truth - single)[train], seen[0] - expected[0], seen[1] - expected[1]]
            slopes[2] = (slopes[2] + slopes[2].T) / 2
            for w, w0, slope, (m, v) in zip((self.unary, self.chain, self.skip), start, slopes, moments, strict=True):
                g = slope / max(train.sum(), 1) - penalty * (w - w0)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w += 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        single, _ = self.beliefs(x @ self.unary, chain, skip)
        best = single[:, :OTHER].argmax(axis=1)
        wrong = held & (labels != best)
        self.least = max(0.5, float(single[wrong, best[wrong]].max(initial=0)) + 1e-9)
        return self

    def find(self, words: MarkedWords, known: np.ndarray) -> list[tuple[int, Span]]:
        """Text number and span of each stretch of neighbouring words with one accepted label, outside of what is known.

        `known` has the label of each word that a pattern has found, OTHER for the rest.
        """
        if not words.rows or not np.isfinite(self.least):
            return []
        own = word_features([r[4] for r in words.rows]) @ self.unary
        settled = np.flatnonzero(known < OTHER)
        own[settled, known[settled]] += _SETTLED
        single, _ = self.beliefs(own, *words.edges())
        best = single[:, :OTHER].argmax(axis=1)
        sure = (single[np.arange(len(best)), best] >= self.least) & (known == OTHER)
        found: list[tuple[int, Span]] = []
        last = -1, -1, -1
        for (number, k, start, end, word), label, accepted in zip(words.rows, best.tolist(), sure.tolist(), strict=True):
            if accepted:
                if last == (number, k - 1, label):
                    start = found.pop()[1][1]
                found.append((number, (label, start, end - len(word) + len(word.rstrip(".,;:!?<>\"'")))))
                last = number, k, label
        return found


# ---- training and scanning ---------------------------------------------------------------------

def label_words(text: str) -> list[tuple[int, str, int]]:
    """Number, word and label of each marked word. Words of a failed match of several words are left out, being uncertain."""
    words, failed = MarkedWords(), []
    words.add(0, text)
    labels = _found_labels(words, {0: find_patterns(text, failed)}).tolist()
    unsure = _found_labels(words, {0: [f for f in failed if " " in text[f[1]:f[2]]]}).tolist()
    return [(r[1], r[4], k) for r, k, u in zip(words.rows, labels, unsure, strict=True) if k < OTHER or u == OTHER]


def _found_labels(words: MarkedWords, spans: dict[int, list[Span]]) -> np.ndarray:
    """For each word the kind of a span that touches it, else OTHER."""
    labels = np.full(len(words.rows), OTHER)
    place = {number: iter(sorted(own, key=lambda s: s[1:])) for number, own in spans.items()}
    now = {number: next(rest, None) for number, rest in place.items()}
    for i, (number, _, start, end, _) in enumerate(words.rows):
        while now[number] and now[number][2] <= start:
            now[number] = next(place[number], None)
        if now[number] and now[number][1] < end:
            labels[i] = now[number][0]
    return labels


def fit_field(docs: DataFrame, max_documents: int = 20_000, max_words: int = 200) -> SkipChainField:
    """Train on the findings of the patterns in at most `max_documents` documents, those whose doc_id has the least hash.

    Of each document at most `max_words` marked words are used. Every phone number also counts once more without its
    country code, which the pattern asks for. Without findings the field adds nothing.
    """
    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [[{"place": k, "word": w[:200], "label": label} for k, w, label in label_words(t)[:max_words]] for t in _marked(part).column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, _LABELLED)], ["words"])

    found = sample.mapInArrow(collect, "words array<struct<place:long,word:string,label:long>>")
    phone = KINDS.index("phone")
    words, labels = MarkedWords(), []
    for row in sorted(tuple(map(tuple, r.words)) for r in found.collect()):
        local = [w for w in row if w[2] != phone or not w[1].startswith("+")]
        for copy in (row, local) if len(local) < len(row) else (row,):
            number = words.rows[-1][0] + 1 if words.rows else 0
            words.rows += [(number, place, 0, 0, word) for place, word, _ in copy]
            labels += [label for *_, label in copy]
    return SkipChainField().fit(words, np.array(labels)) if set(labels) - {OTHER} else SkipChainField()


def _marked(part: pa.RecordBatch) -> pa.RecordBatch:
    """Rows whose text has a digit or an @."""
    return part.filter(pc.fill_null(pc.match_substring_regex(part.column("text"), _MARKED), False))


def find_personal_data(texts: list[str], fitted: SkipChainField) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and all spans: also those that the field finds outside them."""
    base, words = [find_patterns(t) for t in texts], MarkedWords()
    for i, text in enumerate(texts):
        words.add(i, text)
    more: list[list[Span]] = [[] for _ in texts]
    for i, span in fitted.find(words, _found_labels(words, dict(enumerate(base)))):
        more[i].append(span)
    return [(own, sorted(own + added)) for own, added in zip(base, more, strict=True)]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def scan_documents(docs: DataFrame, fitted: SkipChainField) -> DataFrame:
    """Personal data of every whole text: counts by pattern, a digest of the pattern spans, and all spans.

    Spans are kind:start:end in code points, by kind and start. Null and empty texts have none; repeated rows repeat.
    Only doc_id and text are read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = [], []
        for part in slices(batches):
            marked = pc.fill_null(pc.match_substring_regex(part.column("text"), _MARKED), False)
            some = iter(find_personal_data(part.filter(marked).column("text").to_pylist(), fitted))
            found = [next(some) if m else nothing for m in marked.to_pylist()]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(OTHER)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *counts, pa.array([sha256(_joined(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([_joined(spans) for _, spans in found], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
