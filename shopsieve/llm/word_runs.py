"""Periodic runs: stretches of a text in which the same few words follow each other again and again.

A run with period q is a maximal pair: two suffixes q words apart that agree on at least q words and have different
words before them. The suffixes of a text are sorted, and the tree of intervals with a common prefix is worked
through from its leaves. Each interval keeps its places in ascending order, cut into classes of equal left words. When two
children of an interval meet, the places of the smaller one look for places of the other within the length of the
common prefix, and skip the class that shares their own left word. What they find are the runs, with no extension needed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopsieve.llm.textscan import Texts, Words, mix, repeated, slices

RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in sorted order. Each round compares twice as many words of those still tied."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.full(n + 1, -1)
    tied, group, idx, key, step = np.arange(n), np.zeros(n, np.int64), order, words[order], 0
    while len(tied):
        if step:
            idx, key = order[tied], rank[np.minimum(order[tied] + step, n)]
            by_key = np.lexsort((key, group))
            idx, key = idx[by_key], key[by_key]
            order[tied] = idx
        new = np.append(True, (group[1:] != group[:-1]) | (key[1:] != key[:-1]))
        group = tied[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        rank[idx] = group
        again = ~(new & np.append(new[1:], True))
        tied, group = tied[again], group[again]
        step = 2 * step or 1
    return order


class LeftClasses:
    """Places in ascending order, cut into classes of neighbours with equal left words."""

    __slots__ = ("heads", "places")

    def __init__(self, place: int) -> None:
        self.places = [place]
        self.heads = [place]  # the first place of each class

    def add(self, place: int, words: list[int]) -> None:
        places, heads = self.places, self.heads
        at = bisect_left(places, place)
        if at < len(places):
            following = places[at]
            k = bisect_left(heads, following)
            is_head = k < len(heads) and heads[k] == following
            if words[following - 1] == words[place - 1]:
                if is_head:
                    del heads[k]
            elif not is_head:
                heads.insert(k, following)
        if not at or words[places[at - 1] - 1] != words[place - 1]:
            insort(heads, place)
        places.insert(at, place)

    def near(self, place: int, reach: int, words: list[int]) -> Iterator[int]:
        """Places at most `reach` away that have another left word."""
        places, heads, left = self.places, self.heads, words[place - 1]
        middle = bisect_left(places, place)
        at = middle
        while at < len(places) and places[at] <= place + reach:
            if words[places[at] - 1] == left:
                k = bisect_right(heads, places[at])
                at = bisect_left(places, heads[k]) if k < len(heads) else len(places)
            else:
                yield places[at]
                at += 1
        at = middle - 1
        while at >= 0 and places[at] >= place - reach:
            if words[places[at] - 1] == left:
                at = bisect_left(places, heads[bisect_right(heads, places[at]) - 1]) - 1
            else:
                yield places[at]
                at -= 1


def interval_runs(places: list[int], common: list[int], words: list[int], min_length: int, found: dict[tuple[int, int], int]) -> None:
    """Add the runs (start, end) -> period among sorted suffixes; common[k] words are shared by suffixes k and k + 1."""
    def join(a: LeftClasses, b: LeftClasses, shared: int) -> LeftClasses:
        if len(a.places) < len(b.places):
            a, b = b, a
        for place in b.places:
            for other in a.near(place, shared, words):
                start, period = min(place, other), abs(place - other)
                if shared + period >= min_length:
                    run = start, start + period + shared
                    found[run] = min(period, found.get(run, period))
        for place in b.places:
            a.add(place, words)
        return a

    open_intervals: list[tuple[int, LeftClasses]] = []
    for place, shared in zip(places, [*common, -1], strict=True):
        last = LeftClasses(place)
        while open_intervals and open_intervals[-1][0] >= shared:
            length, children = open_intervals.pop()
            last = join(children, last, length)
        open_intervals.append((shared, last))


def _common_prefixes(places: np.ndarray, before: np.ndarray, words: list[int], least: int) -> np.ndarray:
    """Words shared by each suffix and the one sorted before it; `places` ascend and `least` words are known to be shared."""
    out, shared, last = [], least, -2
    for i, j in zip(places.tolist(), before.tolist(), strict=True):
        shared = max(shared - 1, least) if i == last + 1 else least
        while words[i + shared] == words[j + shared]:
            shared += 1
        out.append(shared)
        last = i
    return np.array(out, np.int64)


def find_runs(words: Words, min_length: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in the texts of a slice, ascending; starts count words of the whole slice."""
    least = -(-min_length // 2)
    own = mix(words.hashes ^ mix(words.doc.astype(np.uint64) + np.uint64(1)))  # words of different texts never agree
    at, grams = words.windows(least)
    twice, _ = repeated(mix(grams ^ own[at]))
    some = np.zeros(len(words.counts), bool)
    some[words.doc[at[twice]]] = True
    chosen = np.flatnonzero(some[words.doc])
    if not len(chosen):
        return []
    gram = np.arange(len(own), dtype=np.uint64)  # a place without a window of its own agrees with no other
    gram[at] = mix(grams ^ own[at])
    order = suffix_order(own[chosen])
    gram, listed = gram[chosen], [*own[chosen].tolist(), -1]

    shares = np.flatnonzero(gram[order[1:]] == gram[order[:-1]]) + 1
    by_place = np.argsort(order[shares])
    common = np.zeros(len(order) + 1, np.int64)
    common[shares[by_place]] = _common_prefixes(order[shares[by_place]], order[shares[by_place] - 1], listed, least)

    # Sorted suffixes fall into stretches that share `least` words. A stretch can hold runs only if its left words differ
    # and two of its places lie no farther apart than its longest common prefix.
    first = np.flatnonzero((common[:-1] == 0) & (common[1:] > 0))
    end = np.flatnonzero((common[:-1] > 0) & (common[1:] == 0)) + 1
    left = np.append(np.uint64(0), own[chosen][:-1])[order]
    differs = np.append(0, np.cumsum(left[1:] != left[:-1]))
    diverse = differs[end - 1] > differs[first]
    first, end = first[diverse], end[diverse]
    found: dict[tuple[int, int], int] = {}
    for a, b in zip(first.tolist(), end.tolist(), strict=True):
        places, shared = order[a:b], common[a + 1:b]
        ascending = np.sort(places)
        if (ascending[1:] - ascending[:-1]).min() > shared.max():
            continue
        interval_runs(places.tolist(), shared.tolist(), listed, min_length, found)
    return sorted((int(chosen[start]), stop - start, period) for (start, stop), period in found.items())


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Periodic runs of every whole text, and the text with one period left of each: doc_id, n_words, runs, collapsed.

    A run has a smallest period, `min_length` words or more and at least two periods, and no word beside it goes on with
    it. `runs` (start, length, period) are in ascending order; starts count from 0. `collapsed` holds the words that lie
    in no run behind its first period, joined by one space. Null and empty texts have no words and no runs; rows that
    share a doc_id, or lack one, are each handled on their own. Only doc_id and text are read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"))
            words = Words(texts)
            runs: list[list[dict[str, int]]] = [[] for _ in texts.texts]
            change = np.zeros(len(words.doc) + 1, np.int64)
            for start, length, period in find_runs(words, min_length):
                doc = words.doc[start]
                runs[doc].append({"start": start - int(words.first[doc]), "length": length, "period": period})
                change[start + period] += 1
                change[start + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = []
            for text, own, first in zip(texts.texts, runs, words.first.tolist(), strict=True):
                left = text.split()
                kept.append(b" ".join([w for w, drop in zip(left, gone[first:first + len(left)].tolist(), strict=True) if not drop] if own else left))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id long, n_words long, runs {RUN_TYPE}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row for each row of `collapse_runs`: number of runs, the longest one, and digests of all runs and of the text left.

    Of several longest runs the first counts, then the one of smallest period. A text without runs has nulls for it.
    """
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    return collapsed.selectExpr("*", f"{longest} AS longest").selectExpr(
        "doc_id", "cast(size(runs) AS long) AS n_runs", "-longest.start AS start", "longest.length AS length", "-longest.period AS period",
        "longest.length * 1000 div -longest.period AS exponent_milli",
        "sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256")
