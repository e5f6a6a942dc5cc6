"""Periodic runs against a plain search over all periods. All texts are made up for the tests."""

import random

import pyarrow as pa
import pytest

from shopsieve.llm.textscan import Texts, Words
from shopsieve.llm.word_runs import collapse_runs, find_runs, run_digests


def _all_runs(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("min_length", [2, 3, 12])
def test_runs_equal_a_plain_search(min_length):
    rng = random.Random(min_length)
    for _ in range(300):
        texts = []
        for _ in range(rng.randrange(1, 4)):
            words = rng.choices("abc"[:rng.randrange(1, 4)], k=rng.randrange(60))
            texts.append((words[:rng.randrange(1, 9)] * 12)[:rng.randrange(90)] + words)
        words = Words(Texts(pa.array([" ".join(t) for t in texts])))
        want = [(start + first, *rest) for t, first in zip(texts, words.first.tolist(), strict=True) for start, *rest in _all_runs(t, min_length)]
        assert find_runs(words, min_length) == want


def test_collapsed_texts(spark):
    odd = [(1, None), (2, ""), (3, " \n"), (4, "x " + "a\tb " * 7 + "a c"), (4, "été " * 12), (None, "a " * 11), (5, "one two")]
    rows = [(i, t, 0, 0) for i, t in odd]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, n_words int")
    got = {(r.doc_id, r.n_words): (r.collapsed, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect()}
    assert got == {
        (1, 0): ("", []), (2, 0): ("", []), (3, 0): ("", []), (4, 17): ("x a b c", [(1, 15, 2)]), (4, 12): ("été", [(0, 12, 1)]),
        (None, 11): (" ".join("a" * 11), []), (5, 2): ("one two", [])}
    assert collapse_runs(docs.limit(0)).collect() == []
    best = {r.doc_id: r for r in run_digests(collapse_runs(docs.where("text like 'x %' or doc_id = 5"))).collect()}
    assert (best[4].n_runs, best[4].start, best[4].length, best[4].period, best[4].exponent_milli) == (1, 1, 15, 2, 7500)
    assert (best[5].n_runs, best[5].start, best[5].period, best[5].exponent_milli) == (0, None, None, None)


def test_a_long_periodic_text():
    words = Words(Texts(pa.array([" ".join(f"w{i % 7}" for i in range(200_000))])))
    assert find_runs(words, 12) == [(0, 200_000, 7)]
