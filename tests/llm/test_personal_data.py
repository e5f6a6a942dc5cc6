"""Personal data by pattern and by context. All addresses, numbers and texts are made up for the tests."""

import random
import re
from itertools import product

import numpy as np

from shopsieve.llm.personal_data import (
    KINDS, OTHER, MarkedWords, SkipChainField, find_patterns, find_personal_data, fit_field, passes_luhn, scan_documents)


def _plain_patterns(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (pattern, check) in enumerate(checks) for m in re.finditer(pattern, text) if check(m)]


def _card(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + c for c in "0123456789" if passes_luhn(digits + c))


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    pieces = ["a", "é", "@", "@", ".", "b.c", "-", " ", "+", "1", "22", "256", "1.2.3.4", "0010", "+1 (555) 010-", "\n", "%"]
    for _ in range(4000):
        text = "".join(rng.choice([*pieces, _card(rng)]) for _ in range(rng.randrange(25)))
        assert find_patterns(text) == _plain_patterns(text), text


def test_messages_are_exact_without_loops():
    rng = np.random.default_rng(1)
    model = SkipChainField(chain=rng.normal(size=(OTHER + 1, OTHER + 1)), skip=rng.normal(size=(OTHER + 1, OTHER + 1)))
    own, chain, skip = rng.normal(size=(4, OTHER + 1)), np.array([[0, 1], [1, 2]]), np.array([[1, 3]])
    single, joint = model.beliefs(own, chain, skip, rounds=60)
    want, pairs = np.zeros_like(own), np.zeros_like(joint)
    for labels in product(range(OTHER + 1), repeat=4):
        weight = np.exp(own[range(4), labels].sum() + model.chain[labels[0], labels[1]] + model.chain[labels[1], labels[2]] + model.skip[labels[1], labels[3]])
        want[range(4), labels] += weight
        for k, (a, b) in enumerate([*chain, *skip]):
            pairs[k, labels[a], labels[b]] += weight
    np.testing.assert_allclose(single, want / want[0].sum(), atol=1e-9)
    np.testing.assert_allclose(joint, pairs / want[0].sum(), atol=1e-9)


def _texts(rng, n):
    words = lambda: " ".join(rng.choice(["sand", "river", "of", "Été"]) for _ in range(rng.randrange(2, 6)))
    make = [
        lambda: f"a.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: _card(rng), lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}",
        lambda: rng.choice([f"{rng.randrange(2030)}", f"{rng.randrange(99)}.5", f"A{rng.randrange(10**9)}/x", f"{rng.randrange(10)}:30"])]
    return [" ".join(f"{words()} {rng.choice(make)()}" for _ in range(4)) + " end" for _ in range(n)]


def test_context_finds_what_patterns_miss(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame(list(enumerate(_texts(rng, 900))), "doc_id long, text string")
    model = fit_field(docs)
    held = _texts(rng, 300)
    assert sum(len(all_) > len(base) for base, all_ in find_personal_data(held, model)) <= 3

    found = 0
    for _ in range(100):
        card, phone = _card(rng), f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        text = f"reach {phone} {card} now"  # the patterns read both numbers as one
        [(base, spans)] = find_personal_data([text], model)
        found += [(KINDS[k], text[s:e]) for k, s, e in spans if (k, s, e) not in base] == [("card", card), ("phone", phone)]
    assert found >= 85

    # A number given in full elsewhere in the document settles its short mention; without that the short one stays unmarked.
    full, short = "call +1 (328) 555-8087 today", "or 555-8087 again"
    spans = {t: [t[s:e] for _, s, e in find_personal_data([t], model)[0][1]] for t in (f"{full} {short}", short)}
    assert spans[f"{full} {short}"] == ["+1 (328) 555-8087", "555-8087"]


def test_rows_without_personal_data(spark):
    rows = [(1, None, 0), (2, "", 0), (2, "sand", 0), (None, "x@y.example.com", 0), (3, "@" * 9 + "1" * 5000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_email int")
    model = fit_field(docs.where("doc_id is not null"))
    got = scan_documents(docs, model).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.spans) for r in got) == [(0, 1, "email:0:15"), (1, 0, ""), (2, 0, ""), (2, 0, ""), (3, 0, "")]
    assert scan_documents(docs.limit(0), fit_field(docs.limit(0))).collect() == []
    words = MarkedWords()
    words.add(0, "no such words")
    assert words.rows == [] and [len(e) for e in words.edges()] == [0, 0]
