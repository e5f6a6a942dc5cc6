"""The pointer-doubling chain walk against a direct walk over small made-up page chains."""

import random

from shopsieve.operators.chains import reach_from_start


def _walk(succ, start):
    seen, out, node, d = set(), {}, start, 0
    while node is not None and node not in seen:
        seen.add(node)
        out[node] = d
        node, d = succ.get(node), d + 1
    return out


def test_reach_matches_direct_walk(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for g in range(12):
        n = rng.randint(1, 40)
        succ = {i: (i + 1 if i + 1 < n else None) for i in range(n)}
        if g % 3 == 0 and n > 3:
            succ[n - 1] = rng.randrange(n)  # a cycle back into the chain
        if g % 4 == 1 and n > 2:
            succ[n // 2] = None  # the chain stops early
        extra = n + 5  # a page nothing links to
        for i in range(n):
            rows.append((f"g{g}", str(i), None if succ[i] is None else str(succ[i]), i == 0))
        rows.append((f"g{g}", str(extra), None, False))
        expected.update({(f"g{g}", str(k)): v for k, v in _walk(succ, 0).items()})
    nodes = spark.createDataFrame(rows, "g string, node string, succ string, is_start boolean")
    got = {(r.g, r.node): r.dist for r in reach_from_start(nodes, ["g"]).collect()}
    assert got == expected
