"""Walking linked page chains (each page names the next) as distributed joins.

A chain can hold hundreds of thousands of pages, so it is never gathered into
one task. Reachability from the start page is computed by pointer doubling:
``jump_k`` maps a page to the page 2^k links ahead, built by joining ``jump_k``
with itself, and the reached set doubles its span each round
(``reached ∪ jump_k(reached)``). After ceil(log2(longest chain)) rounds every
page reachable from the start is known with its hop distance. Cycles are safe:
a page keeps its smallest distance. Each round is checkpointed to the shared
checkpoint folder so lineage stays short.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame, checkpoint: bool) -> DataFrame:
    return df.checkpoint(eager=True) if checkpoint else df


def reach_from_start(nodes: DataFrame, group: Sequence[str], checkpoint: bool = True) -> DataFrame:
    """Pages reachable from each group's start page, with hop distance ``dist`` (start = 0).

    ``nodes``: one row per (group..., node) with ``succ`` (next node in the same
    group or NULL when the chain stops there) and ``is_start``.
    """
    g = list(group)
    jump = nodes.filter(F.col("succ").isNotNull()).select(*g, "node", "succ")
    reached = nodes.filter(F.col("is_start")).select(*g, "node", F.lit(0).alias("dist"))
    sizes = nodes.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(sizes + 1)))
    step = 1
    for k in range(rounds):
        ahead = reached.join(jump, [*g, "node"]).select(*g, F.col("succ").alias("node"), (F.col("dist") + step).alias("dist"))
        reached = _cut(reached.unionByName(ahead).groupBy(*g, "node").agg(F.min("dist").alias("dist")), checkpoint)
        if k + 1 < rounds:
            # jump_{k+1}(n) = jump_k(jump_k(n)): join on the group and the middle node.
            j2 = jump.select(*[F.col(c).alias(f"_{c}") for c in g], F.col("node").alias("_mid"),
                             F.col("succ").alias("_succ2"))
            cond = [F.col(c) == F.col(f"_{c}") for c in g] + [F.col("succ") == F.col("_mid")]
            jump = _cut(jump.join(j2, cond).select(*g, "node", F.col("_succ2").alias("succ")), checkpoint)
        step *= 2
    return reached
