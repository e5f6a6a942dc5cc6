"""Embedding whitening: projects vectors on their leading components, each scaled to variance one.

Entries are first rounded down to whole steps of 1 / STEPS, so that sums over all vectors are exact and do not depend on
the order in which tasks finish. The covariance is that of the distinct vectors, so copies carry no weight. Executors
add it up; only one matrix of dimension x dimension reaches the driver, which finds its leading eigenpairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopsieve.llm.eigenpairs import leading_eigenpairs
from shopsieve.llm.storage import write_and_read

STEPS = 256
_MOST = 2.0 ** 53
_LONG = 1 << 63


def whole_steps(vector: Column, steps: int = STEPS) -> Column:
    """The vector's entries as longs, floor(steps * entry); NULL if it is null or holds a null or non-finite entry.

    Entries of more than 2^53 steps count as non-finite.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) <= _MOST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of `measure`, an array of fixed size, over batches of x. Each task adds up its own before they are shuffled."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column("x"))).ravel()
                total = part if total is None else total + part
        if total is not None:
            values = pa.array(total) if kind == "double" else pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), values], ["cell", "value"])

    sums = rows.select("x").mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return [r.value for r in sums.orderBy("cell").collect()]


@dataclass(frozen=True)
class Whitening:
    """What `fit_whitening` found. Arrays have an entry for each dimension, or a row for each component."""

    n: int  # distinct vectors
    centre: np.ndarray  # their mean, rounded down, as longs
    rest: np.ndarray  # sum of the vectors less n * centre, exact
    projection: np.ndarray  # unit eigenvectors over the root of their eigenvalues
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest / max(self.n, 1)) @ self.projection.T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sum)^2 for each row, None where no long holds it."""
        y, n = x - self.centre, self.n
        if float(np.abs(y).max(initial=0)) * max(n, float(np.abs(y).max(initial=0))) * max(x.shape[1], 1) >= 2.0 ** 62:
            y = y.astype(object)
        squares, mixed, own = (y * y).sum(axis=1), (y * self.rest).sum(axis=1), sum(int(r) ** 2 for r in self.rest)
        exact = [n * n * int(s) - 2 * n * int(m) + own for s, m in zip(squares, mixed, strict=True)]
        return [d if d < _LONG else None for d in exact]


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on the distinct vectors of column x (arrays of longs, see `whole_steps`); nulls are left out.

    If vectors differ in length, those of the most common length count (the greater of equally common ones). Components
    without variance are left out, so an empty table and copies of a single vector have none.
    """
    lengths = vectors.where("x is not null").groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths.size if lengths else 0
    if not size:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    distinct = write_and_read(vectors.where(F.size("x") == size).select("x").distinct())
    n = distinct.count()
    exact = lambda x: x if float(np.abs(x).max()) * len(x) < 2.0 ** 62 else x.astype(object)
    sums = [int(s) for s in _total(distinct, lambda x: exact(x).sum(axis=0).astype(object), "decimal(38,0)")]
    centre = np.array([s // n for s in sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre, strict=True)], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(float)
        return y.T @ y

    mean = rest / n
    covariance = np.array(_total(distinct, products, "double")).reshape(size, size) / n - np.outer(mean, mean)
    values, vectors_found = leading_eigenpairs((covariance + covariance.T) / 2, components)
    fitted = Whitening(n, centre, rest, vectors_found / np.sqrt(values)[:, None], values / np.trace(covariance) if len(values) else values, 0.0)
    if not len(values):
        return fitted

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(x)), fitted.project(x)])
        return white.T @ white

    found = np.array(_total(distinct, moments, "double")).reshape(len(values) + 1, -1) / n
    error = np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(values))).max()
    return Whitening(n, centre, rest, fitted.projection, fitted.explained, float(error))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row for each vector (vec_id, x) and component, numbered from 1 by falling variance.

    Columns: vec_id, component, n (distinct vectors of the fit), deviation (exact, null where no long holds it), whitened,
    explained (the component's share of all variance) and identity_error (greatest entry of the whitened vectors' covariance
    less the identity). Rows with null x or x of another length than the fit's give none; repeated rows repeat.
    """
    k, size = len(fitted.explained), len(fitted.centre)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(k * len(x), fitted.n)), pa.array(fitted.deviations(x), pa.int64()).take(each),
                pa.array(fitted.project(x).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                pa.array(np.full(k * len(x), fitted.identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    usable = vectors.select("vec_id", "x").where((F.size("x") == size) & F.lit(k > 0))
    return usable.mapInArrow(
        project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
