"""Leading eigenpairs and whitened vectors against a full decomposition. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsieve.llm.eigenpairs import count_above, leading_eigenpairs
from shopsieve.llm.whitening import fit_whitening, whiten, whole_steps


def _spectra(rng, size):
    yield rng.exponential(size=size)
    yield np.ones(size)
    yield 1 + 1e-9 * rng.normal(size=size)
    yield np.where(np.arange(size) < size // 3, 10.0 ** -rng.integers(0, 8, size), 0)


def test_leading_eigenpairs():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 7, 20, 33):
        for spectrum in _spectra(rng, size):
            turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
            matrix = turn * spectrum @ turn.T
            matrix = (matrix + matrix.T) / 2
            want = np.sort(spectrum)[::-1]
            for shift in rng.exponential(size=4):
                assert count_above(matrix, shift) == (want > shift).sum()
            values, vectors = leading_eigenpairs(matrix, 4)
            assert len(values) == min(4, (want > 0).sum())
            np.testing.assert_allclose(values, want[:len(values)], atol=1e-13 * max(1, want.sum()))
            np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
            np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * max(1, want.sum()))


def _vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, x string").repartition(3)
    return table.select("vec_id", "n", whole_steps(F.col("embedding")).alias("x"))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(90, 6)) * [1, 5, 2, 3, .1, 0] + 7).astype(np.float32).tolist()
    bad = [None, [None] + data[0][1:], [math.nan] + data[0][1:], [math.inf] + data[0][1:], data[0][:5], []]
    rows = [(i, v, 1, "a") for i, v in enumerate(data + data[:30] * 5 + bad)]
    vectors = _vectors(spark, rows)
    fitted = fit_whitening(vectors, 4)
    got = {(r.vec_id, r.component): r for r in whiten(vectors, fitted).collect()}
    assert sorted(got) == [(i, c) for i in range(240) for c in range(1, 5)]

    x = np.floor(np.float64(data) * 256).astype(int)
    centred = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / 90)
    for i in range(240):
        assert got[i, 1].n == 90 and got[i, 1].deviation == sum(int(90 * a - s) ** 2 for a, s in zip(x[i if i < 90 else (i - 90) % 30], x.sum(axis=0), strict=True))
    for c in range(1, 5):
        white = np.array([got[i, c].whitened for i in range(90)])
        want = centred @ turn[:, -c] / values[-c] ** 0.5
        np.testing.assert_allclose(white, want * np.sign(white[0] * want[0]), atol=1e-10)
        assert got[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-12)
    assert got[0, 1].identity_error < 1e-12


def test_vectors_without_variance(spark):
    for rows in ([], [(1, None, 0, "")], [(1, [], 0, "")], [(k, [1.0, 2.0], 0, "") for k in range(5)]):
        vectors = _vectors(spark, rows)
        assert whiten(vectors, fit_whitening(vectors)).collect() == []


def test_sums_beyond_a_long(spark):
    vectors = _vectors(spark, [(1, [3e13, 0.0], 0, ""), (2, [-3e13, 1.0], 0, ""), (3, [1e30, 0.0], 0, "")])
    got = whiten(vectors, fit_whitening(vectors)).collect()
    assert {(r.vec_id, r.deviation) for r in got} == {(1, None), (2, None)}
    assert sorted(round(r.whitened, 6) for r in got if r.component == 1) == [-1, 1]
