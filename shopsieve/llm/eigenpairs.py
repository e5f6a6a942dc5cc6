"""Leading eigenpairs of a symmetric matrix without negative eigenvalues, found by slicing its spectrum.

The signs in an LDL' factorisation of the matrix less a shift tell how many eigenvalues lie above that shift. Halving an
interval by such counts sets each leading eigenvalue apart from its neighbours, so its number is certain. Rayleigh
quotient iteration then converges to it cubically; should it leave the interval, the interval is halved further.
"""

from __future__ import annotations

import numpy as np

_GROWTH = (1 + 17 ** 0.5) / 8
_EPS = np.finfo(float).eps
_MOST_STEPS = 60  # a start halfway between two close eigenvalues takes some steps to leave it


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above `shift`, by an LDL' factorisation with pivots of one or two rows."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0

    def swap(i: int, j: int) -> None:
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    while len(a):
        wide = 1
        beside = np.abs(a[1:, 0])
        if len(beside) and abs(a[0, 0]) < _GROWTH * beside.max():
            r = 1 + int(beside.argmax())
            others = np.delete(np.abs(a[r]), r).max()
            if abs(a[0, 0]) * others < _GROWTH * beside.max() ** 2:
                if abs(a[r, r]) >= _GROWTH * others:
                    swap(0, r)
                else:
                    swap(1, r)
                    wide = 2
        pivot, rows = a[:wide, :wide], a[:wide, wide:]
        # A pivot of two rows has one eigenvalue on either side of zero.
        above += 1 if wide == 2 else int(pivot[0, 0] > 0)
        a = a[wide:, wide:] - rows.T @ np.linalg.solve(pivot, rows) if pivot.any() else a[wide:, wide:]
    return above


def _iterate(matrix: np.ndarray, shift: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a fixed vector, kept at right angles to the vectors found before."""
    def settle(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for v in found:
                x = x - (v @ x) * v
            x = x / np.linalg.norm(x)
        return x

    def solve(at: float, x: np.ndarray) -> np.ndarray:
        try:
            return np.linalg.solve(matrix - at * np.eye(len(x)), x)
        except np.linalg.LinAlgError:
            return np.linalg.solve(matrix - (at + 4 * _EPS * scale) * np.eye(len(x)), x)

    x = settle(np.random.default_rng(len(found)).normal(size=len(matrix)))
    for _ in range(3):
        x = settle(solve(shift, x))
    best = (np.inf, 0.0, x)
    for _ in range(_MOST_STEPS):
        value = float(x @ matrix @ x)
        error = float(np.linalg.norm(matrix @ x - value * x))
        best = min(best, (error, value, x), key=lambda b: b[0])
        if error <= _EPS * scale:
            break
        x = settle(solve(value, x))
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` greatest eigenvalues, falling, and their unit eigenvectors as rows; those that are zero are left out.

    Equal eigenvalues get vectors at right angles to each other. The greatest entry of each vector is positive.
    """
    size, scale = len(matrix), float(np.trace(matrix))
    if not size or scale <= 0:
        return np.empty(0), np.empty((0, size))
    least = size * _EPS * scale
    counts = {least: count_above(matrix, least), 2 * scale: 0}
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, min(most, counts[least]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            narrow = high - low <= 8 * least
            if narrow or counts[low] - counts[high] == 1:
                value, vector = _iterate(matrix, (low + high) / 2, vectors, scale)
                if narrow or low < value <= high:
                    break
            counts[(low + high) / 2] = count_above(matrix, (low + high) / 2)
        values.append(value)
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors).reshape(-1, size)
