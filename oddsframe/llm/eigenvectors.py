"""Leading eigenvectors of a symmetric matrix that is small enough for one machine.

Householder reflections make the matrix tridiagonal, Sturm counts enclose its
largest eigenvalues by bisection, and inverse iteration finds their vectors.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that lead there."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            for block in (a[k + 1:, k:], a[k:, k + 1:].T):
                block -= 2 * np.outer(mirror, mirror @ block)
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound."""
    count, pivot = np.zeros(len(bounds), int), np.ones(len(bounds))
    for d, e in zip(diagonal, np.concatenate(([0.0], off))):
        pivot = d - bounds - e * e / pivot
        pivot[np.abs(pivot) < _TINY / _EPS] = -_TINY / _EPS
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, in falling order."""
    size = len(diagonal)
    reach = np.concatenate(([0.0], np.abs(off))) + np.concatenate((np.abs(off), [0.0]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max() * (1 + _EPS) + _TINY)
    wanted = size - np.arange(count)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, off, middle) >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float,
                  right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges."""
    size = len(diagonal)
    least = _EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), _TINY / _EPS)
    rows, x = np.zeros((size, 3)), right.astype(float).copy()
    row = [diagonal[0] - shift, off[0] if size > 1 else 0.0, 0.0]
    for i in range(size - 1):
        below = [off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < size else 0.0]
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        row[0] = row[0] or least
        factor = below[0] / row[0]
        rows[i] = row
        row = [below[1] - factor * row[1], below[2] - factor * row[2], 0.0]
        x[i + 1] -= factor * x[i]
    rows[-1] = row
    for i in range(size - 1, -1, -1):
        known = sum(rows[i, j] * x[i + j] for j in (1, 2) if i + j < size)
        pivot = rows[i, 0]
        x[i] = (x[i] - known) / (pivot if abs(pivot) > least else least)
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows.

    Vectors of eigenvalues that lie close together are made orthogonal to each
    other at every step, so equal eigenvalues get different vectors. All
    eigenvalues are returned where there are fewer than ``count``.
    """
    count = min(count, len(matrix))
    largest = np.abs(matrix).max(initial=0)
    if not largest:
        return np.zeros(count), np.eye(count, len(matrix))
    matrix = matrix / largest
    diagonal, off, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    close = 1e-3 * max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    draw, vectors = np.random.default_rng(0), np.zeros((count, len(matrix)))
    start = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > close:
            start = i
        vector = draw.standard_normal(len(matrix))
        for _ in range(4):
            vector = solve_shifted(diagonal, off, value, vector / np.abs(vector).max())
            for _ in range(2):
                vector -= vectors[start:i].T @ (vectors[start:i] @ vector)
            vector /= np.linalg.norm(vector)
        vectors[i] = vector
    for k in range(len(mirrors) - 1, -1, -1):
        part = vectors[:, k + 1:]
        part -= 2 * np.outer(part @ mirrors[k], mirrors[k])
    return values * largest, vectors
