"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Sturm
counts (how many eigenvalues lie below a value) bisect the leading eigenvalues,
and inverse iteration finds their vectors. Vectors whose eigenvalues lie close
together are made orthogonal to each other in every step.
"""

from __future__ import annotations

import numpy as np

TINY = np.finfo(float).eps
#: Eigenvalues closer than this part of the largest share a cluster.
CLUSTER_GAP = 1e-3
STEPS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflections (one unit vector a row) of the tridiagonal form."""
    a = np.array(matrix, float)
    n = len(a)
    reflections = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if not size:
            continue
        v /= size
        reflections[k, k + 1 :] = v
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value: the negative pivots there."""
    floor = TINY * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0), TINY)
    pivot = diagonal[0] - values
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < floor, -floor, pivot)
        pivot = d - values - e * e / pivot
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.abs(np.append(off, 0.0)) + np.abs(np.append(0.0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solution of ``(T - shift) x = right`` by elimination with row exchanges; zero pivots become tiny ones."""
    n = len(diagonal)
    floor = TINY * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0), TINY)
    x = right.astype(float).copy()
    rows = np.zeros((n, 3))  # each row from its diagonal on
    rows[:, 0], rows[:-1, 1] = diagonal - shift, off
    for k in range(n - 1):
        below = np.array([off[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(rows[k, 0]) < floor:
            rows[k, 0] = floor
        factor = below[0] / rows[k, 0]
        rows[k + 1] = below[1] - factor * rows[k, 1], below[2] - factor * rows[k, 2], 0.0
        x[k + 1] -= factor * x[k]
    if abs(rows[-1, 0]) < floor:
        rows[-1, 0] = floor
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - rows[k, 1 : min(3, n - k)] @ x[k + 1 : k + 3]) / rows[k, 0]
    return x


def leading_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix for its falling eigenvalues, one a row."""
    vectors = np.random.default_rng(3).standard_normal((len(values), len(diagonal)))
    first = 0
    for k in range(len(values)):
        if k and values[k - 1] - values[k] > CLUSTER_GAP * abs(values[0]):
            first = k
        for _ in range(STEPS):
            x = solve_shifted(diagonal, off, values[k], vectors[k] / np.linalg.norm(vectors[k]))
            x /= np.abs(x).max()
            for _ in range(2):
                x -= vectors[first:k].T @ (vectors[first:k] @ x)
            vectors[k] = x / np.linalg.norm(x)
    return vectors


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors, one a row."""
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_values(diagonal, off, min(count, len(diagonal)))
    vectors = leading_vectors(diagonal, off, values)
    for v in reflections[::-1]:
        vectors -= 2 * np.outer(vectors @ v, v)
    return values, vectors
