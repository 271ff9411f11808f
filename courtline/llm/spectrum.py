"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

For a shift s, the LDL' pivots of ``A - s I`` have as many positive signs as ``A``
has eigenvalues above s. Bisection by such counts isolates each leading eigenvalue in
a bracket of its own; Rayleigh quotient iteration then finds value and vector
within a few steps, and the counts around the result certify its number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a matrix with the same eigenvalues (Householder reflections).

    Its LDL' pivots follow from each other and their signs are right even without pivoting.
    """
    a = np.array(a, np.float64)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def counts_above(form: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive LDL' pivots of the shifted matrix."""
    diagonal, beside = form
    least = np.finfo(np.float64).tiny / EPS
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - shifts - b * (b / pivot)
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot > 0
    return count


def _isolated(form: tuple[np.ndarray, np.ndarray], numbers: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """A bracket for each eigenvalue number, much narrower than its distance from the next ones.

    Equal eigenvalues share a bracket, which shrinks to rounding error.
    """
    low, high = np.full(len(numbers), -scale), np.full(len(numbers), scale)
    while True:
        apart = low[:-1] - high[1:]
        gap = np.minimum(np.concatenate([[np.inf], apart]), np.concatenate([apart, [np.inf]]))
        wide = (high - low > 4 * EPS * scale) & (high - low > 0.05 * gap)
        if not wide.any():
            return low, high
        middle = (low + high) / 2
        above = counts_above(form, middle) >= numbers
        low, high = np.where(wide & above, middle, low), np.where(wide & ~above, middle, high)


def _solved(a: np.ndarray, shift: float, vector: np.ndarray, scale: float) -> np.ndarray:
    for nudge in (0, 1, 8, 64):
        try:
            found = np.linalg.solve(a - (shift + nudge * EPS * scale) * np.eye(len(a)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            continue
        if np.isfinite(found).all():
            return found
    raise ArithmeticError("no shift near the eigenvalue gives a solvable system")


def leading_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    If the matrix has fewer, all of them. Vectors of equal eigenvalues are an
    orthonormal choice; the entry of largest size is positive. A result whose number the counts do not confirm raises
    ``ArithmeticError``.
    """
    size, count = len(a), min(count, len(a))
    scale = 1.01 * np.abs(a).sum(axis=1).max() if size else 0.0
    if not scale:
        return np.zeros(count), np.eye(size)[:count]
    form = tridiagonal(a)
    numbers = np.arange(1, min(count + 1, size) + 1)
    low, high = _isolated(form, numbers, scale)
    values, vectors = np.zeros(count), np.zeros((count, size))
    random = np.random.default_rng(0)
    for k in range(count):
        # Only vectors of (nearly) the same eigenvalue can creep in; the others are orthogonal anyway.
        close = vectors[:k][low[:k] - high[k] < 1e-3 * scale]
        free = lambda v: v - close.T @ (close @ v)
        vector, value = random.normal(size=size), (low[k] + high[k]) / 2
        for step in range(40):
            vector = free(_solved(a, value, free(vector / np.linalg.norm(vector)), scale))
            vector = free(vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            quotient = vector @ a @ vector
            if np.linalg.norm(a @ vector - quotient * vector) < 8 * EPS * scale:
                break
            # The quotient takes over from the bracket's middle as soon as it lies in the bracket.
            if step and low[k] <= quotient <= high[k]:
                value = quotient
        values[k], vectors[k] = quotient, vector * np.sign(vector[np.argmax(np.abs(vector))])
    slack = 64 * size * EPS * scale
    if (counts_above(form, values - slack) < numbers[:count]).any() or (counts_above(form, values + slack) >= numbers[:count]).any():
        raise ArithmeticError("the eigenvalues found are not the leading ones")
    return values, vectors
