"""The largest eigenvalues of a symmetric matrix, found interval by interval with contour integrals.

An integral of (z - A)^-1 Y along a circle keeps the parts of Y that belong to the
eigenvalues inside the circle.  A few quadrature points do for it, a small
Rayleigh-Ritz problem takes the eigenvectors out, and the signs of a factorisation
say how many there must be.
"""

from __future__ import annotations

import numpy as np

# Quadrature points on the upper half of each circle; the lower half mirrors them.
POINTS = 8
# Eigenvalues that one interval holds, as a goal.
PER_INTERVAL = 12
MAX_ROUNDS = 60
# Eigenvalues below this part of their sum can't be told from rounding.
SMALLEST = 1e-12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``, by Householder reflections."""
    a = a.copy()
    n = len(a)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


class Inertia:
    """Counts eigenvalues above a value by the signs of the pivots of the shifted matrix."""

    def __init__(self, a: np.ndarray):
        self.diagonal, off = tridiagonal(a)
        self.squares = np.append(0.0, off**2)
        self.bound = float(np.abs(a).sum(axis=1).max())
        self.tiny = max(self.bound, 1e-300) * 1e-18

    def above(self, value: float) -> int:
        pivot, count = 1.0, 0
        for d, s in zip(self.diagonal.tolist(), self.squares.tolist()):
            pivot = d - value - s / pivot
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            count += pivot > 0
        return count

    def eigenvalue(self, k: int) -> float:
        """The ``k``-th largest eigenvalue, counted from 1, to about 1e-15 of the largest."""
        low, high = -self.bound, self.bound
        while high - low > 1e-15 * self.bound:
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return (low + high) / 2


def intervals(inertia: Inertia, count: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, number inside) that cover the ``count`` largest eigenvalues and hold no other gap so wide.

    An interval spans at most one power of ten, so that its circle tells its small
    eigenvalues from those below it.  Equal eigenvalues are never parted.
    """
    n = len(inertia.diagonal)
    values: list[float] = []

    def value(k: int) -> float:
        while len(values) <= k:
            values.append(inertia.eigenvalue(len(values) + 1) if len(values) < n else 0.0)
        return values[k]

    out, start = [], 0
    while start < count:
        ends = [k for k in range(start, min(start + PER_INTERVAL, n)) if value(k) >= value(start) / 10]
        if ends[-1] >= count - 1:
            ends = [k for k in ends if k >= count - 1]
        # The widest relative gap among the later half of what the interval may hold.
        last = max(ends[len(ends) // 2 :], key=lambda k: 1 - value(k + 1) / value(k))
        while value(last + 1) > value(last) * (1 - 1e-9):
            last += 1
        low, high = (value(last) + value(last + 1)) / 2, value(start) * 1.1
        if start:
            high = min(high, (value(start - 1) + value(start)) / 2)
        inside = inertia.above(low) - inertia.above(high)
        if inertia.above(high) != start or inside != last + 1 - start:
            raise ArithmeticError(f"eigenvalues near {low} can't be told apart")
        out.append((low, high, inside))
        start = last + 1
    return out


def eigenvectors_inside(a: np.ndarray, low: float, high: float, inside: int, seed: int = 1) -> np.ndarray:
    """Unit eigenvectors (columns) of all ``inside`` eigenvalues between ``low`` and ``high``."""
    n = len(a)
    width = min(n, inside + max(4, inside // 2))
    basis = np.random.default_rng(seed).standard_normal((n, width))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (nodes + 1)
    centre, radius = (low + high) / 2, (high - low) / 2
    before = np.inf
    for _ in range(MAX_ROUNDS):
        projected = np.zeros((n, width))
        for angle, weight in zip(angles, weights):
            turn = radius * np.exp(1j * angle)
            solved = np.linalg.solve((centre + turn) * np.eye(n) - a, basis.astype(complex))
            projected += weight / 2 * (turn * solved).real
        q = np.linalg.qr(projected)[0]
        values, rotation = np.linalg.eigh(q.T @ a @ q)
        basis = q @ rotation
        found = (values > low) & (values < high)
        rest = np.abs(a @ basis[:, found] - basis[:, found] * values[found]).max(initial=0.0)
        # Once all are there, go on for as long as the error still falls.
        if found.sum() == inside:
            if rest <= 1e-16 * high or rest >= before:
                return basis[:, found]
            before = rest
    raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {found.sum()} were found")


def largest_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of ``a``, falling, and their unit eigenvectors as columns.

    ``a`` is symmetric with no negative eigenvalues.  Those too small to tell from
    rounding are left out, so there may be fewer than ``count``.

    Raises ArithmeticError if an interval does not give as many as it must hold.
    """
    scale = np.trace(a)
    if not len(a) or not scale > 0:
        return np.zeros(0), np.zeros((len(a), 0))
    a = a / scale
    inertia = Inertia(a)
    count = min(count, inertia.above(SMALLEST))
    parts = [eigenvectors_inside(a, low, high, inside) for low, high, inside in intervals(inertia, count)]
    # Eigenvectors of different intervals are made orthogonal to the last digit.
    q = np.linalg.qr(np.column_stack(parts))[0]
    values, rotation = np.linalg.eigh(q.T @ a @ q)
    return values[::-1][:count] * scale, (q @ rotation)[:, ::-1][:, :count]
