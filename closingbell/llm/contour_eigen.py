"""The greatest eigenvalues of a symmetric matrix and their vectors, by contour integration.

The spectrum is cut into intervals that hold few eigenvalues each. Around each interval a circle
is drawn in the complex plane; solving with the matrix shifted to points of that circle, and
summing the solutions, leaves of a random basis only what lies in the interval. Rayleigh-Ritz
takes the eigenvectors from that basis. How many an interval holds is known beforehand from the
inertia of the matrix shifted to its ends, so none can be missed.
"""

from __future__ import annotations

import numpy as np


def count_above(matrix: np.ndarray, bound: float) -> int:
    """The number of eigenvalues above ``bound``: the positive pivots of the shifted matrix.

    Pivots are taken from the whole diagonal, in pairs where no single one is large enough;
    a pair stands for one positive and one negative eigenvalue.
    """
    rest = matrix - bound * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        off = np.abs(np.triu(rest, 1))
        i, j = np.unravel_index(off.argmax(), off.shape)
        if diagonal.max() >= 0.64 * off[i, j]:
            own = np.array([diagonal.argmax()])
            pivot = rest[own[0], own[0]]
            if pivot == 0:
                break
            positive += bool(pivot > 0)
        else:
            own = np.array([i, j])
            positive += 1
        others = np.delete(np.arange(len(rest)), own)
        side = rest[np.ix_(others, own)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(own, own)], side.T)
    return positive


def _intervals(matrix: np.ndarray, low: float, high: float, wanted: int, most: int) -> list[tuple[float, float, int]]:
    """Intervals from the top down with their numbers of eigenvalues, ``most`` each, until ``wanted`` are in them."""
    found, open_ = [], [(low, high, count_above(matrix, low), 0)]
    narrow = 1e-6 * high
    while open_ and sum(f[2] for f in found) < wanted:
        low, high, above_low, above_high = open_.pop()
        held = above_low - above_high
        if held > most and high - low > narrow:
            middle = low + 0.4871 * (high - low)  # seldom an eigenvalue itself
            above = count_above(matrix, middle)
            open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
        elif held:
            found.append((low, high, held))
    return found


def _within(matrix: np.ndarray, low: float, high: float, held: int, points: int, precision: float) -> np.ndarray:
    """Orthonormal vectors of the ``held`` eigenvalues between ``low`` and ``high``."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    turn = radius * np.exp(1j * np.pi * (np.arange(points) + 0.5) / points)
    width = min(size, held + held // 2 + 6)
    random = np.random.default_rng(0)
    while True:
        basis = random.standard_normal((size, width))
        for _ in range(12):
            # the lower half of the circle gives the conjugate values
            inside = sum((t * np.linalg.solve((centre + t) * np.eye(size) - matrix, basis.astype(complex))).real for t in turn)
            basis = np.linalg.qr(inside)[0]
            values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ mix
            error = np.abs(matrix @ basis - basis * values).max(axis=0)
            right = (values > low) & (values < high) & (error < precision)
            if right.sum() == held:
                return basis[:, right]
        if width == size:
            raise ArithmeticError(f"found {right.sum()} of {held} eigenvalues between {low} and {high}")
        width = min(size, 2 * width)


def greatest_eigenpairs(matrix: np.ndarray, most: int, per_interval: int = 12, points: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues of a matrix without negative ones, falling, and unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out, so there may be fewer.
    """
    total = float(np.trace(matrix))
    if not total > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    scaled = matrix / total  # all eigenvalues now lie between 0 and 1
    parts = _intervals(scaled, 1e-12, 1.0 + 1e-6, most, per_interval)
    basis = np.linalg.qr(np.hstack([_within(scaled, *part, points, 1e-13) for part in parts]))[0]
    values, mix = np.linalg.eigh(basis.T @ scaled @ basis)
    first = np.argsort(-values)[:most]
    return values[first] * total, basis @ mix[:, first]
