"""Compute the eigenpairs of a covariance matrix in given intervals by contour integration (FEAST; Polizzi, 2009).

The integral of (zI - V)^-1 along a circle projects onto the eigenvectors whose eigenvalues lie inside it. A quadrature
of complex shifted solves applies that projector to a few vectors, and Rayleigh-Ritz extracts the eigenpairs from their
span. Inertia gives each interval's eigenvalue count in advance, so none can be missed. Intervals are independent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

QUADRATURE_NODES = 8
EIGENVALUES_PER_INTERVAL = 8
# Eigenvalues below this fraction of the trace are rounding error and are excluded from whitening.
MIN_VARIANCE_RATIO = 1e-10
# An interval narrower than this fraction of its upper bound holds one eigenvalue cluster and must not be split.
MIN_INTERVAL_WIDTH = 1e-3
LEAST_ITERATIONS, MOST_ITERATIONS = 4, 30
RESIDUAL_TOLERANCE = 1e-13


class MissingEigenvaluesError(ArithmeticError):
    """Raised when the number of converged eigenpairs in an interval does not match its inertia count."""


class Interval(NamedTuple):
    """A range from `low` to `high` with `count` eigenvalues, and a `subspace` size that also covers nearby ones."""

    low: float
    high: float
    count: int
    subspace: int


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix without computing them.

    By Sylvester's law of inertia, the number of eigenvalues below a shift equals the number of negative pivots of the
    shifted matrix. Householder tridiagonalisation is applied first to make the pivots cheap and numerically stable.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix
        self._diagonal = []
        self._couplings = [0.0]
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(reflector @ reflector)
            if self._couplings[-1] > np.finfo(float).tiny:
                reflector[0] += np.copysign(np.sqrt(self._couplings[-1]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                submatrix = submatrix - update - update.T

    def between(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        """Count the eigenvalues between consecutive shifts, which must be in ascending order."""
        shifts = np.asarray(shifts)
        pivots = np.ones(len(shifts))
        n_below = np.zeros(len(shifts), int)
        for entry, coupling in zip(self._diagonal, self._couplings):
            pivots = entry - shifts - coupling / pivots
            pivots[np.abs(pivots) < 1e-150] = -1e-150
            n_below += pivots < 0
        return np.diff(n_below)

    def gap(self, low: float, high: float) -> float:
        """Return a point in a spectral gap near the middle of the interval."""
        n_cells = 2 * self.between([low, high])[0] + 1
        grid = np.linspace((3 * low + high) / 4, (low + 3 * high) / 4, n_cells + 1)
        empty_cells = np.flatnonzero(self.between(grid) == 0)
        cell = empty_cells[np.abs(empty_cells - n_cells // 2).argmin()]
        return float(grid[cell : cell + 2].mean())


def find_top_intervals(matrix: np.ndarray, top_k: int) -> list[Interval]:
    """Find intervals covering a unit-trace covariance matrix's `top_k` eigenvalues, or all nonzero ones if fewer."""
    inertia, intervals = InertiaCounter(matrix), []
    stack = [
        (
            inertia.gap(MIN_VARIANCE_RATIO / 2, 3 * MIN_VARIANCE_RATIO / 2),
            1.01 * float(np.linalg.norm(matrix)),
        )
    ]
    while stack and sum(interval.count for interval in intervals) < top_k:
        low, high = stack.pop()
        counts = inertia.between(
            [(3 * low - high) / 2, low, high, (3 * high - low) / 2]
        ).tolist()
        if (
            counts[1]
            and sum(counts) > EIGENVALUES_PER_INTERVAL
            and high - low > MIN_INTERVAL_WIDTH * high
        ):
            split_point = inertia.gap(low, high)
            stack += [(low, split_point), (split_point, high)]
        elif counts[1]:
            intervals.append(
                Interval(low, high, counts[1], min(sum(counts) + 2, len(matrix)))
            )
    return intervals


def _apply_spectral_projector(
    matrix: np.ndarray, interval: Interval, basis: np.ndarray
) -> np.ndarray:
    """Project `basis` using Gauss quadrature on the upper half of the contour; the lower half is its conjugate."""
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    offsets = (interval.high - interval.low) / 2 * np.exp(1j * np.pi * (nodes + 1) / 2)
    centre = (interval.low + interval.high) / 2
    identity = np.eye(len(matrix))
    return sum(
        (
            weight
            / 2
            * offset
            * np.linalg.solve((centre + offset) * identity - matrix, basis)
        ).real
        for weight, offset in zip(weights, offsets)
    )


def eigenpairs(matrix: np.ndarray, interval: Interval) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval's eigenvalues and unit eigenvectors, as rows whose largest-magnitude entry is positive."""
    basis = np.random.default_rng(0).standard_normal((len(matrix), interval.subspace))
    for iteration in range(1, MOST_ITERATIONS + 1):
        q, _ = np.linalg.qr(_apply_spectral_projector(matrix, interval, basis))
        values, rotation = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ rotation
        is_converged = np.linalg.norm(
            matrix @ basis - basis * values, axis=0
        ) <= RESIDUAL_TOLERANCE * np.linalg.norm(matrix)
        accepted_idx = np.flatnonzero(
            is_converged & (interval.low < values) & (values < interval.high)
        )
        if len(accepted_idx) == interval.count and iteration >= LEAST_ITERATIONS:
            vectors = basis.T[accepted_idx]
            largest_entries = np.take_along_axis(
                vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
            )
            return values[accepted_idx], vectors * np.sign(largest_entries)
    raise MissingEigenvaluesError(f"Found {len(accepted_idx)} eigenpairs in {interval}")
