"""Compute the largest eigenpairs of a covariance matrix by FEAST contour integration (Polizzi, 2009).

The contour integral of the inverse of ``z I - V`` around an interval projects onto the eigenvectors
of ``V`` whose eigenvalues lie inside it. Quadrature reduces the integral to a few complex shifted solves,
and Rayleigh-Ritz extracts the eigenpairs from a projected random block. Inertia counts give the number
of eigenvalues in an interval, which sets the block size and verifies that none was missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Quadrature nodes on the upper half of the circle. The lower half gives their complex conjugates.
QUADRATURE_NODES = 16

# The block has one column per eigenvalue within _REACH radii. Each iteration damps the rest by a factor of 400,000.
_REACH, _MAX_PASSES = 1.5, 12

# Split an interval while its block would exceed _MAX_BLOCK columns, unless its bounds are nearly equal (_TIED).
_MAX_BLOCK, _TIED = 24, 1e-6

# Eigenvalues below roughly this fraction of the trace are indistinguishable from rounding error.
EIGENVALUE_TOLERANCE = 1e-12


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix in a given range without computing them."""

    def __init__(self, matrix: np.ndarray) -> None:
        """Reduce the matrix to tridiagonal form with Householder reflections, so each count takes linear time."""
        self.diagonal = [matrix[0, 0]]
        self.couplings = [0.0]
        submatrix = matrix
        while len(submatrix) > 1:
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self.couplings.append(reflector @ reflector)
            reflector[0] += np.copysign(np.sqrt(self.couplings[-1]), reflector[0])
            if norm := np.linalg.norm(reflector):
                reflector /= norm
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix = submatrix - update - update.T
            self.diagonal.append(submatrix[0, 0])

    def above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift`` from the positive pivots of the shifted matrix (Sylvester's law)."""
        count, pivot = 0, 1.0
        for diag, off_diag_squared in zip(self.diagonal, self.couplings):
            pivot = (diag - shift - off_diag_squared / pivot) or -1e-100
            count += pivot > 0
        return int(count)

    def within(self, centre: float, radius: float) -> int:
        """Count the eigenvalues within ``radius`` of ``centre``."""
        return self.above(centre - radius) - self.above(centre + radius)


def largest_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order and their unit eigenvectors as columns.

    Returns fewer if the rest are negligible (see ``EIGENVALUE_TOLERANCE``). Repeated eigenvalues get arbitrary
    orthogonal vectors from their eigenspace. The largest-magnitude entry of each vector is positive.
    """
    values = np.empty(0)
    vectors = np.empty((len(covariance), 0))
    trace = np.trace(covariance)
    if not trace:
        return values, vectors
    matrix = covariance / trace
    inertia = InertiaCounter(matrix)
    for centre, radius in _slice_spectrum(
        inertia, _find_split_point(inertia, 0, 2 * EIGENVALUE_TOLERANCE), 1.25
    ):
        slice_values, slice_vectors = eigenpairs_in_interval(
            matrix, inertia, centre, radius
        )
        values = np.append(values, slice_values)[:count]
        vectors = np.hstack([vectors, slice_vectors])[:, :count]
        if len(values) == count:
            break
    return values * trace, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    )


def eigenpairs_in_interval(
    matrix: np.ndarray, inertia: InertiaCounter, centre: float, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a unit-trace matrix's eigenpairs in an interval, largest first. Raise on an inertia count mismatch."""
    n_expected = inertia.within(centre, radius)
    tolerance = 32 * np.finfo(float).eps * np.sqrt(len(matrix))
    block = np.random.default_rng(0).standard_normal(
        (len(matrix), inertia.within(centre, _REACH * radius))
    )
    for iteration in range(_MAX_PASSES):
        basis = np.linalg.qr(_project(matrix, block, centre, radius)).Q
        values, reduced_vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ reduced_vectors
        is_converged = (
            np.linalg.norm(matrix @ block - block * values, axis=0) <= tolerance
        )
        found_indices = np.flatnonzero(
            is_converged & (np.abs(values - centre) <= radius)
        )[::-1]
        # It takes three iterations to damp the other eigenvectors below rounding error.
        if iteration >= 2 and len(found_indices) == n_expected:
            return values[found_indices], block[:, found_indices]
    raise ArithmeticError(
        f"Found {len(found_indices)} of the {n_expected} eigenvalues within {radius} of {centre}"
    )


def _project(
    matrix: np.ndarray, block: np.ndarray, centre: float, radius: float
) -> np.ndarray:
    """Approximate the contour integral of the resolvent times ``block`` with the trapezoidal rule."""
    offsets = radius * np.exp(
        1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES
    )
    identity = np.eye(len(matrix))
    terms = (
        offset * np.linalg.solve((centre + offset) * identity - matrix, block)
        for offset in offsets
    )
    return sum(term.real for term in terms) / QUADRATURE_NODES


def _slice_spectrum(
    inertia: InertiaCounter, low: float, high: float
) -> Iterator[tuple[float, float]]:
    """Yield (centre, radius) intervals covering all eigenvalues between ``low`` and ``high``, in descending order."""
    centre = (low + high) / 2
    radius = (high - low) / 2
    if inertia.above(low) == inertia.above(high):
        return
    if inertia.within(centre, _REACH * radius) <= _MAX_BLOCK or radius <= max(
        _TIED * high, EIGENVALUE_TOLERANCE
    ):
        yield centre, radius
    else:
        split_point = _find_split_point(inertia, low, high)
        yield from _slice_spectrum(inertia, split_point, high)
        yield from _slice_spectrum(inertia, low, split_point)


def _find_split_point(inertia: InertiaCounter, low: float, high: float) -> float:
    """Find a point near the midpoint but away from any eigenvalue, so repeated eigenvalues stay in one interval."""
    n_candidates = len(inertia.diagonal) + 1
    margin = (high - low) / (8 * n_candidates)
    candidates = (low + high) / 2 + 2 * margin * np.arange(n_candidates)
    return next(
        (point for point in candidates if not inertia.within(point, margin)),
        candidates[0],
    )
