"""The leading eigenpairs of a symmetric matrix by spectrum slicing (Parlett, "The Symmetric Eigenvalue Problem", 1980).

By Sylvester's law of inertia, ``V - shift * I = L D L^T`` has as many positive pivots as ``V`` has eigenvalues above
the shift. Bisection on these inertia counts isolates each requested eigenvalue in its own interval. Rayleigh quotient
iteration then starts from the midpoint and converges cubically. It can converge to a neighbouring eigenvalue, so two
more counts, just below and just above the result, certify its position in the spectrum.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Bunch-Kaufman (1977) pivot threshold, which minimises the bound on element growth.
_PIVOT_THRESHOLD = (1 + math.sqrt(17)) / 8
_MAX_ITERATIONS = 12
_MAX_ATTEMPTS = 40


class Eigenpair(NamedTuple):
    """An eigenvalue, its unit eigenvector and the number of iterations (``steps``) taken to converge.

    Inertia counts certify that the true eigenvalue at this position in the spectrum is within ``margin`` of ``value``.
    """

    value: float
    vector: np.ndarray
    margin: float
    steps: int


def count_eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Count the eigenvalues of a symmetric ``matrix`` that exceed ``shift``, using a pivoted LDL^T factorisation.

    Eliminated rows are masked instead of swapped, and a column is updated only when it becomes a pivot candidate.
    """
    size = len(matrix)
    shifted = matrix - shift * np.eye(size)
    # Row i holds the i-th column of L and of L @ D, respectively.
    lower = np.zeros((size, size))
    scaled = np.zeros((size, size))
    remaining, num_eliminated, num_positive = np.ones(size, bool), 0, 0

    def compute_schur_column(index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a column of the Schur complement and the magnitudes of its off-diagonal entries."""
        column = (
            shifted[index] - scaled[:num_eliminated, index] @ lower[:num_eliminated]
        ) * remaining
        return column, np.abs(column) * (np.arange(size) != index)

    while num_eliminated < size:
        first = remaining.argmax()
        first_column, first_magnitudes = compute_schur_column(first)
        pivots = {first: first_column}
        second = first_magnitudes.argmax()
        if abs(first_column[first]) < _PIVOT_THRESHOLD * first_magnitudes[second]:
            second_column, second_magnitudes = compute_schur_column(second)
            if (
                abs(first_column[first]) * second_magnitudes.max()
                < _PIVOT_THRESHOLD * first_magnitudes[second] ** 2
            ):
                is_stable_pivot = (
                    abs(second_column[second])
                    >= _PIVOT_THRESHOLD * second_magnitudes.max()
                )
                pivots = (
                    {second: second_column}
                    if is_stable_pivot
                    else {first: first_column, second: second_column}
                )

        pivot_indices = list(pivots)
        columns = np.array(list(pivots.values()))
        block = columns[:, pivot_indices]
        rows = slice(num_eliminated, num_eliminated + len(pivot_indices))
        # A 2x2 pivot has a negative determinant, and therefore one eigenvalue of each sign.
        num_positive += len(pivot_indices) == 2 or bool(block[0, 0] > 0)
        if block.any():
            scaled[rows], lower[rows] = columns, np.linalg.solve(block, columns)
        remaining[pivot_indices], num_eliminated = False, rows.stop
    return num_positive


def leading_eigenpairs(
    matrix: np.ndarray, num_pairs: int, min_variance_ratio: float = 1e-12
) -> list[Eigenpair]:
    """Return the ``num_pairs`` largest eigenpairs of a covariance ``matrix``, in descending order of eigenvalue.

    Each pair is certified by inertia counts. Fewer are returned if the remaining eigenvalues are at most
    ``min_variance_ratio`` times the trace. Repeated eigenvalues get orthogonal eigenvectors. The sign of each
    eigenvector is chosen so that its largest-magnitude entry is positive.
    """
    trace = np.trace(matrix)
    if not trace > 0:
        return []
    slices = _SpectrumSlices(matrix / trace, min_variance_ratio)
    rng, pairs = np.random.default_rng(0), []
    for number in range(1, min(num_pairs, slices.count(min_variance_ratio)) + 1):
        pairs.append(
            _find_certified_eigenpair(
                slices, number, np.array([pair.vector for pair in pairs]), rng
            )
        )
    return [
        pair._replace(
            value=float(pair.value * trace), margin=float(pair.margin * trace)
        )
        for pair in pairs
    ]


class _SpectrumSlices:
    """Cached inertia counts of a unit-trace matrix. Counts for one eigenvalue also narrow the search for later ones."""

    def __init__(self, matrix: np.ndarray, lower_bound: float):
        self.matrix = matrix
        # Approximate rounding error in inertia counts and matrix-vector products.
        self.blur = 4 * math.sqrt(len(matrix)) * _EPSILON * np.linalg.norm(matrix)
        upper_bound = (
            min(np.abs(matrix).sum(axis=1).max(), np.linalg.norm(matrix))
            + 4 * self.blur
        )
        self._counts = {
            upper_bound: 0,
            lower_bound: count_eigenvalues_above(matrix, lower_bound),
        }

    def count(self, shift: float) -> int:
        if shift not in self._counts:
            self._counts[shift] = count_eigenvalues_above(self.matrix, shift)
        return self._counts[shift]

    def isolate(self, number: int, min_bisections: int) -> float:
        """Return the midpoint of an interval that isolates the ``number``-th largest eigenvalue.

        The interval may also contain eigenvalues that are numerically indistinguishable from it.
        """
        low = max(
            shift for shift, num_above in self._counts.items() if num_above >= number
        )
        high = min(
            shift for shift, num_above in self._counts.items() if num_above < number
        )
        while high - low > self.blur and (
            min_bisections > 0 or self._counts[low] - self._counts[high] > 1
        ):
            midpoint = (low + high) / 2
            min_bisections = min_bisections - 1
            low, high = (
                (midpoint, high) if self.count(midpoint) >= number else (low, midpoint)
            )
        return (low + high) / 2


def _find_certified_eigenpair(
    slices: _SpectrumSlices, number: int, earlier: np.ndarray, rng: np.random.Generator
) -> Eigenpair:
    """Find the ``number``-th largest eigenpair and certify it with inertia counts.

    Each retry uses a narrower interval, which makes convergence to the wrong eigenvalue less likely.
    """
    earlier = earlier.reshape(-1, len(slices.matrix))
    for _ in range(_MAX_ATTEMPTS):
        initial_vector = rng.standard_normal(len(slices.matrix))
        pair = _rayleigh_iteration(
            slices.matrix,
            slices.isolate(number, 3),
            initial_vector,
            earlier,
            slices.blur,
        )
        if pair and slices.count(pair.value + pair.margin) < number <= slices.count(
            pair.value - pair.margin
        ):
            return pair
    raise np.linalg.LinAlgError(f"Eigenvalue {number} could not be certified")


def _rayleigh_iteration(
    matrix: np.ndarray,
    shift: float,
    vector: np.ndarray,
    earlier: np.ndarray,
    blur: float,
) -> Eigenpair | None:
    """Run Rayleigh quotient iteration from ``vector`` and ``shift``, returning ``None`` if it does not converge.

    Each iterate is orthogonalised against the ``earlier`` eigenvectors. ``blur`` is the rounding error tolerance.
    """
    for step in range(1, _MAX_ITERATIONS + 1):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            # The shift is an eigenvalue to machine precision. After a small perturbation, one step finds the vector.
            shift += blur
            continue
        for _ in range(2):
            vector -= (earlier @ vector) @ earlier
            vector /= np.linalg.norm(vector)
        product = matrix @ vector
        quotient = vector @ product
        residual = np.linalg.norm(product - quotient * vector)
        # Scale the tolerance because errors in the earlier eigenvectors propagate to this one.
        if residual <= blur * (1 + len(earlier)):
            return Eigenpair(
                quotient,
                vector * np.sign(vector[np.abs(vector).argmax()]),
                residual + 4 * blur,
                step,
            )
        if step > 1:
            # The first two steps keep the initial shift to align the random vector with the target eigenvector.
            shift = quotient
    return None
