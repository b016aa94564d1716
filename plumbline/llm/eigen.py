"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition (Wilkinson, 1965).

Householder reflections reduce the matrix to tridiagonal form. A Sturm count then gives the number of eigenvalues below
any value, so bisection can locate only the requested eigenvalues, and inverse iteration finds each eigenvector in
linear time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps
BISECTION_STEPS = 64
INVERSE_ITERATIONS = 4
# Eigenvectors need reorthogonalization when their eigenvalues are closer than this fraction of the matrix norm.
CLUSTER_GAP = 1e-3

_MIN_PIVOT = 1e-150


class Tridiagonal(NamedTuple):
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and its off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (largest absolute row sum), which bounds the magnitude of every eigenvalue."""
        off_diagonal = np.abs(np.pad(self.beside, 1))
        return float(
            (np.abs(self.diagonal) + off_diagonal[:-1] + off_diagonal[1:]).max()
        )


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` largest eigenvalues in descending order, and their orthonormal eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(k), np.eye(len(matrix), k)
    tridiagonal, reflectors = tridiagonalize(matrix / scale)
    values = largest_eigenvalues(tridiagonal, k)
    vectors = eigenvectors(tridiagonal, values)
    for normal in reversed(reflectors):
        vectors[-len(normal) :] -= 2 * np.outer(
            normal, normal @ vectors[-len(normal) :]
        )
    return values * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(k)]
    )


def tridiagonalize(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors, which act on the trailing coordinates."""
    work, reflectors = matrix.astype(float), []
    for i in range(1, len(work) - 1):
        column, submatrix = work[i:, i - 1], work[i:, i:]
        if np.abs(column[1:]).max() < _MIN_PIVOT:
            continue
        alpha = -np.copysign(np.linalg.norm(column), column[0])
        normal = np.append(column[0] - alpha, column[1:])
        normal /= np.linalg.norm(normal)
        update = 2 * (submatrix @ normal)
        update -= (normal @ update) * normal
        submatrix -= np.column_stack([normal, update]) @ np.vstack([update, normal])
        column[0] = alpha
        reflectors.append(normal)
    return Tridiagonal(work.diagonal().copy(), work.diagonal(-1).copy()), reflectors


def sturm_counts(matrix: Tridiagonal, shifts: np.ndarray) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
    pivots = np.ones(len(shifts))
    counts = np.zeros(len(shifts), int)
    for diagonal, off_diagonal_sq in zip(
        matrix.diagonal, np.append(0, matrix.beside**2)
    ):
        pivots = diagonal - shifts - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < _MIN_PIVOT] = -_MIN_PIVOT
        counts += pivots < 0
    return counts


def largest_eigenvalues(matrix: Tridiagonal, k: int) -> np.ndarray:
    """Find the ``k`` largest eigenvalues, in descending order, by vectorized bisection."""
    ranks = len(matrix.diagonal) - 1 - np.arange(k)
    lower = np.full(k, -2 * matrix.norm)
    upper = np.full(k, 2 * matrix.norm)
    for _ in range(BISECTION_STEPS):
        midpoints = (lower + upper) / 2
        too_high = sturm_counts(matrix, midpoints) > ranks
        lower = np.where(too_high, lower, midpoints)
        upper = np.where(too_high, midpoints, upper)
    return (lower + upper) / 2


def eigenvectors(matrix: Tridiagonal, values: np.ndarray) -> np.ndarray:
    """Compute unit eigenvectors, as columns, for eigenvalues given in descending order.

    Inverse iteration would converge to the same vector for clustered eigenvalues, so their shifts are perturbed and
    each step orthogonalizes against the cluster's earlier vectors. A second pass removes the rounding error.
    """
    vectors = np.random.default_rng(0).uniform(
        -1, 1, (len(matrix.diagonal), len(values))
    )
    cluster_start = 0
    shift = np.inf
    norm = matrix.norm
    for i, value in enumerate(values):
        if shift - value > CLUSTER_GAP * norm:
            cluster_start = i
        shift = min(value, shift - 10 * EPSILON * norm)
        vector = vectors[:, i]
        cluster_basis = vectors[:, cluster_start:i]
        for _ in range(INVERSE_ITERATIONS):
            vector = _solve_shifted(matrix, shift, vector, EPSILON * norm)
            for _ in range(2):
                vector -= cluster_basis @ (vector @ cluster_basis)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    return vectors


def _solve_shifted(
    matrix: Tridiagonal, shift: float, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve the shifted system by Gaussian elimination with partial pivoting.

    The system is nearly singular by design, so tiny pivots are replaced with ``min_pivot``. Each row is stored as
    three entries starting at the pivot column, followed by its right-hand side.
    """
    off_diagonal = np.pad(matrix.beside, 1)
    rows = np.column_stack(
        [off_diagonal[:-1], matrix.diagonal - shift, off_diagonal[1:], rhs]
    ).tolist()
    upper = []
    current = [*rows[0][1:3], 0.0, rows[0][3]]
    for row in rows[1:]:
        pivot, other = (
            (current, row) if abs(current[0]) >= abs(row[0]) else (row, current)
        )
        factor = other[0] / pivot[0] if other[0] else 0.0
        upper.append(pivot)
        current = [
            other[1] - factor * pivot[1],
            other[2] - factor * pivot[2],
            0.0,
            other[3] - factor * pivot[3],
        ]
    solution = [0.0, 0.0]
    for pivot, superdiag1, superdiag2, value in reversed([*upper, current]):
        divisor = pivot if abs(pivot) > min_pivot else min_pivot
        solution.append(
            (value - superdiag1 * solution[-1] - superdiag2 * solution[-2]) / divisor
        )
    return np.array(solution[:1:-1])
