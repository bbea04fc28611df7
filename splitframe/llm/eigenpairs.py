"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form, bisection on Sturm counts finds the requested
eigenvalues, and inverse iteration computes their eigenvectors (Golub and Van Loan, Matrix Computations, chapter 8).
"""

import math
from dataclasses import dataclass

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
_TINY_PIVOT = 1e-280
_BISECTIONS = 72
_INVERSE_ITERATIONS = 4
# Eigenvalues within this gap, relative to the matrix norm, form a cluster that needs explicit reorthogonalization.
_CLUSTER_GAP = 1e-3


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix whose entries are of the order of 1."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (maximum absolute row sum), an upper bound on the eigenvalues."""
        off_diagonal = np.abs(self.beside)
        return float(
            (
                np.abs(self.diagonal)
                + np.append(off_diagonal, 0)
                + np.append(0, off_diagonal)
            ).max()
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Return the number of eigenvalues below each shift (the Sturm count)."""
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for diagonal_entry, off_diagonal_sq in zip(
            self.diagonal, np.append(0, np.square(self.beside))
        ):
            pivots = diagonal_entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < _TINY_PIVOT] = _TINY_PIVOT
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, count: int) -> np.ndarray:
        """Return the ``count`` largest eigenvalues in descending order, using vectorized bisection."""
        n_smaller = len(self.diagonal) - 1 - np.arange(count)
        low = np.full(count, -self.norm - 1)
        high = np.full(count, self.norm + 1)
        for _ in range(_BISECTIONS):
            midpoint = (low + high) / 2
            is_above = self.count_below(midpoint) > n_smaller
            low = np.where(is_above, low, midpoint)
            high = np.where(is_above, midpoint, high)
        return low

    def solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve (T - shift I) x = rhs by Gaussian elimination with partial pivoting, clamping near-zero pivots."""
        off_diagonal = [0.0, *self.beside.tolist(), 0.0]
        equations = zip(
            off_diagonal,
            (self.diagonal - shift).tolist(),
            off_diagonal[1:],
            rhs.tolist(),
        )
        _, pivot, superdiag, value = next(equations)
        row = (pivot, superdiag, 0.0, value)
        upper_rows = []
        for next_row in equations:
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            upper_rows.append(row)
            factor = next_row[0] / row[0] if row[0] else 0.0
            row = (
                next_row[1] - factor * row[1],
                next_row[2] - factor * row[2],
                0.0,
                next_row[3] - factor * row[3],
            )

        x_reversed = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, value in reversed([*upper_rows, row]):
            pivot = math.copysign(max(abs(pivot), _EPSILON), pivot)
            x_reversed.append(
                (value - superdiag1 * x_reversed[-1] - superdiag2 * x_reversed[-2])
                / pivot
            )
        return np.array(x_reversed[:1:-1])

    def eigenvectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows for descending ``eigenvalues``, orthogonal even for repeated values."""
        vectors = np.random.default_rng(0).uniform(
            -1, 1, (len(eigenvalues), len(self.diagonal))
        )
        norm = self.norm
        cluster_start = 0
        shift = math.inf
        for index, eigenvalue in enumerate(eigenvalues):
            if shift - eigenvalue > _CLUSTER_GAP * norm:
                cluster_start = index
            # Perturb equal shifts, which would otherwise keep amplifying the previous eigenvector.
            shift = min(eigenvalue, shift - 4 * _EPSILON * norm)
            vector = vectors[index]
            cluster = vectors[cluster_start:index]
            for _ in range(_INVERSE_ITERATIONS):
                vector = self.solve_shifted(shift, vector)
                # Apply Gram-Schmidt twice; the second pass removes rounding error left by the first.
                vector -= cluster @ vector @ cluster
                vector -= cluster @ vector @ cluster
                vector /= np.linalg.norm(vector)
            vectors[index] = vector
        return vectors


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, np.ndarray]:
    """Return a tridiagonal matrix with the same eigenvalues, and the unit Householder vectors of the reduction."""
    work = matrix.astype(np.float64)
    reflectors = np.zeros(matrix.shape)
    for step in range(1, len(work) - 1):
        column = work[step:, step - 1]
        submatrix = work[step:, step:]
        reflector = reflectors[step, step:]
        if np.linalg.norm(column[1:]) <= _EPSILON**2:
            continue
        signed_norm = math.copysign(np.linalg.norm(column), column[0])
        reflector[:] = column
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        product = submatrix @ reflector
        update_vectors = np.column_stack(
            (reflector, 2 * (product - (product @ reflector) * reflector))
        )
        submatrix -= update_vectors @ update_vectors[:, ::-1].T
        column[0] = -signed_norm
    return Tridiagonal(np.diag(work).copy(), np.diag(work, -1).copy()), reflectors


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues, largest first, and unit row eigenvectors (largest-magnitude entry positive)."""
    if not matrix.size:
        return np.zeros(0), np.zeros((0, 0))
    scale = np.abs(matrix).max() or 1.0
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = tridiagonal.largest_eigenvalues(min(count, len(matrix)))
    vectors = tridiagonal.eigenvectors(eigenvalues)
    for reflector in reflectors[::-1]:
        vectors -= 2 * np.outer(vectors @ reflector, reflector)
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return scale * eigenvalues, vectors * np.sign(largest_entries)
