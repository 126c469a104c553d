"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorization of a shifted
matrix equals the number of eigenvalues above the shift. Bisection on that count isolates each
eigenvalue, Rayleigh quotient iteration converges to it cubically, and two more counts verify its
rank in descending order. See Parlett, "The Symmetric Eigenvalue Problem", chapters 3 and 4.
"""

import numpy as np

# Thresholds for rounding-level variance and for convergence, both relative to the matrix norm.
NEGLIGIBLE_VARIANCE = 1e-12
TOLERANCE = 1e-14
MAX_STEPS = 200

_MIN_PIVOT = 1e-300


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above a given shift.

    The matrix is tridiagonalized once with Householder reflections, which preserve its spectrum.
    In that form the factorization takes linear time and is stable without pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.astype(float)
        self._diagonal = []
        self._squared_neighbours = [0.0]
        while len(submatrix):
            self._diagonal.append(float(submatrix[0, 0]))
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._squared_neighbours.append(float(reflector @ reflector))
            if self._squared_neighbours[-1] > _MIN_PIVOT:
                reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                matvec = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, matvec - (reflector @ matvec) * reflector
                )
                submatrix -= update + update.T

    def above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        count, pivot = 0, 1.0
        for diagonal, squared_off_diagonal in zip(
            self._diagonal, self._squared_neighbours
        ):
            pivot = diagonal - shift - squared_off_diagonal / pivot
            if abs(pivot) < _MIN_PIVOT:
                pivot = -_MIN_PIVOT
            count += pivot > 0
        return int(count)


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Directions with relative variance at or below ``NEGLIGIBLE_VARIANCE`` are omitted. Repeated
    eigenvalues get orthogonal eigenvectors. Each eigenvector's largest-magnitude entry is positive.
    """
    norm = np.linalg.norm(covariance)
    dimensions = len(covariance)
    values, vectors = [], np.empty((0, dimensions))
    if norm > 0:
        matrix = covariance / norm
        inertia = Inertia(matrix)
        for _ in range(min(count, inertia.above(NEGLIGIBLE_VARIANCE))):
            value, vector = _next_eigenpair(matrix, inertia, vectors)
            values.append(value * norm)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.array(values), vectors


def _bracket_eigenvalue(inertia: Inertia, rank: int) -> tuple[float, float]:
    """Return an interval containing only the ``rank``-th largest eigenvalue and numerical ties."""
    low, high = 0.0, 2.0
    while high - low > TOLERANCE and inertia.above(low) - inertia.above(high) > 1:
        low, high = _narrow_bracket(inertia, rank, low, high, (low + high) / 2)
    return low, high


def _narrow_bracket(
    inertia: Inertia, rank: int, low: float, high: float, shift: float
) -> tuple[float, float]:
    return (
        (max(low, shift), high)
        if inertia.above(shift) >= rank
        else (low, min(high, shift))
    )


def _next_eigenpair(
    matrix: np.ndarray, inertia: Inertia, basis: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Rayleigh quotient iteration, bisecting whenever the quotient leaves the bracket."""
    rank = len(basis) + 1
    low, high = _bracket_eigenvalue(inertia, rank)
    initial_vector = np.random.default_rng(rank).normal(size=len(matrix)) / np.sqrt(
        len(matrix)
    )
    value, vector = (low + high) / 2, initial_vector
    for step in range(1, MAX_STEPS + 1):
        if not low - TOLERANCE <= value <= high + TOLERANCE:
            value = (low + high) / 2
            vector = vector + initial_vector / 8
        low, high = _narrow_bracket(inertia, rank, low, high, value)
        vector = _inverse_iteration_step(matrix, value, _orthonormalize(vector, basis))
        vector = _orthonormalize(_orthonormalize(vector, basis), basis)
        matvec = matrix @ vector
        value = float(vector @ matvec)
        residual = matvec - value * vector
        # Relax the bound each step, since iteration stalls on eigenvalues about TOLERANCE apart.
        bound = step * TOLERANCE
        has_converged = np.linalg.norm(residual - basis.T @ (basis @ residual)) <= bound
        is_certified = (
            inertia.above(value + 2 * bound) < rank <= inertia.above(value - 2 * bound)
        )
        if has_converged and is_certified:
            return value, vector
    raise ArithmeticError(f"Eigenvalue {rank} could not be certified")


def _inverse_iteration_step(
    matrix: np.ndarray, shift: float, vector: np.ndarray
) -> np.ndarray:
    """Run one step of inverse iteration with a slightly perturbed shift.

    If the shift equals an eigenvalue, the system may be singular, or may amplify one direction of
    a repeated eigenvalue so much that the others are lost to rounding error.
    """
    shift += TOLERANCE / 4
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return _inverse_iteration_step(matrix, shift, vector)


def _orthonormalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    residual = vector - basis.T @ (basis @ vector)
    return residual / np.linalg.norm(residual)
