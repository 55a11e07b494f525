"""Compute the singular values and right singular vectors of a square factor by bidiagonalisation.

The values come from the dqds algorithm of Fernando and Parlett, and the vectors from the twisted factorisations of
Dhillon and Parlett. Neither forms the Gram matrix, which would lose precision in the small singular values.
Throughout, ``q`` and ``e`` are the squared diagonal and superdiagonal entries of a bidiagonal matrix.
"""

from __future__ import annotations

import math
import sys

import numpy as np

EPSILON = sys.float_info.epsilon
# Offset the shift from a cluster of equal values so each solve amplifies its vectors equally and other vectors less.
_CLUSTER_SHIFT_FACTOR = 1 + 256 * EPSILON
_CLUSTER_SOLVES = 4


def principal_axes(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values of a square matrix, descending, and the top ``n_components`` right singular vectors.

    Vectors are returned as columns, with the largest-magnitude entry of each made positive. Singular values that are
    within rounding error of zero, relative to the largest, get no vector.
    """
    scale = np.abs(matrix).max(initial=0) or 1
    diagonal, superdiagonal, reflectors = bidiagonalise(matrix / scale)
    eigenvalues = dqds(diagonal**2, superdiagonal**2)
    singular_values = np.sqrt(eigenvalues)
    rank = np.count_nonzero(
        singular_values
        > 8 * len(singular_values) * EPSILON * singular_values.max(initial=0)
    )
    vectors = compute_singular_vectors(
        diagonal, superdiagonal, eigenvalues[: min(n_components, rank)]
    )
    for reflector in reversed(reflectors):
        _apply_householder(vectors[-len(reflector) :], reflector)
    for vector in vectors.T:
        vector *= np.sign(vector[np.abs(vector).argmax()])
    return singular_values * scale, vectors


def bidiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a matrix to upper bidiagonal form with alternating left and right Householder reflections.

    Returns the diagonal, the superdiagonal and the Householder vectors applied from the right.
    """
    work, reflectors = matrix.copy(), []
    for step in range(len(work) - 1):
        _apply_householder(work[step:, step:], _householder_vector(work[step:, step]))
        reflectors.append(_householder_vector(work[step, step + 1 :]))
        _apply_householder(work[step:, step + 1 :].T, reflectors[-1])
    return work.diagonal(), work.diagonal(1), reflectors


def _householder_vector(entries: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that zeroes ``entries[1:]``, or a zero vector if they are already zero."""
    if not entries[1:].any():
        return np.zeros(len(entries))
    normal = entries / np.abs(entries).max()
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _apply_householder(matrix: np.ndarray, reflector: np.ndarray) -> None:
    matrix -= np.outer(2 * reflector, reflector @ matrix)


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Return the squared singular values in descending order, each accurate to a few ULPs."""
    eigenvalues = []
    blocks = [(q.tolist(), e.tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        while len(q) > 1:
            pivots = _pivots_until_split(q, e, total_shift)
            if (split := len(pivots)) < len(q):
                blocks.append((q[split:], e[split:], total_shift))
                q, e = q[:split], e[: split - 1]
            else:
                q, e, shift = next(
                    filter(
                        None,
                        (
                            _dqds_sweep(q, e, shift)
                            for shift in _candidate_shifts(pivots)
                        ),
                    )
                )
                total_shift += shift
        eigenvalues += [q_i + total_shift for q_i in q]
    return np.sort(eigenvalues)[::-1]


def _pivots_until_split(
    q: list[float], e: list[float], total_shift: float
) -> list[float]:
    """Return the pivots of a zero-shift sweep, stopping at the first negligible entry of ``e``."""
    pivots = q[:1]
    for e_i, q_next in zip(e, q[1:]):
        if e_i <= EPSILON**2 * (total_shift + pivots[-1]):
            break
        pivots.append(q_next * (pivots[-1] / (pivots[-1] + e_i)))
    return pivots


def _candidate_shifts(pivots: list[float]) -> list[float]:
    """Return shifts to try, largest first. The smallest eigenvalue is between Newton's bound and the minimum pivot."""
    if not (upper := min(pivots)):
        return [0.0]
    lower = (1 - 4 * len(pivots) * EPSILON) / sum(1 / pivot for pivot in pivots)
    return [
        *([(lower + upper) / 2] if upper > 2 * lower else []),
        lower,
        lower / 2,
        0.0,
    ]


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float], float] | None:
    """Run one dqds sweep, reducing each squared singular value by ``shift``. Return None if any would go negative."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(new_q_i := pivot + e_i)
        new_e.append(q_next * (e_i / new_q_i))
        pivot = q_next * (pivot / new_q_i) - shift
    return ([*new_q, pivot], new_e, shift) if pivot >= 0 else None


def compute_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal right singular vectors of a bidiagonal ``B``, one column per given eigenvalue of ``B'B``."""
    vectors = np.zeros((len(diagonal), len(eigenvalues)))
    rng = np.random.default_rng(0)

    def orthogonalise(vector: np.ndarray) -> np.ndarray:
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector -= vectors @ (vector @ vectors)
        return vector

    for i, eigenvalue in enumerate(eigenvalues.tolist()):
        factors = _TwistedFactors(diagonal, superdiagonal, eigenvalue)
        vector = orthogonalise(factors.solve(np.arange(len(diagonal)) == factors.twist))
        # Repeated eigenvalues yield the same twisted vector, so find the remaining vectors by inverse iteration.
        if np.linalg.norm(vector) < 0.5:
            factors = _TwistedFactors(
                diagonal, superdiagonal, eigenvalue * _CLUSTER_SHIFT_FACTOR
            )
            vector = rng.standard_normal(len(diagonal))
            for _ in range(_CLUSTER_SOLVES):
                vector = orthogonalise(factors.solve(vector))
        vectors[:, i] = vector / np.linalg.norm(vector)
    return vectors


class _TwistedFactors:
    """The twisted factorisation of ``B'B - shift * I`` for a bidiagonal ``B``, from both ends towards row ``twist``.

    The twist index is the row with the smallest absolute pivot, where the singular vector has its largest component.
    """

    def __init__(self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float):
        def clamp_pivot(pivot: float) -> float:
            return pivot if abs(pivot) > EPSILON * shift else EPSILON * shift

        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        forward_aux = [-shift]
        forward_pivots = []
        backward_aux = [q[-1] - shift]
        backward_pivots = []
        for q_i, e_i in zip(q, e):
            forward_pivots.append(clamp_pivot(q_i + forward_aux[-1]))
            forward_aux.append(forward_aux[-1] / forward_pivots[-1] * e_i - shift)
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            backward_pivots.append(clamp_pivot(e_i + backward_aux[-1]))
            backward_aux.append(backward_aux[-1] / backward_pivots[-1] * q_i - shift)

        twist_pivots = np.add(forward_aux, backward_aux[::-1]) + shift
        self.twist = int(np.abs(twist_pivots).argmin())
        outer_pivots = [
            *forward_pivots[: self.twist],
            *backward_pivots[::-1][self.twist :],
        ]
        self._pivots = np.insert(
            outer_pivots, self.twist, clamp_pivot(twist_pivots[self.twist])
        )
        multipliers = (diagonal[:-1] * superdiagonal / outer_pivots).tolist()
        self._steps = [(row, row + 1, multipliers[row]) for row in range(self.twist)]
        self._steps += [
            (row + 1, row, multipliers[row])
            for row in reversed(range(self.twist, len(e)))
        ]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the system by forward substitution towards the twist index, then back substitution away from it."""
        solution = rhs.astype(float)
        for outer, inner, multiplier in self._steps:
            solution[inner] -= multiplier * solution[outer]
        solution /= self._pivots
        for outer, inner, multiplier in reversed(self._steps):
            solution[outer] -= multiplier * solution[inner]
        return solution
