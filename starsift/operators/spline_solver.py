"""Solve a penalised spline from per-interval sums, by generalised cross-validation (GCV).

The cost depends only on the number of knots, not on the number of data points.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Cross-products summed per interval: terms 0 to 3 are the basis functions, and 4 is the response.
TERM_PAIRS = tuple(combinations_with_replacement(range(5), 2))
_ROUNDING_TOLERANCE = 16 * sys.float_info.epsilon
# The interval index, its sums in TERM_PAIRS order, and the sum of squared deviations within each x.
IntervalSums = tuple[int, Sequence[float], float]


class PenaltyScore(NamedTuple):
    """The effective degrees of freedom, residual sum of squares and GCV score for one penalty."""

    penalty: float
    edf: float
    rss: float
    gcv: float


class LinearTrend(NamedTuple):
    """The linear trend subtracted from ``y`` before aggregating; ``largest`` is ``max(abs(y))``.

    Linear terms are not penalised, so detrending affects only the rounding error.
    """

    center: float
    level: float
    slope: float
    largest: float


@dataclass(frozen=True)
class SplineFit:
    """A fitted spline: its ``values`` at the ``knots``, all penalty ``scores`` and the ``best`` one.

    ``noise @ noise.T`` is the Bayesian posterior covariance of the values.
    """

    knots: np.ndarray
    values: np.ndarray
    noise: np.ndarray
    best: PenaltyScore
    scores: Sequence[PenaltyScore]

    def at(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fitted values and standard errors for a small array of ``x`` values."""
        interval = np.searchsorted(self.knots[1:-1], x, side="right")
        fraction = (x - self.knots[interval]) / np.diff(self.knots)[interval]
        linear_terms = np.column_stack([1 - fraction, fraction])
        local_basis = np.hstack(
            [linear_terms, np.maximum(linear_terms, 0) ** 3 - linear_terms]
        )
        basis = np.einsum(
            "pb,pbk->pk", local_basis, interval_basis_maps(self.knots)[interval]
        )
        return basis @ self.values, np.linalg.norm(basis @ self.noise, axis=1)


def solve_spline(
    knots: np.ndarray,
    intervals: Iterable[IntervalSums],
    num_points: int,
    trend: LinearTrend,
    penalties: Sequence[float],
) -> SplineFit:
    """Return the fit with the lowest GCV score, breaking ties by the largest penalty."""
    gram, moments, sum_squares = _normal_equations(knots, intervals)
    num_knots = len(knots)
    if sum_squares <= num_points * (_ROUNDING_TOLERANCE * trend.largest) ** 2:
        moments, sum_squares = np.zeros(num_knots), 0.0

    basis, eigenvalues = _demmler_reinsch_basis(gram, knots)
    coefs = basis.T @ moments
    ols_rss = sum_squares - coefs @ coefs
    ols_rss *= (
        num_points > num_knots
        and ols_rss > num_knots * _ROUNDING_TOLERANCE * sum_squares
    )

    def scale_eigenvalues(penalty: float) -> np.ndarray:
        return num_points * penalty * eigenvalues

    def score_penalty(penalty: float) -> PenaltyScore:
        residual_factors = scale_eigenvalues(penalty) / (1 + scale_eigenvalues(penalty))
        rss = float(ols_rss + np.sum((residual_factors * coefs) ** 2))
        gcv = (
            num_points
            * rss
            / float(num_points - num_knots + residual_factors.sum()) ** 2
        )
        return PenaltyScore(
            float(penalty), float(num_knots - residual_factors.sum()), rss, gcv
        )

    scores = [score_penalty(penalty) for penalty in penalties]
    best = min(scores, key=lambda score: (score.gcv, -score.penalty))
    shrinkage = 1 / (1 + scale_eigenvalues(best.penalty))
    values = (
        trend.level + trend.slope * (knots - trend.center) + basis @ (shrinkage * coefs)
    )
    # Equivalent to RSS / (num_points - edf), but numerically stable when edf is near num_points.
    variance = (best.rss * best.gcv / num_points) ** 0.5
    return SplineFit(knots, values, basis * np.sqrt(variance * shrinkage), best, scores)


def interval_basis_maps(knots: np.ndarray) -> np.ndarray:
    """Return one matrix per interval that maps all knot values to its local basis coefficients."""
    q_matrix, r_matrix = _penalty_matrices(knots)
    second_derivs = np.pad(np.linalg.solve(r_matrix, q_matrix), [(1, 1), (0, 0)])
    identity = np.eye(len(knots))
    scale = np.diff(knots)[:, None] ** 2 / 6
    return np.stack(
        [
            identity[:-1],
            identity[1:],
            scale * second_derivs[:-1],
            scale * second_derivs[1:],
        ],
        axis=1,
    )


def _normal_equations(
    knots: np.ndarray, intervals: Iterable[IntervalSums]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return ``B'B``, ``B'y`` and ``y'y``, where ``B`` is the design matrix for the knot values."""
    basis_maps = interval_basis_maps(knots)
    upper_indices = tuple(zip(*TERM_PAIRS, strict=True))
    gram = np.zeros((len(knots), len(knots)))
    moments = np.zeros(len(knots))
    sum_squares = 0.0
    for interval, sums, within_ss in sorted(intervals):
        cross_products = np.zeros(np.max(TERM_PAIRS, axis=0) + 1)
        cross_products[upper_indices] = cross_products.T[upper_indices] = sums
        gram += basis_maps[interval].T @ cross_products[:-1, :-1] @ basis_maps[interval]
        moments += basis_maps[interval].T @ cross_products[:-1, -1]
        sum_squares += cross_products[-1, -1] + within_ss
    return gram, moments, sum_squares


def _demmler_reinsch_basis(
    gram: np.ndarray, knots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Demmler-Reinsch basis and the eigenvalue (roughness) of each basis function.

    The basis is orthonormal over the data and diagonalises the penalty, which then just shrinks
    each coefficient (Demmler and Reinsch, 1975). The last two functions are linear, so their
    eigenvalues are exactly 0 regardless of how close the knots are.
    """
    q_matrix, r_matrix = _penalty_matrices(knots)
    whitening = np.linalg.inv(np.linalg.cholesky(gram)).T
    penalty_root = np.linalg.solve(np.linalg.cholesky(r_matrix), q_matrix)
    _, singular_values, vt = np.linalg.svd(penalty_root @ whitening)
    return whitening @ vt.T, np.append(singular_values**2, [0, 0])


def _penalty_matrices(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``Q`` and ``R`` such that ``Q @ values = R @ second derivatives`` at interior knots."""
    widths = np.diff(knots)
    slopes = np.diff(np.eye(len(knots)), axis=0) / widths[:, None]
    off_diag = np.diag(widths[1:-1], 1) / 6
    return (
        np.diff(slopes, axis=0),
        np.diag(widths[:-1] + widths[1:]) / 3 + off_diag + off_diag.T,
    )
