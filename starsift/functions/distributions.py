"""Critical values for confidence intervals."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

# Gauss-Legendre quadrature nodes and weights on [-1, 1].
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)
# At or above this many degrees of freedom, a two-term expansion is accurate to rounding error.
_NORMAL_APPROX_MIN_DF = 1e5


def normal_critical_value(level: float) -> float:
    """Return the two-sided standard normal critical value for confidence ``level``."""
    if not 0 < level < 1:
        raise ValueError("the confidence level must lie between 0 and 1")
    return NormalDist().inv_cdf((1 + level) / 2)


def student_t_critical_value(level: float, df: float) -> float:
    """Return the two-sided Student's t critical value for any real ``df`` of at least 1.

    Substituting ``angle = atan(t / sqrt(df))`` turns the density into a power of the cosine. Its
    integral is concave, so Newton's method converges from below without overshooting.
    """
    z = normal_critical_value(level)
    if df >= _NORMAL_APPROX_MIN_DF:
        return z + (z**3 + z) / (4 * df) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * df**2)
    total_area = (
        math.sqrt(math.pi)
        / 2
        * math.exp(math.lgamma(df / 2) - math.lgamma((df + 1) / 2))
    )
    angle, step = 0.0, math.inf
    while step > 1e-13 * angle:
        area = angle / 2 * _WEIGHTS @ np.cos(angle / 2 * (1 + _NODES)) ** (df - 1)
        step = (level * total_area - area) / math.cos(angle) ** (df - 1)
        angle += step
    return math.sqrt(df) * math.tan(angle)
