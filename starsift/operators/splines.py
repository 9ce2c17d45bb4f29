"""Penalised cubic regression splines with automatic smoothness selection (Wood, 2017).

A natural cubic spline is determined by its values at the knots. Between two knots it is a linear
combination of four basis functions, so a single aggregation reduces the normal equations for any
number of points to fifteen sums per interval. Every penalty is then scored from those sums,
without rescanning the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sqrt

from starsift.functions.distributions import normal_critical_value
from starsift.functions.vectors import double_literal, array_from_exprs
from starsift.operators.quantiles import column_quantiles
from starsift.operators.smoothing import ScatterData, confidence_bounds
from starsift.operators.spline_solver import (
    TERM_PAIRS,
    LinearTrend,
    SplineFit,
    interval_basis_maps,
    solve_spline,
)
from starsift.plans.scratch import temporary_tables

DEFAULT_NUM_KNOTS = 10
# Candidate penalties: a log-spaced grid from 1e-8 to 10 in half-decade steps.
DEFAULT_PENALTIES = tuple(10 ** (step / 2) for step in range(-16, 3))
# Round the critical value to the precision of published statistical tables, e.g. 1.959964.
_WIDTH_DECIMALS = 6
# Aggregates that compute the fields of a LinearTrend.
LINEAR_TREND_AGGREGATES = (
    "avg(x) AS center",
    "avg(y) AS level",
    "regr_slope(y, x) AS slope",
    "max(abs(y)) AS largest",
)


class Spline(SplineFit):
    """A fitted spline that can be evaluated on a DataFrame."""

    def evaluate(self, df: DataFrame, x: str) -> DataFrame:
        """Add the prediction ``fitted`` and its standard error ``se`` to a DataFrame of any size.

        Extrapolation beyond the boundary knots is linear. A null ``x`` yields nulls.
        """
        x_sql = f"double(`{x}`)"
        basis_maps = interval_basis_maps(self.knots)
        interval = _interval_index_sql(
            x_sql, _double_array_sql(self.knots), len(self.knots)
        )
        basis_terms = _basis_terms_sql(x_sql, _double_array_sql(self.knots), interval)

        def weighted_sum_sql(weights: np.ndarray) -> str:
            pairs = zip(weights.T, basis_terms, strict=True)
            return " + ".join(
                f"{_double_array_sql(coefs)}[{interval}] * {term}"
                for coefs, term in pairs
            )

        # Factor each interval's coefficient covariance into four independent error components.
        cov_factors = np.linalg.qr((basis_maps @ self.noise).mT, mode="r").swapaxes(
            0, 1
        )
        variance = " + ".join(
            f"pow({weighted_sum_sql(factor)}, 2)" for factor in cov_factors
        )
        fitted = expr(weighted_sum_sql(basis_maps @ self.values))
        return df.withColumns({"fitted": fitted, "se": sqrt(expr(variance))})


@temporary_tables()
def spline_trend(
    df: DataFrame,
    x: str,
    y: str,
    points: int = 80,
    level: float = 0.95,
    knots: int = DEFAULT_NUM_KNOTS,
) -> DataFrame:
    """Fit a spline of ``y`` on ``x`` and evaluate it, with a confidence band, on an even grid.

    Returns ``point``, ``x``, ``fitted``, ``se``, ``lower``, ``upper``, and the selected ``penalty``
    with its ``edf``. If there are fewer distinct ``x`` than knots, all columns except the first two
    are null. Rows missing ``x`` or ``y`` are ignored.
    """
    scatter = ScatterData.of(df, x, y)
    spline = fit_spline(scatter, knots)
    curve_df = scatter.grid_table(points)
    if spline:
        penalty_cols = {
            "penalty": lit(spline.best.penalty),
            "edf": lit(spline.best.edf),
        }
        curve_df = spline.evaluate(curve_df, "x").withColumns(penalty_cols)
    else:
        null_col = lit(None).cast("double")
        curve_df = curve_df.withColumns(
            dict.fromkeys(["fitted", "se", "penalty", "edf"], null_col)
        )
    return curve_df.select(curve_columns(level))


def fit_spline(
    scatter: ScatterData,
    knots: int = DEFAULT_NUM_KNOTS,
    penalties: Sequence[float] = DEFAULT_PENALTIES,
) -> Spline | None:
    """Fit the natural cubic spline that minimises ``RSS + num_points * penalty * roughness``.

    Knots are evenly spaced quantiles of the distinct ``x``, and roughness is the integral of the
    squared second derivative. The penalty with the lowest generalised cross-validation score is
    selected, with ties going to the largest. Returns ``None`` if there are fewer distinct ``x``
    than knots.
    """
    validate_spline_params(knots, penalties)
    if scatter.distinct < knots:
        return None
    knot_positions = np.array(
        column_quantiles(scatter.rows, "x", np.linspace(0, 1, knots).tolist())
    )
    trend = LinearTrend(*scatter.rows.selectExpr(*LINEAR_TREND_AGGREGATES).first())
    trend_exprs = (
        f"{double_literal(value)} AS {name}" for name, value in trend._asdict().items()
    )
    sums_df = aggregate_interval_sums(
        scatter.rows.selectExpr(
            "*", *trend_exprs, f"{_double_array_sql(knot_positions)} AS knots"
        ),
        knots,
    )
    return Spline(
        **vars(
            solve_spline(
                knot_positions, sums_df.collect(), scatter.count, trend, penalties
            )
        )
    )


def validate_spline_params(knots: int, penalties: Sequence[float]) -> None:
    """Raise ``ValueError`` if the number of knots or the penalties are invalid."""
    if knots < 4 or not penalties or min(penalties) <= 0:
        raise ValueError("a spline needs at least four knots, and penalties above 0")


def curve_columns(level: float) -> list[Column | str]:
    """Return a curve's output columns, including the confidence bounds at the given ``level``."""
    bounds = confidence_bounds(round(normal_critical_value(level), _WIDTH_DECIMALS))
    return ["point", "x", "fitted", "se", *bounds, "penalty", "edf"]


def aggregate_interval_sums(df: DataFrame, knots: int, *by: str) -> DataFrame:
    """Compute the sufficient statistics ``sums`` and ``scatter`` per ``by`` group and ``interval``.

    ``df`` holds :class:`ScatterData` rows, plus ``knots`` and the :class:`LinearTrend` fields.
    """
    terms = [
        *_basis_terms_sql("x", "knots", "`interval`"),
        "y - level - slope * (x - center)",
    ]
    sums = array_from_exprs(f"sum(n * t{i} * t{j})" for i, j in TERM_PAIRS)
    return (
        df.withColumn("interval", expr(_interval_index_sql("x", "knots", knots)))
        .withColumns({f"t{i}": expr(term) for i, term in enumerate(terms)})
        .groupBy(*by, "interval")
        .agg(sums.alias("sums"), F.sum("scatter").alias("scatter"))
    )


def _interval_index_sql(x: str, knots: str, num_knots: int) -> str:
    """Build SQL for the index of the interval containing ``x``, or the nearest if out of range."""
    return "({})".format(
        " + ".join(f"int({x} >= {knots}[{i}])" for i in range(1, num_knots - 1))
    )


def _basis_terms_sql(x: str, knots: str, interval: str) -> list[str]:
    """Build SQL for an interval's two linear and two cubic basis functions, evaluated at ``x``."""
    start = f"{knots}[{interval}]"
    stop = f"{knots}[{interval} + 1]"
    fraction = f"(({x} - {start}) / ({stop} - {start}))"
    linear_terms = [f"(1 - {fraction})", fraction]
    return [
        *linear_terms,
        *(f"(pow(greatest({term}, 0), 3) - {term})" for term in linear_terms),
    ]


def _double_array_sql(values: np.ndarray) -> str:
    return f"array({', '.join(map(double_literal, values))})"
