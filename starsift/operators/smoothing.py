"""Trend curves fitted to all data points by local quadratic regression (LOESS; Cleveland, 1979)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, floor, lit, posexplode

from starsift.functions.vectors import double_literal, array_from_exprs
from starsift.operators.quantiles import values_at_positions
from starsift.operators.ranking import add_row_number_distributed
from starsift.plans.scratch import materialize
from starsift.plans.sizing import literal_table

# Aggregates that combine all points with the same x into one ScatterData row.
POINT_AGGREGATES = ("count(*) AS n", "avg(y) AS y", "var_pop(y) * count(*) AS scatter")


@dataclass(frozen=True)
class ScatterData:
    """``count`` data points, aggregated to one row for each of the ``distinct`` values of ``x``.

    Each row holds the number of points ``n``, their mean ``y``, and ``scatter``, the sum of squared
    deviations from that mean. These are sufficient statistics for any least-squares fit.
    """

    rows: DataFrame
    count: int
    distinct: int
    low: float | None
    high: float | None

    @classmethod
    def of(cls, df: DataFrame, x: str, y: str) -> ScatterData:
        """Aggregate the rows of ``df``, ignoring those where ``x`` or ``y`` is missing."""
        points_df = df.selectExpr(f"double(`{x}`) AS x", f"double(`{y}`) AS y").dropna()
        agg_df = materialize(points_df.groupBy("x").agg(*map(expr, POINT_AGGREGATES)))
        stats = agg_df.selectExpr(
            "zeroifnull(sum(n))", "count(*)", "min(x)", "max(x)"
        ).first()
        return cls(agg_df, *stats)

    def binned(self, bins: int) -> ScatterData:
        """Replace each point's ``x`` with the mean ``x`` of its bin (Fan and Marron, 1994).

        A bin covers at most ``1 / bins`` of the range and roughly that fraction of the distinct
        values, so neither outliers nor dense clusters widen it. At most ``2 * bins`` values remain.
        Data with no more than ``bins`` distinct values is returned unchanged.
        """
        if bins < 1:
            raise ValueError("there must be at least one bin")
        if self.distinct <= bins:
            return self
        rank_bin = expr(f"(rank - 1) * {bins} div {self.distinct}")
        range_bin = floor((col("x") - self.low) / (self.high - self.low) * bins)
        # Centre y before squaring to avoid catastrophic cancellation when y is large.
        mean_y = double_literal(self.rows.selectExpr("sum(n * y) / sum(n)").first()[0])
        total, sum_squares = (
            f"sum(n * pow(y - {mean_y}, {power}))" for power in (1, 2)
        )
        agg_exprs = (
            "greatest(min(x), least(max(x), sum(n * x) / sum(n))) AS x",
            "sum(n) AS n",
            "sum(n * y) / sum(n) AS y",
            f"sum(scatter) + greatest({sum_squares} - pow({total}, 2) / sum(n), 0) AS scatter",
        )
        grouped = add_row_number_distributed(self.rows, ["x"], "rank").groupBy(
            rank_bin, range_bin
        )
        binned_df = materialize(
            grouped.agg(*map(expr, agg_exprs)).select(self.rows.columns)
        )
        return replace(self, rows=binned_df, distinct=binned_df.count())

    def grid(self, points: int) -> list[float | None]:
        """Return evenly spaced values over the range of ``x``, all ``None`` if there is no data."""
        return (
            np.linspace(self.low, self.high, points).tolist()
            if self.count
            else [None] * points
        )

    def grid_table(self, points: int) -> DataFrame:
        """Return the grid as a DataFrame of ``x`` values with a 1-based ``point`` index."""
        grid_rows = enumerate(self.grid(points), 1)
        return literal_table(self.rows.sparkSession, grid_rows, "point int, x double")

    def neighbours(self, span: float) -> int:
        """Return the number of points in the fraction ``span`` of the data, rounded down."""
        if not 0 < span <= 1:
            raise ValueError("span must be above 0 and at most 1")
        return math.floor(span * self.count)


def confidence_bounds(critical_value: float | None) -> list[Column]:
    """Return the ``lower`` and ``upper`` columns, computed as ``fitted ± critical_value * se``."""
    fitted = col("fitted")
    margin = col("se") * lit(critical_value)
    return [(fitted - margin).alias("lower"), (fitted + margin).alias("upper")]


def loess_trend(
    df: DataFrame, x: str, y: str, span: float = 0.75, points: int = 80
) -> DataFrame:
    """Fit a LOESS curve of ``y`` on ``x``, returning ``point``, ``x`` and ``fitted`` on an even grid.

    At each grid point, a quadratic is fitted to the nearest ``span`` fraction of the data using
    tricube distance weights. ``fitted`` is null where fewer than three distinct ``x`` have nonzero
    weight. Rows are pre-aggregated by ``x``, so duplicate values add no cost.
    """
    scatter = ScatterData.of(df, x, y)
    points_df = scatter.rows
    grid = scatter.grid(points)
    num_neighbours = scatter.neighbours(span)
    curve_df = literal_table(df.sparkSession, enumerate(grid), "series int, x double")
    if num_neighbours == 0:
        curve_df = curve_df.withColumn("fitted", lit(None).cast("double"))
    else:
        curve_df = curve_df.join(
            _fit_quadratics(_add_tricube_weights(points_df, grid, num_neighbours)),
            "series",
            "left",
        )
    return curve_df.selectExpr("series + 1 AS point", "x", "fitted")


def _add_tricube_weights(
    df: DataFrame, grid: Sequence[float], num_neighbours: int
) -> DataFrame:
    """Return each grid point's neighbours: ``y``, offset ``u`` in bandwidths, and weight ``w``."""
    exploded_df = df.select(
        "*",
        posexplode(array_from_exprs(map(double_literal, grid))).alias(
            "series", "origin"
        ),
    )
    distances_df = exploded_df.selectExpr("series", "abs(x - origin) AS value", "n")
    kth_distances = values_at_positions(distances_df, lambda _: [num_neighbours - 1])
    bandwidths = array_from_exprs(
        double_literal(kth_distances[series][0]) for series in range(len(grid))
    )
    return (
        exploded_df.withColumn("bandwidth", bandwidths[col("series")])
        .filter("abs(x - origin) < bandwidth")
        .selectExpr("series", "y", "n", "try_divide(x - origin, bandwidth) AS u")
        .selectExpr("series", "y", "u", "n * pow(1 - abs(u * u * u), 3) AS w")
    )


def _fit_quadratics(weighted_df: DataFrame) -> DataFrame:
    """Fit a weighted least-squares quadratic to each series and evaluate it at ``u = 0``.

    The raw normal equations are ill-conditioned when the data cluster far from the grid point, as
    happens near an outlier. The fit therefore uses orthogonal polynomials, one degree per
    aggregation. Each aggregation yields one row per grid point, which bounds the broadcast size.
    """

    def agg_by_series(df: DataFrame, *expressions: str) -> DataFrame:
        return df.groupBy("series").agg(*map(expr, expressions))

    means_df = agg_by_series(
        weighted_df,
        "try_divide(sum(w * u), sum(w)) AS center",
        "try_divide(sum(w * y), sum(w)) AS level",
    )
    centered_df = weighted_df.join(broadcast(means_df), "series").selectExpr(
        "*", "u - center AS p1", "y - level AS r1"
    )
    linear_df = agg_by_series(
        centered_df,
        "try_divide(sum(w * p1 * r1), sum(w * p1 * p1)) AS slope",
        "try_divide(sum(w * p1 * p1 * p1), sum(w * p1 * p1)) AS skew",
        "try_divide(sum(w * p1 * p1), sum(w)) AS spread",
    )
    detrended_df = centered_df.join(broadcast(linear_df), "series").selectExpr(
        "series",
        "w",
        "(p1 - skew) * p1 - spread AS p2",
        "r1 - slope * p1 AS r2",
        "level - slope * center AS line_at_origin",
        "(center + skew) * center - spread AS p2_at_origin",
    )
    curvature = "try_divide(sum(w * p2 * r2), sum(w * p2 * p2))"
    fitted = f"max(line_at_origin) + {curvature} * max(p2_at_origin)"
    return agg_by_series(detrended_df, f"if(count(*) >= 3, {fitted}, NULL) AS fitted")
