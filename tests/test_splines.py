"""Tests that the penalised spline matches a dense fit in a different basis at 60-digit precision."""

import math
import random
from decimal import Decimal, localcontext
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from starsift.operators.smoothing import ScatterData
from starsift.operators.splines import DEFAULT_PENALTIES, fit_spline, spline_trend
from starsift.plans.sizing import literal_table
from starsift.queries.rating_exploration import user_rating_spline
from tests.support import (
    assert_rows_equal,
    count_jobs,
    get_physical_plan,
    collect_rows,
    run_sql,
)


def power_basis(x, knots, second_derivative=False):
    """Evaluate the natural spline's truncated power basis, or its second derivative, at `x`."""

    def truncated_power_term(knot):
        offsets = [max(x - boundary, Decimal(0)) for boundary in (knot, knots[-1])]
        knot_term, last_term = (
            6 * offset if second_derivative else offset**3 for offset in offsets
        )
        return (knot_term - last_term) / (knots[-1] - knot)

    linear_terms = [Decimal(0)] * 2 if second_derivative else [Decimal(1), x]
    return np.array(
        [
            *linear_terms,
            *(
                truncated_power_term(knot) - truncated_power_term(knots[-2])
                for knot in knots[:-2]
            ),
        ]
    )


def invert_matrix(matrix):
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size, dtype=int).astype(object)])
    for row in range(size):
        pivot_row = augmented[row] / augmented[row, row]
        augmented -= np.outer(augmented[:, row], pivot_row)
        augmented[row] = pivot_row
    return augmented[:, size:]


def reference_spline(points, grid=None):
    """Compute expected curve rows from the full design matrix, using Simpson's rule for roughness."""
    distinct_xs = sorted({x for x, _ in points})
    n = len(points)
    grid = (
        np.linspace(distinct_xs[0], distinct_xs[-1], 80).tolist()
        if grid is None
        else grid
    )
    with localcontext(prec=60):
        knots = [
            Decimal(float(knot))
            for knot in np.quantile(distinct_xs, np.linspace(0, 1, 10))
        ]
        design = np.array([power_basis(Decimal(x), knots) for x, _ in points])
        ys, gram, roughness = (
            np.array([Decimal(y) for _, y in points]),
            design.T @ design,
            0,
        )
        for left, right in pairwise(knots):
            for x, weight in ((left, 1), ((left + right) / 2, 4), (right, 1)):
                curvature = power_basis(x, knots, second_derivative=True)
                roughness = (
                    roughness
                    + np.outer(curvature, curvature) * weight * (right - left) / 6
                )

        def fit_with_penalty(penalty):
            inverse = invert_matrix(gram + roughness * n * Decimal(penalty))
            coefficients = inverse @ (design.T @ ys)
            edf = np.trace(inverse @ gram)
            rss = sum((ys - design @ coefficients) ** 2)
            return (
                rss / (n - edf) ** 2,
                -penalty,
                edf,
                coefficients,
                inverse * (rss / (n - edf)),
            )

        _, negated_penalty, edf, coefficients, covariance = min(
            map(fit_with_penalty, DEFAULT_PENALTIES)
        )
        rows = []
        for point_no, x in enumerate(grid, 1):
            basis = power_basis(Decimal(x), knots)
            fitted, se = float(basis @ coefficients), math.sqrt(
                basis @ covariance @ basis
            )
            bounds = fitted - 1.959964 * se, fitted + 1.959964 * se
            rows.append(
                (point_no, x, fitted, se, *bounds, -negated_penalty, float(edf))
            )
    return rows


def make_points_df(spark, points):
    return literal_table(spark, points, "x double, y double")


def make_noisy_sine(xs, noise_std, seed=1):
    rng = random.Random(seed)
    return [(x, math.sin(2 * x) + rng.gauss(0, noise_std)) for x in xs]


DATASETS = {
    "a crowded value": make_noisy_sine([i / 40 for i in range(200)] + [2.5] * 100, 0.3),
    "just ten points": make_noisy_sine([i / 3 for i in range(10)], 0.2),
    "ten values": make_noisy_sine([i / 2 for i in range(10)] * 3, 0.2),
    "a far outlier": make_noisy_sine([i / 100 for i in range(300)] + [5000.0], 0.1),
    "close knots": make_noisy_sine([3 + i / 1e6 for i in range(60)], 1),
    "huge values": [
        (x, 4e12 + 1e7 * y) for x, y in make_noisy_sine([i / 20 for i in range(90)], 1)
    ],
}


@pytest.mark.parametrize("shape", DATASETS)
def test_curve_and_confidence_band_match_dense_fit(spark, shape):
    incomplete_rows = [(None, 1.0), (1.0, None), (math.nan, 1.0)]
    curve_df = spline_trend(
        make_points_df(spark, [*DATASETS[shape], *incomplete_rows]), "x", "y"
    )
    assert_rows_equal(curve_df, reference_spline(DATASETS[shape]), tolerance=1e-7)


def test_user_rating_spline(spark, data_dir):
    user_means_sql = "SELECT avg(rating), user_id FROM ratings WHERE rating IS NOT NULL GROUP BY user_id"
    expected = reference_spline(collect_rows(run_sql(data_dir, user_means_sql)))
    assert_rows_equal(user_rating_spline(spark, data_dir), expected, tolerance=1e-8)


def test_noise_increases_smoothing_and_confidence_band_covers_true_curve(spark):
    xs = [i / 400 for i in range(2000)]
    low_noise, high_noise = (
        collect_rows(
            spline_trend(
                make_points_df(spark, make_noisy_sine(xs, noise_std)), "x", "y"
            )
        )
        for noise_std in (0.3, 4)
    )
    assert (
        low_noise[0][6] < high_noise[0][6]
        and 10 > low_noise[0][7] > high_noise[0][7] > 2
    )
    covered = [
        lower < math.sin(2 * x) < upper
        for _, x, _, _, lower, upper, *_ in low_noise + high_noise
    ]
    assert np.mean(covered) > 0.85


@pytest.mark.parametrize("slope", [0, 0.7])
def test_tie_on_linear_data_selects_largest_penalty(spark, slope):
    points = [(i / 7, 0.1 + slope * i / 7) for i in range(50)] * 3
    curve_df = spline_trend(make_points_df(spark, points), "x", "y", points=8)
    expected = [(0.1 + slope * x, 0, 10) for x in range(8)]
    assert_rows_equal(curve_df.select("fitted", "se", "penalty"), expected)


@pytest.mark.parametrize("values", [0, 1, 9])
def test_too_few_distinct_values_return_grid_with_null_estimates(spark, values):
    curve_df = spline_trend(
        make_points_df(spark, [(x, x * x) for x in range(values)] * 5), "x", "y", 2
    )
    endpoints = (0, values - 1) if values else (None, None)
    assert_rows_equal(
        curve_df,
        [(point_no, x, *[None] * 6) for point_no, x in enumerate(endpoints, 1)],
    )
    assert {dtype for _, dtype in curve_df.dtypes[1:]} == {"double"}


def test_evaluate_extrapolates_linearly_without_shuffle_or_python_udf(spark):
    points = DATASETS["a crowded value"]
    grid = [-20.0, -1.0, 0.0, 2.5, 4.975, 30.0]
    spline = fit_spline(ScatterData.of(make_points_df(spark, points), "x", "y"))
    input_df = spark.range(7).select(get(lit(grid), col("id").cast("int")).alias("age"))
    predictions_df = spline.evaluate(input_df, "age")
    assert_rows_equal(
        predictions_df,
        [(None,) * 3, *(row[1:4] for row in reference_spline(points, grid))],
    )
    assert "Exchange" not in get_physical_plan(
        predictions_df
    ) and "Python" not in get_physical_plan(predictions_df)


def test_extra_penalties_add_no_jobs_and_scratch_dir_is_left_empty(spark, scratch_dir):
    points_df = make_points_df(spark, DATASETS["a crowded value"])
    spline_trend(points_df, "x", "y")
    assert not list(scratch_dir.iterdir())
    scatter = ScatterData.of(points_df, "x", "y")
    single_penalty_jobs = count_jobs(spark, lambda: fit_spline(scatter, penalties=[1]))
    assert count_jobs(spark, lambda: fit_spline(scatter)) == single_penalty_jobs
    with pytest.raises(ValueError, match="above 0"):
        fit_spline(scatter, penalties=[0])
