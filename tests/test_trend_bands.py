"""Test quadratic LOESS confidence bands against a reference built from the dense smoother matrix."""

import math
import random
from decimal import Decimal, localcontext
from functools import cache

import numpy as np
import pytest

from starsift.functions.distributions import (
    normal_critical_value,
    student_t_critical_value,
)
from starsift.operators import trend_bands
from starsift.operators.smoothing import ScatterData, loess_trend
from starsift.operators.trend_bands import loess_trend_with_band
from starsift.plans.sizing import literal_table
from starsift.queries import rating_exploration
from tests.support import assert_rows_equal, collect_rows, run_sql


@cache
def smoother_weights(xs, at):
    """Return each point's weight in the local fit at `at`, or None if the fit is underdetermined.

    Solves the normal equations with 80-digit precision.
    """
    bandwidth = sorted(abs(x - at) for x in xs)[math.floor(0.75 * len(xs)) - 1]
    if len({x for x in xs if abs(x - at) < bandwidth}) < 3:
        return None
    with localcontext(prec=80):
        offsets = np.array([Decimal(x - at) / Decimal(bandwidth) for x in xs])
        weights = np.array([max(1 - abs(u) ** 3, Decimal(0)) ** 3 for u in offsets])
        s0, (s1, s2, s3, s4) = sum(weights), (
            weights @ offsets**power for power in range(1, 5)
        )
        c0 = s2 * s4 - s3 * s3
        c1 = s2 * s3 - s1 * s4
        c2 = s1 * s3 - s2 * s2
        row = (
            weights
            * (c0 + c1 * offsets + c2 * offsets**2)
            / (s0 * c0 + s1 * c1 + s2 * c2)
        )
    return row.astype(float)


def reference_band(points):
    xs, ys = zip(*points, strict=True)
    residual_maker = np.eye(len(xs)) - [smoother_weights(xs, x) for x in xs]
    m = residual_maker @ residual_maker.T
    sigma = math.sqrt(np.sum((residual_maker @ ys) ** 2) / np.trace(m))
    df = np.trace(m) ** 2 / np.trace(m @ m)
    for point, x in enumerate(np.linspace(min(xs), max(xs), 80).tolist(), 1):
        row = smoother_weights(xs, x)
        if row is None:
            yield point, x, None, None, df, None, None
        else:
            fitted = row @ ys
            se = sigma * np.linalg.norm(row)
            t = student_t_critical_value(0.95, df)
            yield point, x, fitted, se, df, fitted - t * se, fitted + t * se


def fit_band(spark, points, **options):
    return loess_trend_with_band(
        literal_table(spark, points, "x double, y double"), "x", "y", **options
    )


def make_noisy_cosine(xs):
    rng = random.Random(2)
    return [(x, math.cos(x / 20) + rng.gauss(0, 0.3)) for x in xs]


DATASETS = {
    "even": make_noisy_cosine(range(60)),
    "seven points": make_noisy_cosine([1, 2, 4, 7, 11, 16, 22]),
    "outliers and a crowded value": make_noisy_cosine(
        [*range(4, 100), *[50] * 50, 9, -7977, -978, 1571]
    ),
}


@pytest.mark.parametrize(
    ("df", "expected"),
    [(1, 12.706204736), (2, 4.302652730), (10, 2.228138852), (1000, 1.962339081)],
)
def test_student_t_critical_values_match_reference_table(df, expected):
    assert student_t_critical_value(0.95, df) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("df", [1.3, 4.5, 87.21, 99_999.0, 100_001.0, 1e7])
@pytest.mark.parametrize("level", [0.5, 0.95, 0.999])
def test_student_t_interval_coverage_matches_confidence_level(df, level):
    ts = np.sinh(
        np.linspace(0, math.asinh(student_t_critical_value(level, df)), 400_001)
    )
    norm_const = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(
        math.pi * df
    )
    density = norm_const * np.exp(-(df + 1) / 2 * np.log1p(ts**2 / df))
    assert 2 * np.trapezoid(density, ts) == pytest.approx(level, abs=1e-7)
    assert student_t_critical_value(level, df) > normal_critical_value(level)


@pytest.mark.parametrize("shape", DATASETS)
def test_band_matches_dense_matrix_reference(spark, shape):
    actual = fit_band(spark, [*DATASETS[shape], (None, 1), (1, None)])
    assert_rows_equal(actual, reference_band(DATASETS[shape]), tolerance=1e-7)


def test_small_blocks_match_reference_and_leave_no_scratch_files(
    spark, monkeypatch, scratch_dir
):
    monkeypatch.setattr(trend_bands, "_CHUNK_WEIGHTS", 300)
    points = DATASETS["outliers and a crowded value"]
    assert_rows_equal(
        fit_band(spark, points, block_rows=8), reference_band(points), tolerance=1e-7
    )
    assert not list(scratch_dir.iterdir())


def test_band_fitted_values_match_trend_with_custom_span(spark):
    table = literal_table(spark, DATASETS["even"], "x double, y double")
    actual = loess_trend_with_band(table, "x", "y", span=0.3, points=9).select(
        "point", "x", "fitted"
    )
    assert_rows_equal(
        actual, collect_rows(loess_trend(table, "x", "y", span=0.3, points=9))
    )


@pytest.mark.parametrize(
    ("xs", "has_fits"),
    [
        pytest.param([], False, id="no points"),
        pytest.param([5], False, id="one point"),
        pytest.param([5] * 9, False, id="one value"),
        pytest.param([1, 2, 4, 8, 16, 32], True, id="a curve through all points"),
        pytest.param([0] * 20 + [1, 2, 3, 4, 5, 6], True, id="a point without a fit"),
    ],
)
def test_band_is_null_when_residual_variance_is_undefined(spark, xs, has_fits):
    actual = fit_band(spark, make_noisy_cosine(xs))
    rows = collect_rows(actual)
    assert {row[3:] for row in rows} == {(None,) * 4} and len(rows) == 80
    assert any(row[2] is not None for row in rows) == has_fits
    assert {dtype for _, dtype in actual.dtypes[1:]} == {"double"}


def test_binning_preserves_totals_and_outlier_positions(spark):
    rng = random.Random(3)
    xs = [*(rng.uniform(0, 100) for _ in range(900)), *[50] * 450, -7977, 1571]
    points = [(x, 4e9 + y) for x, y in make_noisy_cosine(xs)]
    scatter = ScatterData.of(
        literal_table(spark, points, "x double, y double"), "x", "y"
    )
    binned = scatter.binned(40)
    ys = np.array(points)[:, 1]
    x, n, y, ss_within = np.array(sorted(collect_rows(binned.rows))).T
    assert 40 <= len(set(x)) == len(x) == binned.distinct <= 80
    assert (x[0], x[-1], n.sum()) == (-7977, 1571, len(points)) and np.diff(
        x[1:-1]
    ).max() < 6
    assert n @ x == pytest.approx(sum(xs))
    assert ss_within.sum() + n @ (y - ys.mean()) ** 2 == pytest.approx(
        ys.var() * len(ys), rel=1e-5
    )
    assert scatter.binned(scatter.distinct) is scatter


def test_finer_bins_converge_to_exact_band(spark):
    rng = random.Random(4)
    points = make_noisy_cosine([rng.gauss(50, 20) for _ in range(1500)])
    exact, coarse, fine = (
        np.array(collect_rows(fit_band(spark, points, bins=n))) for n in (1500, 32, 512)
    )
    coarse_error, fine_error = (
        np.abs((actual - exact)[:, [2, 3, 5, 6]] / exact[:, [3]]).max()
        for actual in (coarse, fine)
    )
    assert fine_error < 0.05 and fine_error < coarse_error / 4
    assert fine[0, 4] == pytest.approx(exact[0, 4], rel=1e-5)


def test_band_scales_to_over_a_million_distinct_values(spark):
    points_df = spark.range(1_200_000).selectExpr("id / 1e6 AS x", "id")
    points_df = points_df.selectExpr("x", "x * x + xxhash64(id) / pow(2, 63) AS y")
    curve = collect_rows(loess_trend_with_band(points_df, "x", "y", bins=200))
    assert all(abs(fitted - x * x) < 4 * se < 0.02 for _, x, fitted, se, *_ in curve)
    assert curve[0][4] == pytest.approx(1_200_000, abs=10)


def test_user_rating_band_fit_approximates_unbinned_trend(spark, small_dir):
    actual = np.array(
        collect_rows(rating_exploration.user_rating_confidence_band(spark, small_dir))
    )
    trend = sorted(
        collect_rows(run_sql(small_dir, rating_exploration.USER_RATING_TREND_SQL))
    )
    assert (np.abs(actual[:, :3] - trend) < 0.05 * actual[:, [3]]).all()


def test_movie_age_confidence_band(spark, tiny_dir):
    ages = collect_rows(run_sql(tiny_dir, rating_exploration.RATING_BY_MOVIE_AGE_SQL))
    expected = reference_band([(age, mean) for age, _, mean in ages if age is not None])
    assert_rows_equal(
        rating_exploration.movie_age_confidence_band(spark, tiny_dir), expected, 1e-7
    )
