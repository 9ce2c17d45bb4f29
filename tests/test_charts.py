"""Tests for histograms and LOESS trend curves."""

import random

import numpy as np
import pytest

from starsift.operators.histograms import histogram_by_bins, histogram_by_width
from starsift.operators.smoothing import loess_trend
from starsift.plans.sizing import literal_table
from starsift.queries import rating_exploration
from tests import brute_force
from tests.support import assert_rows_equal, collect_rows, run_sql


def values(spark, numbers):
    return literal_table(spark, [(number,) for number in numbers], "x double")


def fit_trend(spark, data, **options):
    return loess_trend(
        literal_table(spark, data, "x double, y double"), "x", "y", **options
    )


def expected_trend(points, grid_size=80):
    grid = np.linspace(min(points)[0], max(points)[0], grid_size).tolist()
    return [
        (n, x, brute_force.fit_local_quadratic(points, x))
        for n, x in enumerate(grid, 1)
    ]


def test_bins_are_right_closed_and_empty_bins_are_included(spark):
    histogram_df = histogram_by_width(values(spark, [1, 1.5, 2, 4, None]), "x")
    assert_rows_equal(
        histogram_df, [(1, 1.0, 2), (2, 2.0, 1), (3, 3.0, 0), (4, 4.0, 1)]
    )


def test_first_bin_includes_its_lower_edge(spark):
    histogram_df = histogram_by_bins(values(spark, [-0.3, -0.1, 0.1]), "x", bins=3)
    assert_rows_equal(histogram_df, [(-1, -0.2, 2), (0, 0.0, 1)])


def test_log_scale_histogram(spark):
    histogram_df = histogram_by_bins(
        values(spark, [1, 1, 3, 1000, 0]), "x", bins=4, log10=True
    )
    assert_rows_equal(
        histogram_df, [(0, 0.0, 3), (1, 1.0, 0), (2, 2.0, 0), (3, 3.0, 1)]
    )


def test_histograms_handle_constant_empty_and_null_input(spark):
    assert_rows_equal(
        histogram_by_bins(values(spark, [2.5] * 3), "x", bins=10), [(0, 2.5, 3)]
    )
    assert histogram_by_bins(values(spark, []), "x", bins=10).isEmpty()
    assert histogram_by_width(values(spark, [None]), "x").isEmpty()


def test_loess_reproduces_quadratic(spark):
    curve = collect_rows(fit_trend(spark, [(x, x * x) for x in range(1, 21)]))
    assert_rows_equal(
        curve, [(n, x, x * x) for n, x in enumerate(np.linspace(1, 20, 80), 1)]
    )


def test_loess_is_accurate_with_extreme_outliers_and_repeated_x_values(spark):
    rng = random.Random(2)
    xs = [*range(4, 100), *[50] * 50, -7977, -978, 1571]
    points = [(x, 3 + rng.random()) for x in xs]
    assert_rows_equal(
        fit_trend(spark, [*points, (None, 1), (1, None)]),
        expected_trend(points),
        tolerance=1e-8,
    )


@pytest.mark.parametrize(
    "points", [[], [(1, 1)], [(1, 1)] * 9, [(1, 1), (2, 2), (3, 0), (9, 1)]]
)
def test_loess_returns_nulls_with_too_few_distinct_values(spark, points):
    curve = collect_rows(fit_trend(spark, points, points=5))
    assert [fitted for *_, fitted in curve] == [None] * 5


def test_movie_age_trend(spark, data_dir):
    age_stats = collect_rows(
        run_sql(data_dir, rating_exploration.RATING_BY_MOVIE_AGE_SQL)
    )
    points = [(age, mean) for age, _, mean in age_stats if age is not None]
    assert_rows_equal(
        rating_exploration.movie_age_trend(spark, data_dir),
        expected_trend(points),
        1e-7,
    )


def test_user_rating_trend(spark, tiny_dir):
    user_means_sql = "SELECT avg(rating), user_id FROM ratings WHERE rating IS NOT NULL GROUP BY user_id"
    points = collect_rows(run_sql(tiny_dir, user_means_sql))
    assert_rows_equal(
        rating_exploration.user_rating_trend(spark, tiny_dir),
        expected_trend(points),
        1e-8,
    )
