"""Tests that grouped splines match per-group dense fits without collecting a group into one task."""

import math
from collections import defaultdict

import numpy as np
import pytest

from starsift.operators.spline_groups import spline_trends_by_group
from starsift.plans.sizing import literal_table
from starsift.queries.rating_exploration import genre_rating_drift
from tests.support import assert_rows_equal, count_jobs, collect_rows, read_input_rows
from tests.test_splines import DATASETS, reference_spline

GROUPS = {
    **DATASETS,
    None: DATASETS["ten values"],
    "one point": [(3.0, 1.0)],
    "nine values": [(x, x * x) for x in range(9)] * 2,
}


def reference_curves(groups):
    for name, points in groups.items():
        distinct_xs = {x for x, _ in points}
        if len(distinct_xs) >= 10:
            yield from ((name, *row) for row in reference_spline(points))
        else:
            grid = enumerate(
                np.linspace(min(distinct_xs), max(distinct_xs), 80).tolist(), 1
            )
            yield from ((name, *grid_point, *[None] * 6) for grid_point in grid)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_each_group_matches_dense_fit(spark, request, all_plans, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    rows = [(name, *point) for name, points in GROUPS.items() for point in points]
    incomplete_rows = [
        ("nothing", None, 1.0),
        ("ten values", 1.0, None),
        (None, math.nan, 1.0),
    ]
    points_df = literal_table(
        spark, rows + incomplete_rows, "series string, y double, n double"
    )
    curves_df = spline_trends_by_group(points_df, "y", "n", "series")
    assert_rows_equal(curves_df, reference_curves(GROUPS), tolerance=1e-7)
    assert not any(
        operator in all_plans(curves_df)
        for operator in ("Window", "FlatMapGroups", "NestedLoop")
    )
    assert ("BroadcastExchange" in all_plans(curves_df)) == broadcasts


def test_many_groups_add_no_jobs_and_leave_one_scratch_table(spark, scratch_dir):
    def fit_groups(num_groups):
        columns = (
            f"id % {num_groups} AS slope",
            "id % 2 = 0 AS `is.even`",
            "id / 100 AS x",
        )
        linear_df = (
            spark.range(6000).selectExpr(*columns).selectExpr("*", "slope * x AS y")
        )
        return spline_trends_by_group(
            linear_df, "x", "y", ["slope", "is.even"], points=3
        )

    curve_rows = collect_rows(fit_groups(300))
    assert len(curve_rows) == 900 and len(list(scratch_dir.iterdir())) == 1
    assert_rows_equal(
        [row[:5] for row in curve_rows],
        [(*row[:4], row[0] * row[3]) for row in curve_rows],
    )
    assert count_jobs(spark, lambda: fit_groups(300)) <= count_jobs(
        spark, lambda: fit_groups(2)
    )


def test_genre_rating_drift(spark, tiny_dir):
    genres_by_movie = {
        movie_id: genres for movie_id, _, genres in read_input_rows(tiny_dir, "movies")
    }
    points_by_genre = defaultdict(list)
    for _, movie_id, rating, epoch_seconds in read_input_rows(tiny_dir, "ratings"):
        if rating is not None and epoch_seconds is not None:
            for genre in (
                [None]
                if genres_by_movie.get(movie_id) is None
                else genres_by_movie[movie_id].split("|")
            ):
                points_by_genre[genre].append(
                    (epoch_seconds // 86_400 / 365.2425 + 1970, rating)
                )
    assert_rows_equal(
        genre_rating_drift(spark, tiny_dir),
        reference_curves(points_by_genre),
        tolerance=1e-7,
    )
