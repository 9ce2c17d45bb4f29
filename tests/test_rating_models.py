"""Tests for bias models, penalty tuning, and downstream models."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starsift.plans.sizing import literal_table
from starsift.queries import rating_models
from starsift.ratings import bias, recommend, tuning
from starsift.ratings.bias import (
    MOVIE_KEYS,
    MOVIE_USER_KEYS,
    MOVIE_USER_YEAR_GENRE_KEYS,
    BiasModel,
)
from starsift.ratings.catalogue import Catalogue
from starsift.ratings.errors import rmse
from starsift.ratings.exploration import aggregate_movie_totals
from starsift.sources.store import VersionedStore
from starsift.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_input_rows,
)

SCHEMA = "user_id bigint, movie_id bigint, rating double"
TRAIN = [(1, 10, 5), (1, 20, 3), (2, 10, 4), (2, 30, 2), (3, 20, 1), (3, 30, None)]
TEST = [(1, 30, 3), (3, 10, 4)]


@pytest.fixture
def train(spark):
    return literal_table(spark, TRAIN, SCHEMA)


@pytest.fixture
def enriched(spark, awkward_dir):
    ratings_df = read_table(spark, awkward_dir, "ratings").dropna(subset="rating")
    return Catalogue.read(spark, awkward_dir).enrich(ratings_df)


def compute_rmse(pairs):
    return math.sqrt(
        np.mean([(label - prediction) ** 2 for label, prediction in pairs])
    )


@pytest.mark.parametrize(
    ("keys", "penalty", "expected"),
    [
        ((), 0, 0.707107),
        (MOVIE_KEYS, 0, 0.790569),
        (MOVIE_USER_KEYS, 0, 0.395285),
        (MOVIE_USER_KEYS, 1, 0.473039),
    ],
)
def test_rmse_matches_hand_computed_values(spark, train, keys, penalty, expected):
    predictions_df = bias.fit_bias_model(train, keys, penalty).predict(
        literal_table(spark, TEST, SCHEMA)
    )
    assert_rows_equal(rmse(predictions_df), [(2, 0, expected)], tolerance=1e-6)


def test_effects_match_hand_computed_values(train):
    model = bias.fit_bias_model(train, MOVIE_USER_KEYS, penalty=1)
    assert model.mu == 3
    assert_rows_equal(
        model.effects["movie_id"], [(10, 2, 1.0), (20, 2, -2 / 3), (30, 1, -1 / 2)]
    )
    assert_rows_equal(
        model.effects["user_id"], [(1, 2, 5 / 9), (2, 2, -1 / 6), (3, 1, -2 / 3)]
    )


def test_cold_start_policies_account_for_unseen_user(spark, train):
    model = bias.fit_bias_model(train, MOVIE_USER_KEYS, penalty=0)
    test_df = literal_table(spark, [*TEST, (9, 10, 4)], SCHEMA)
    known_pairs = [(3, 2.75), (4, 3.5)]
    zero_filled_pairs = [(3, 2.75), (4, 3.5), (4, 4.5)]
    assert_rows_equal(rmse(model.predict(test_df)), [(3, 1, None)])
    assert_rows_equal(
        rmse(model.predict(test_df, cold_start="zero")),
        [(3, 0, compute_rmse(zero_filled_pairs))],
    )
    assert_rows_equal(
        bias.compare_cold_start_policies(model, test_df),
        [
            ("strict", 3, 1, None),
            ("known", 2, 1, compute_rmse(known_pairs)),
            ("zero", 3, 1, compute_rmse(zero_filled_pairs)),
        ],
    )


def test_movies_with_equal_means_share_histogram_bin(spark):
    rows = [
        (1, movie_id, rating)
        for movie_id in range(1, 6)
        for rating in [1, 4, 5] * movie_id
    ]
    totals_df = aggregate_movie_totals(literal_table(spark, rows, SCHEMA))
    assert_rows_equal(
        bias.build_movie_effect_histogram(totals_df, bias.mean_from_totals(totals_df)),
        [(0, 0.0, 5)],
    )


def test_save_and_load_preserves_predictions(spark, enriched, tmp_path):
    model = bias.fit_bias_model(enriched, MOVIE_USER_YEAR_GENRE_KEYS)
    with VersionedStore(spark, str(tmp_path)).commit() as version:
        model.save(version)
    loaded_model = BiasModel.load(VersionedStore(spark, str(tmp_path)).latest())
    assert_rows_equal(
        loaded_model.predict(enriched), collect_rows(model.predict(enriched))
    )


@pytest.mark.parametrize(
    "keys", [MOVIE_USER_YEAR_GENRE_KEYS, ("genres", "user_id", "movie_id")]
)
def test_penalty_sweep_matches_individual_fits(enriched, keys):
    test_df = enriched.filter("user_id > 20")
    penalties = [0.0, 0.75, 10.0]
    sweep_df = tuning.sweep_penalties(enriched, test_df, keys, penalties)
    expected = [
        (
            penalty,
            rmse(bias.fit_bias_model(enriched, keys, penalty).predict(test_df)).first()[
                "rmse"
            ],
        )
        for penalty in penalties
    ]
    assert_rows_equal(sweep_df.drop("is_best"), expected, tolerance=1e-12)
    assert tuning.get_best_penalty(sweep_df) == min(expected, key=lambda row: row[1])[0]


def test_join_count_is_independent_of_grid_size(train):
    plans = [
        get_physical_plan(tuning.sweep_penalties(train, train, MOVIE_USER_KEYS, grid))
        for grid in ([1.0, 2.0], tuning.PENALTY_GRID)
    ]
    assert plans[0].count("Join") == plans[1].count("Join")


def test_tied_or_null_rmse_selects_smallest_penalty(spark, train):
    constant_df = literal_table(spark, [(1, 1, 3), (2, 2, 3)], SCHEMA)
    grid = [2.0, 0.5]
    tied_df = tuning.sweep_penalties(constant_df, constant_df, MOVIE_USER_KEYS, grid)
    assert_rows_equal(tied_df, [(0.5, 0.0, True), (2.0, 0.0, False)])
    for test_df in (train.limit(0), constant_df):
        sweep_df = tuning.sweep_penalties(train, test_df, MOVIE_USER_KEYS, grid)
        assert_rows_equal(sweep_df, [(0.5, None, True), (2.0, None, False)])


def assert_converged(effects, ratings, penalty=2):
    ratings = [row[:3] for row in ratings if row[2] is not None]
    mu = np.mean([rating for *_, rating in ratings])
    effect_by_key = {(side, key): effect for side, key, _, effect in effects}
    residuals = defaultdict(list)
    for user_id, movie_id, rating in ratings:
        residuals["movie", movie_id].append(
            rating - mu - effect_by_key["user", user_id]
        )
        residuals["user", user_id].append(
            rating - mu - effect_by_key["movie", movie_id]
        )
    refitted_effects = [
        (*key, len(values), sum(values) / (len(values) + penalty))
        for key, values in residuals.items()
    ]
    assert_rows_equal(effects, refitted_effects, tolerance=1e-4)


def test_converged_effects_satisfy_normal_equations(spark, data_dir):
    effects = collect_rows(rating_models.converged_effects(spark, data_dir))
    assert_converged(effects, read_input_rows(data_dir, "ratings"))


def test_latent_factors_outperform_bias_model_on_holdout(spark, small_dir):
    predictions = collect_rows(
        rating_models.latent_factor_predictions(spark, small_dir)
    )
    baseline_rmse = compute_rmse((row[2], row[4]) for row in predictions)
    assert compute_rmse((row[2], row[5]) for row in predictions) < 0.98 * baseline_rmse


@pytest.mark.parametrize("page_size", [1, 7, recommend.PAGE_SIZE])
def test_recommendations_match_brute_force(spark, page_size):
    rng = random.Random(7)
    ratings = [
        (100 + n % 9, movie_id, 5 - movie_id // 10)
        for movie_id in range(45)
        for n in range(9)
    ]
    ratings += [(1, movie_id, 3) for movie_id in range(33)]
    ratings += [(2, movie_id, 3) for movie_id in range(3, 45)] * 2
    ratings += [(3 + rng.randrange(20), rng.randrange(45), 3) for _ in range(200)]
    ratings_df = literal_table(spark, [*ratings, (1, 40, None)], SCHEMA)
    model = bias.fit_bias_model(ratings_df)

    ranked_movies = sorted(
        collect_rows(model.effects["movie_id"]),
        key=lambda row: (-round(row[2], 9), row[0]),
    )
    rated_pairs = {(user_id, movie_id) for user_id, movie_id, _ in ratings}
    expected = []
    for user_id, _, user_effect in collect_rows(model.effects["user_id"]):
        unseen_movies = [
            row for row in ranked_movies if (user_id, row[0]) not in rated_pairs
        ]
        for rank, (movie_id, _, movie_effect) in enumerate(unseen_movies[:10], 1):
            expected.append(
                (user_id, rank, movie_id, model.mu + movie_effect + user_effect)
            )
    assert_rows_equal(
        recommend.recommend_unseen(model, ratings_df, 10, page_size), expected
    )
