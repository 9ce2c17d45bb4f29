"""Tests for movie similarity and offline evaluation of top-N recommendations."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from starsift.plans.sizing import literal_table
from starsift.ratings import neighbours
from starsift.ratings.evaluation import evaluate_rankings
from starsift.ratings.neighbours import movie_similarities, nearest_movies
from starsift.ratings.recommend import rank_movies_by_popularity
from tests.support import assert_rows_equal

RESIDUALS_SCHEMA = "user_id bigint, movie_id bigint, residual double"
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


def make_skewed_residuals():
    """Generate residuals with six heavy users, a movie rated by all users, and a near-zero-norm movie."""
    rng = random.Random(3)
    rating_counts = [55] * 6 + [rng.randrange(1, 9) for _ in range(150)]
    pairs = [
        (user_id, movie_id)
        for user_id, n in enumerate(rating_counts)
        for movie_id in rng.sample(range(60), n)
    ]
    pairs += [(user_id, 1 << 40) for user_id in range(len(rating_counts))]
    return [(*pair, rng.gauss(0, 1)) for pair in pairs] + [
        (user_id, -1, 1e-12) for user_id in range(20)
    ]


def brute_force_pairs(residuals, min_common):
    vectors = defaultdict(dict)
    for user_id, movie_id, residual in residuals:
        vectors[movie_id][user_id] = residual
    norms = {
        movie_id: math.hypot(*vector.values()) for movie_id, vector in vectors.items()
    }
    for movie_a, movie_b in combinations(
        sorted(m for m in vectors if round(norms[m], 9)), 2
    ):
        common_users = vectors[movie_a].keys() & vectors[movie_b].keys()
        if len(common_users) >= min_common:
            dot_product = sum(
                vectors[movie_a][user_id] * vectors[movie_b][user_id]
                for user_id in common_users
            )
            yield movie_a, movie_b, len(common_users), dot_product / norms[
                movie_a
            ] / norms[movie_b]


@pytest.mark.parametrize("min_common", [1, 5])
def test_similarities_match_brute_force(spark, min_common):
    residuals_df = literal_table(spark, make_skewed_residuals(), RESIDUALS_SCHEMA)
    assert_rows_equal(
        movie_similarities(residuals_df, min_common),
        brute_force_pairs(make_skewed_residuals(), min_common),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_splitting_movies_and_segmenting_users_preserves_similarities(
    spark, monkeypatch, scratch_dir
):
    monkeypatch.setattr(neighbours, "SEGMENT_RATINGS", 7)
    residuals_df = literal_table(spark, make_skewed_residuals(), RESIDUALS_SCHEMA)
    assert_rows_equal(
        movie_similarities(residuals_df, 5, task_products=700),
        brute_force_pairs(make_skewed_residuals(), 5),
    )
    assert len(list(scratch_dir.iterdir())) == 1


def test_heavy_users_do_not_cause_pair_explosion(spark, monkeypatch):
    def checked_sum_products(batch):
        assert max(map(len, batch["movie_id"].to_pylist())) == 2
        return original_sum_products(batch)

    original_sum_products = neighbours._sum_products
    monkeypatch.setattr(neighbours, "_sum_products", checked_sum_products)
    residuals = [
        (-user_id, movie_id, 1.0) for user_id in range(1, 5) for movie_id in range(6000)
    ]
    residuals += [(movie_id // 2, movie_id, 1.0) for movie_id in range(6000)]
    similarities_df = movie_similarities(
        literal_table(spark, residuals, RESIDUALS_SCHEMA)
    )
    assert_rows_equal(
        similarities_df,
        [(movie_id, movie_id + 1, 5, 1.0) for movie_id in range(0, 6000, 2)],
    )


@pytest.mark.usefixtures("no_broadcast")
def test_block_pairing_avoids_cartesian_product_and_collect_list(spark, all_plans):
    residuals_df = literal_table(spark, make_skewed_residuals(), RESIDUALS_SCHEMA)
    similarities_df = movie_similarities(residuals_df, 5, task_products=200)
    assert_rows_equal(similarities_df, brute_force_pairs(make_skewed_residuals(), 5))
    plans = all_plans(similarities_df)
    assert "CartesianProduct" not in plans and "collect_list" not in plans


def test_nearest_movies_requires_positive_similarity_and_breaks_ties_by_id(spark):
    vectors = {4: (1, 1), 3: (2, 2), 2: (3, 3), 1: (1, 0), 5: (-1, -1), 6: (0, 0)}
    rows = [
        (user_id, movie_id, residual)
        for movie_id, vector in vectors.items()
        for user_id, residual in enumerate(vector)
    ]
    expected_neighbours = {4: (2, 3), 3: (2, 4), 2: (3, 4), 1: (2, 3)}
    expected = [
        (movie_id, rank, neighbour_id, 2, 0.5**0.5 if movie_id == 1 else 1.0)
        for movie_id, neighbour_ids in expected_neighbours.items()
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]
    assert_rows_equal(
        nearest_movies(literal_table(spark, rows, RESIDUALS_SCHEMA), 2, min_common=2),
        expected,
    )


def test_ranking_metrics_match_hand_computed_values(spark):
    # The popularity ranking is 10, 20, 30, 40. User 1 is recommended 20 and 30, and user 2 only 40.
    train = [
        (1, 10, 3),
        (2, 10, 3),
        (2, 20, 3),
        (2, 30, 3),
        (3, 10, 3),
        (3, 20, 3),
        (3, 40, 3),
    ]
    relevant = [(1, 30, 4), (1, 30, 5), (1, 40, 4.5), (2, 40, 5)]
    irrelevant = [(1, 10, 5), (1, 20, 3.5), (3, 40, 5), (3, 30, None)]
    train, test = (
        literal_table(spark, rows, RATINGS_SCHEMA)
        for rows in (train, relevant + irrelevant)
    )
    rank2_discount = 1 / math.log2(3)
    assert_rows_equal(
        evaluate_rankings(
            {"popular": rank_movies_by_popularity(train)}, train, test, n=2
        ),
        [
            (
                "popular",
                2,
                2,
                3,
                2 / 4,
                (1 / 2 + 1) / 2,
                (rank2_discount / (1 + rank2_discount) + 1) / 2,
            )
        ],
    )
