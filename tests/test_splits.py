"""Tests for sampling, stratified splits and holdout sets adjusted for cold-start rows."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import desc
from starsift.operators.matching import mark_known_new_rows
from starsift.plans.sizing import literal_table
from starsift.queries.rating_splits import train_test_validation_split
from starsift.queries.review_intake import sample_reviews_by_product
from starsift.ratings.sets import (
    hold_out_at_random,
    split_ratings,
)
from starsift.sources.store import VersionedStore
from starsift.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, count_jobs, collect_rows, read_input_rows


def make_random_ratings(rng, num_rows, sample_rating):
    randrange = rng.randrange
    return [
        (randrange(300), randrange(40), sample_rating(), randrange(9))
        for _ in range(num_rows)
    ]


def make_rating_datasets():
    rng = random.Random(4)
    half_star_rows = make_random_ratings(rng, 1500, lambda: rng.randrange(1, 11) / 2)
    single_pair_rows = [
        (1, 1, rating, rated_at or None) for *_, rating, rated_at in half_star_rows
    ]
    return {
        "half stars": half_star_rows,
        "all different": make_random_ratings(rng, 1500, rng.random),
        "mostly the minimum": make_random_ratings(
            rng, 300, lambda: rng.choice([1.0, 1.0, 1.0, 5.0])
        ),
        "one pair": single_pair_rows + half_star_rows[:30],
        "copies only": [(1, 1, 4.0, 5)] * 700,
        "one row": [(1, 1, 4.0, None)],
    }


DATASETS = make_rating_datasets()


def test_duplicate_rows_are_held_out_proportionally(spark):
    rows = [(1, 1, 4.0, 5)] * 2000 + [
        (user_id, 2, 4.0, None) for user_id in range(4000)
    ]
    split_df = hold_out_at_random(literal_table(spark, rows, SCHEMAS["ratings"]))
    holdout_counts = Counter(
        movie_id
        for _, movie_id, *_, is_held_out in collect_rows(split_df)
        if is_held_out
    )
    assert holdout_counts.total() == 600
    assert holdout_counts[1] == pytest.approx(200, abs=40)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_new_rows_with_known_keys_are_marked_with_and_without_broadcast(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    known_rows = [(1, 8, True)] * 2
    other_rows = [
        (1, 7, False),
        (2, 8, None),
        (3, 7, True),
        (1, 9, True),
        (None, 7, True),
    ]
    df = literal_table(spark, known_rows + other_rows, "a int, b int, is_new boolean")
    marked_df = mark_known_new_rows(df, df["is_new"], ["a", "b"], "mark")
    assert_rows_equal(
        marked_df, [(*row, row in known_rows) for row in known_rows + other_rows]
    )


def test_splits_do_not_depend_on_order_or_partitioning(spark, awkward_dir):
    ratings_df = read_table(spark, awkward_dir, "ratings")
    shuffled_df = ratings_df.repartition(7).sortWithinPartitions(desc("rated_at"))
    assert_rows_equal(
        split_ratings(shuffled_df).labelled(),
        collect_rows(split_ratings(ratings_df).labelled()),
    )


def test_writing_and_validating_splits_stays_within_job_limit(spark, small_dir):
    assert (
        count_jobs(spark, lambda: train_test_validation_split(spark, small_dir)) <= 25
    )


def test_empty_input_produces_empty_splits(spark):
    assert (
        split_ratings(literal_table(spark, [], SCHEMAS["ratings"])).labelled().isEmpty()
    )


def test_all_reviews_of_sampled_products_are_stored(spark, small_dir, tmp_path):
    product_counts = collect_rows(
        sample_reviews_by_product(spark, small_dir, str(tmp_path))
    )
    assert all(
        num_sampled in (0, num_reviews)
        for _, num_reviews, num_sampled in product_counts
    )
    sampled_products = {
        product_id for product_id, _, num_sampled in product_counts if num_sampled
    }
    assert (
        abs(len(sampled_products) - len(product_counts) / 10)
        <= 1.5 * len(product_counts) ** 0.5 + 1
    )
    expected = [
        row
        for row in read_input_rows(small_dir, "reviews")
        if row[1] in sampled_products
    ]
    assert_rows_equal(
        VersionedStore(spark, str(tmp_path)).read("sampled_reviews"), expected
    )
